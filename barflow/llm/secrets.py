"""Find credentials in texts, including those whose parts only mean something together.

Three patterns are strong enough to be reported wherever they occur: values assigned to a name like
`password` or `api_key` ("assign"), access key identifiers ("access") and long hexadecimal runs
("hex"). Three more are weak, since most of their matches are harmless: account names ("user"),
40-character keys ("key") and service addresses ("endpoint"). A weak match is reported only when the
parts that complete it lie within reach of each other:

- an account name needs a secret (assign, hex or key);
- a 40-character key needs an identifier (access or user);
- an address needs both, an identifier and a secret.

The parts are joined by interval inside their text: the sorted positions of one kind are searched for
the nearest part around each weak match, so the cost grows with the number of parts and not with their
pairs. A null text is empty; an empty text has no spans; rows are handled one by one, whatever else
the table holds.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from barflow.llm.tables import documents

REACH = 200
KINDS = ("assign", "access", "hex", "user", "key", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
USER = re.compile(r"""\b(?:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.IGNORECASE | re.ASCII)
KEY = re.compile(r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
ENDPOINT = re.compile(r"""\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", re.ASCII)

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long"

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """(start, kind number, end) of the strong patterns, by start, then kind."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


class _Parts:
    """Parts of one role in a text, searchable by position."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans)
        self.starts = [s[0] for s in self.spans]
        self.longest = max((s[2] - s[0] for s in self.spans), default=0)

    def near(self, span: Span, reach: int) -> bool:
        """Whether a part begins or ends within reach of the span; overlapping parts don't count."""
        start, _, end = span
        after = bisect_left(self.starts, end)
        if after < len(self.starts) and self.starts[after] - end <= reach:
            return True
        at = bisect_left(self.starts, start) - 1
        while at >= 0 and start - self.starts[at] <= reach + self.longest:
            if 0 <= start - self.spans[at][2] <= reach:
                return True
            at -= 1
        return False


def linked_spans(text: str, base: list[Span], reach: int = REACH) -> list[Span]:
    """Weak matches that complementary parts within reach complete."""
    keys = [(m.start(), 4, m.end()) for m in KEY.finditer(text)]
    users = [(m.start(), 3, m.end()) for m in USER.finditer(text)] if base or keys else []
    identifiers = _Parts([s for s in base if s[1] == 1] + users)
    secrets = _Parts([s for s in base if s[1] != 1] + keys)
    if not identifiers.spans or not secrets.spans:
        return []
    addresses = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    found = [s for s in users if secrets.near(s, reach)] + [s for s in keys if identifiers.near(s, reach)]
    return found + [s for s in addresses if identifiers.near(s, reach) and secrets.near(s, reach)]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan_text(text: str | None, reach: int = REACH) -> tuple:
    """Counts of the strong kinds, the digest of their spans, all spans, and how many were linked."""
    text = text if isinstance(text, str) else ""
    base = base_spans(text)
    linked = linked_spans(text, base, reach)
    counts = [sum(s[1] == kind for s in base) for kind in range(3)]
    return (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + linked), len(linked))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Spans (kind:start:end in characters, end exclusive) of all credentials in each whole text."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *scan_text(text, reach)) for i, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"])

    return docs.select("doc_id", "text").mapInPandas(scan, SCHEMA)


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(documents(spark, base_dir))
