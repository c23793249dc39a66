"""SentencePiece encoding and decoding of whole tables.

The encoder works on a batch of texts at a time. Texts are cut wherever no piece of the vocabulary
spans two neighbouring characters, and each distinct segment of the batch is encoded once:

1. the segments are joined and indexed by a suffix array, as deep as the longest piece;
2. every piece is searched for in the array, which gives the range of its occurrences;
3. the occurrences become edges, sorted by the position where they end;
4. the edges are relaxed from left to right. In a vocabulary of merges, exactly one piece can end the
   encoding of any prefix: the one that no merge would join with the piece before it.

The result is the one that applying the merges by score gives. Where pieces share a score, as runs of
spaces do, positions also decide, and such segments are merged directly. Characters without a piece
are written as their UTF-8 bytes. A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import documents
from barflow.llm.words import mix64, span_hashes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
BATCH_CHARS = 1 << 19
NEVER = np.iinfo(np.int64).max
_CACHE_BITS = 20


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Vocabulary:
    """Pieces and merge scores of a SentencePiece model, with what encoding needs to know of them."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        tied = {i for i, n in zip(plain, np.bincount(self.rank)[self.rank[plain]]) if n > 1 and len(self.pieces[i]) > 1}

        chars = sorted({c for i in plain for c in self.pieces[i]})
        self.char_ids = {c: k + 1 for k, c in enumerate(chars)}
        #: For two neighbouring characters: 0, no piece has them; 1, one does; 2, a piece with a shared score does.
        self.joins = np.zeros((len(chars) + 1, len(chars) + 1), np.uint8)
        self.parts = np.full((size, 2), -1, np.int64)
        made = []
        for i in plain:
            piece = self.pieces[i]
            for a, b in zip(piece, piece[1:]):
                at = self.char_ids[a], self.char_ids[b]
                self.joins[at] = max(self.joins[at], 2 if i in tied else 1)
            made += [(self.ids[piece[:k]] * size + self.ids[piece[k:]], i) for k in range(1, len(piece)) if piece[:k] in self.ids and piece[k:] in self.ids]
            if len(piece) > 1 and i not in tied:
                ids, last = self.merge(piece)
                self.parts[i] = last if ids == [i] else (-2, -2)
        self.pair_keys, self.pair_pieces = map(np.array, zip(*sorted(made)))
        self.matched = np.array([i for i in plain if self.parts[i, 0] != -2 and i not in tied])
        self.lengths = np.array([len(p) for p in self.pieces])
        self.longest = int(self.lengths[self.matched].max())
        texts = [b""] * size
        for i in plain:
            texts[i] = self.pieces[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.text_ends = np.cumsum([len(t) for t in texts])
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def merge(self, text: str) -> tuple[list[int], tuple[int, int]]:
        """Apply the merges to a text one by one, best score and then leftmost first.

        Returns the ids and the two pieces joined last.
        """
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (i := self.ids.get(parts[left] + parts[right])) is not None:
                heapq.heappush(waiting, (int(self.rank[i]), left, parts[left] + parts[right]))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        last = (-1, -1)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            last = self.ids[parts[left]], self.ids[parts[right]]
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [self.ids[p] for p in parts if p is not None], last


class Codec:
    """Encodes and decodes batches of texts with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = v = vocabulary
        self.codes = np.zeros(0x110000, np.int64)
        self.codes[[ord(c) for c in v.char_ids]] = list(v.char_ids.values())
        self.codes[ord(" ")] = v.char_ids.get(SPACE, 0)
        self.bits = len(v.char_ids).bit_length()
        self.per_word = 62 // self.bits
        words = -(-v.longest // self.per_word)
        spelled = np.zeros((len(v.matched), words * self.per_word), np.int64)
        for row, i in zip(spelled, v.matched):
            row[: v.lengths[i]] = [v.char_ids[c] for c in v.pieces[i]]
        shifts = self.bits * np.arange(self.per_word - 1, -1, -1)
        self.lows = (spelled.reshape(len(spelled), words, self.per_word) << shifts).sum(axis=2)
        room = np.clip((np.arange(words) + 1) * self.per_word - v.lengths[v.matched][:, None], 0, self.per_word)
        self.highs = self.lows + (1 << (self.bits * room)) - 1
        self.known = np.full(1 << _CACHE_BITS, -1, np.int64), np.zeros(1 << _CACHE_BITS, bool)

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and start of every occurrence of a piece, by suffix array."""
        v, n = self.vocabulary, len(codes)
        depth = self.lows.shape[1]
        padded = np.concatenate([codes, np.zeros((depth + 1) * self.per_word, np.int64)])
        packed = np.zeros(n + depth * self.per_word, np.int64)
        for k in range(self.per_word):
            packed = (packed << self.bits) | padded[k : k + len(packed)]
        words = [packed[w * self.per_word : w * self.per_word + n] for w in range(depth)]
        suffixes = np.argsort(words[0])
        sorted_words = words[0][suffixes]
        # Only suffixes that go on after an equal first word need the next ones to be put in order.
        group = np.cumsum(np.diff(sorted_words, prepend=-1) != 0)
        longer = np.flatnonzero((sorted_words & ((1 << self.bits) - 1) != 0) & (np.bincount(group)[group] > 1))
        rest = suffixes[longer]
        suffixes[longer] = rest[np.lexsort([w[rest] for w in words[:0:-1]] + [group[longer]])]
        low = np.searchsorted(sorted_words, self.lows[:, 0], "left")
        high = np.searchsorted(sorted_words, self.highs[:, 0], "right")
        for w in range(1, depth):
            longer = np.flatnonzero((low < high) & (v.lengths[v.matched] > w * self.per_word))
            first = self._bisect(words[w], suffixes, low[longer], high[longer], self.lows[longer, w])
            high[longer] = self._bisect(words[w], suffixes, low[longer], high[longer], self.highs[longer, w] + 1)
            low[longer] = first
        counts = np.maximum(high - low, 0)
        return np.repeat(v.matched, counts), suffixes[_spread(low, counts)]

    @staticmethod
    def _bisect(word: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, target: np.ndarray) -> np.ndarray:
        """First place in each range of suffixes whose word is not below the target."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            below = open_ & (word[suffixes[np.minimum(middle, len(suffixes) - 1)]] < target)
            low = np.where(below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        return low

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether a merge crosses the border of two neighbouring pieces, remembered by pair."""
        keys, values = self.known
        pair = left * len(self.vocabulary.pieces) + right
        slot = (mix64(pair) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        missing = keys[slot] != pair
        if not missing.any():
            return values[slot]
        out = values[slot]
        new, at = np.unique(pair[missing], return_inverse=True)
        found = self._crossed(*np.divmod(new, len(self.vocabulary.pieces)))
        out[missing] = found[at]
        where = (mix64(new) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        where, first = np.unique(where, return_index=True)
        keys[where], values[where] = new[first], found[first]
        return out

    def _crossed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Take both pieces apart, latest merge first. At each stage the two parts at the border stood
        side by side; had their own merge come before the next one of either, it would have joined them."""
        v = self.vocabulary
        result = np.zeros(len(left), bool)
        at = np.arange(len(left))
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            pair = left * len(v.pieces) + right
            slot = np.minimum(np.searchsorted(v.pair_keys, pair), len(v.pair_keys) - 1)
            merged = np.where(v.pair_keys[slot] == pair, v.rank[v.pair_pieces[slot]], NEVER)
            crossed = (merged < left_until) & (merged <= right_until) & (merged != NEVER)
            result[at[crossed]] = True
            left_made = np.where(v.parts[left, 0] >= 0, v.rank[left], -1)
            right_made = np.where(v.parts[right, 0] >= 0, v.rank[right], -1)
            go = ~crossed & ((left_made >= 0) | (right_made >= 0))
            undo_left = left_made > right_made
            left_until = np.where(undo_left, left_made, left_until)[go]
            right_until = np.where(undo_left, right_until, right_made)[go]
            left, right = np.where(undo_left, v.parts[left, 1], left)[go], np.where(undo_left, right, v.parts[right, 0])[go]
            at = at[go]
        return result

    def _relax(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments one after another, and how many each has. A zero stands between segments."""
        v = self.vocabulary
        piece, begin = self._occurrences(codes)
        size = v.lengths[piece]
        edges = np.full((v.longest + 1, len(codes)), -1, np.int32)
        edges[size, begin + size - 1] = piece
        last = np.full(len(codes), -1, np.int64)
        order = np.argsort(-lengths, kind="stable")
        by_length, ends_of = starts[order], -lengths[order]
        for offset in range(int(lengths.max(initial=0))):
            at = by_length[: np.searchsorted(ends_of, -offset, "left")] + offset
            for width in range(min(offset + 1, v.longest), 0, -1):
                new = edges[width, at].astype(np.int64)
                good = new >= 0
                if width <= offset and good.any():
                    some = np.flatnonzero(good)
                    good[some] = ~self._joined(last[at[some] - width], new[some])
                last[at[good]] = new[good]
                at = at[~good]
                if not len(at):
                    break
        used = np.zeros(len(codes), bool)
        at, begin = starts + lengths - 1, starts
        while len(at):
            used[at] = True
            at = at - v.lengths[last[at]]
            at, begin = at[at >= begin], begin[at >= begin]
        total = np.concatenate([[0], np.cumsum(used)])
        return last[used], total[starts + lengths] - total[starts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the end of each text's ids."""
        v = self.vocabulary
        raw = [np.frombuffer((" " + t if t else "").encode("utf-32-le", "replace"), np.uint32) for t in texts]
        text_ends = np.cumsum([len(r) for r in raw])
        chars = np.concatenate(raw) if raw else np.empty(0, np.uint32)
        if not len(chars):
            return np.empty(0, np.int64), text_ends
        codes = self.codes[chars]
        joins = v.joins[codes[:-1], codes[1:]]
        joins[text_ends[(text_ends > 0) & (text_ends < len(chars))] - 1] = 0
        cuts = np.concatenate([[0], np.flatnonzero(joins == 0) + 1, [len(chars)]])
        hashes = span_hashes(np.where(codes > 0, codes, chars + np.int64(1 << 21)), cuts[:-1], cuts[1:])
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        starts, lengths = cuts[first], cuts[first + 1] - cuts[first]

        shared = np.concatenate([[0], np.cumsum(joins == 2), [0]])
        direct = (codes[starts] == 0) | (shared[starts + lengths - 1] > shared[starts])
        plain, odd = np.flatnonzero(~direct), np.flatnonzero(direct)
        counts = np.zeros(len(starts), np.int64)
        own = np.cumsum(lengths[plain] + 1) - lengths[plain] - 1
        indexed = np.zeros(int((lengths[plain] + 1).sum()), np.int64)
        indexed[_spread(own, lengths[plain])] = codes[_spread(starts[plain], lengths[plain])]
        ids, counts[plain] = self._relax(indexed, own, lengths[plain])
        merged = [self._direct(chars[s : s + n], codes[s]) for s, n in zip(starts[odd], lengths[odd])]
        counts[odd] = [len(m) for m in merged]
        ids = np.concatenate([ids, *merged])
        places = np.zeros(len(starts), np.int64)
        in_order = np.concatenate([plain, odd])
        places[in_order] = np.cumsum(counts[in_order]) - counts[in_order]

        flat = ids[_spread(places[which], counts[which])]
        ends = np.concatenate([[0], np.cumsum(counts[which])])
        return flat, ends[np.searchsorted(cuts, text_ends)]

    def _direct(self, chars: np.ndarray, code: int) -> np.ndarray:
        text = chars.tobytes().decode("utf-32-le")
        if code == 0:
            return self.vocabulary.byte_ids[list(text.encode())]
        return np.array(self.vocabulary.merge(text.replace(" ", SPACE))[0])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space that encoding puts first."""
        v = self.vocabulary
        text_starts = np.concatenate([[0], v.text_ends[:-1]])
        lengths = (v.text_ends - text_starts)[ids]
        data = v.text_bytes[_spread(text_starts[ids], lengths)].tobytes()
        at = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at.tolist(), at[1:].tolist())]


class _Shared:
    """One codec for each worker process."""

    codec: Codec | None = None

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Codec:
        if cls.codec is None or cls.codec.vocabulary is not vocabulary:
            cls.codec = Codec(vocabulary)
        return cls.codec


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, the ids of the text, and whether they decode to exactly that text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Shared.of(vocabulary.value)
        for batch in batches:
            column = batch.column("text")
            sizes = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
            at = 0
            while at < len(column):
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + BATCH_CHARS, "right")) - 1)
                texts = [t or "" for t in column[at:to].to_pylist()]
                ids, ends = codec.encode(texts)
                same = [a == b for a, b in zip(codec.decode(ids, ends), texts)]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[at:to], lists, pa.array(same)], ["doc_id", "ids", "round_trip"])
                at = to

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, round_trip boolean")


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_texts(documents(spark, base_dir), default_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
