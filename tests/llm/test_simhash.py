"""Fingerprint groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barflow.llm import simhash


def _fingerprint(text: str | None) -> int:
    words = (text or "").replace("\n", " ").split(" ")
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _lowest_reachable(bits: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if root[a] != root[b] and (bits[a] ^ bits[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_values_with_two_errors_share_a_key():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**64, 5000, dtype=np.uint64)
    others = values ^ (np.uint64(1) << rng.integers(0, 64, 5000, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 5000, dtype=np.uint64))
    assert (simhash.fuzzy_keys(values)[:, :, None] == simhash.fuzzy_keys(others)[:, None, :]).any(axis=(1, 2)).all()


def test_codewords_are_all_those_within_four_errors():
    codewords = [c for c in range(0, 1 << 23, 1 << 11)]
    codewords = np.array([c ^ int(simhash.syndromes(np.array([c]))[0]) for c in codewords])
    words = np.random.default_rng(4).integers(0, 1 << 23, 200)
    for word, found in zip(words, simhash.nearby_codewords(words)):
        assert set(found.tolist()) == set(np.flatnonzero(np.bitwise_count(codewords ^ word) <= 4).tolist())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: long ones that differ in a word or two, short ones, repeats and odd ones."""
    rng = random.Random(1)
    base = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    near = [" ".join(w if i not in (k * 7, k * 5) else "Changed" for i, w in enumerate(base)) for k in range(60)]
    return near + [None, "", " \n", "one", "ONE", "one two", "É é x", "é É x", near[3], "word " * 30_000] + [f"text number {i} of some" for i in range(40)]


@pytest.mark.parametrize("most", [1000, 2])
def test_groups_equal_brute_force(spark, monkeypatch, texts, most):
    """With most = 2, nearly all keys count as crowded."""
    monkeypatch.setattr(simhash, "MOST", most)
    docs = spark.createDataFrame([(i + 7, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, bits string, component long").repartition(4)
    bits = {i + 7: _fingerprint(t) for i, t in enumerate(texts)}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.similar_fingerprints(docs).collect()}
    groups = _lowest_reachable(bits)
    assert found == {i: (bits[i], groups[i]) for i in bits}
    assert len(set(groups.values())) < len(set(bits.values()))


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (5, "x")], "doc_id long, text string")
    found = simhash.similar_fingerprints(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 3), (3, 3), (3, 3), (5, 5)]
    assert simhash.similar_fingerprints(docs.where(F.lit(False))).count() == 0
