"""Spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from barflow.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(texts: list[str | None]) -> dict[str, tuple]:
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter()
    for word, n in found.items():
        counts["".join(c.lower() if c.isascii() else c for c in word)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in counts if _one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.fixture(scope="module")
def texts():
    """Made-up words in chains of edits, among them accented ones, anagrams and very long ones."""
    rng = random.Random(2)
    words = []
    for _ in range(12):
        word = "".join(rng.choice("aeinorstlé") for _ in range(rng.randint(5, 9)))
        for n in (40, 18, 8, 3):
            words += [word] * n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", word[at] + "y"]) + word[at + 1 :]
    words += ["listen", "silent", "Listen"] * 3 + ["a" * 3000, "a" * 2999 + "b", "a" * 2999] * 3 + ["Ärger", "ärger"] * 3 + ["short"] * 2
    rng.shuffle(words)
    return [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)] + [None, "", "日本語 12 ,"]


@pytest.mark.parametrize("chunk", [2048, 3])
def test_variants_equal_brute_force(spark, monkeypatch, texts, chunk):
    """With chunks of three words, the larger blocks are dealt out."""
    monkeypatch.setattr(spelling, "CHUNK_WORDS", chunk)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    expected = _variants(texts)
    assert found == expected
    assert any(form and expected[form][0] for form, *_ in expected.values())


def test_edits_of_one_letter():
    words = ["abcde", "abcdf", "abcd", "abcdee", "xabcde", "bacde", "abcde", "abxde", "bcdea", "abdce", "b", "a" * 60, "a" * 61]
    held = spelling.Words(words, None, None)
    i, j = np.divmod(np.arange(len(words) ** 2), len(words))
    found = spelling.one_edit_apart(held, i, held, j)
    assert found.tolist() == [_one_edit(words[i], words[j]) for i, j in zip(i, j)]


def test_an_empty_table_gives_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
