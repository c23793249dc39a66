"""Document operators on small made-up texts: nulls, empty texts, repeats, clashing columns, brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from barflow.llm import lines, mixing, neardup, pieces, quality, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, source string, shard string, id string, key string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeinorst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def _rows() -> list[tuple]:
    """Invented texts: plain ones, exact and near copies of the first, and odd ones."""
    base = _text(0, 60)
    near = [" ".join(w if i != 7 * k % 60 else f"new{k}" for i, w in enumerate(base.split())) for k in range(5)]
    texts = [_text(i, 40) for i in range(1, 12)] + [base, base.upper()] + near + [None, "", " \t\n", "one two", "ONE  two", "é " * 3000]
    return [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "clash", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(texts: dict[int, str], percent: int = 75) -> dict[int, int]:
    """Smallest id reachable over all pairs of similar texts."""
    sets = {}
    for i, text in texts.items():
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(docs):
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert found == _groups({r[0]: r[1] for r in _rows()})
    assert neardup.distinct_documents(docs).columns == docs.columns


def _repeated_lines(texts: list[str | None]) -> set[tuple[int, int]]:
    """Lines whose words are similar to those of an earlier line."""
    found, before = set(), []
    for doc, text in enumerate(texts):
        for line, words in enumerate((text or "").split("\n")):
            words = set(WORDS.findall(words.lower()))
            if any(100 * len(words & other) >= 75 * len(words | other) for other in before) and words:
                found.add((doc, line))
            before.append(words)
    return found


@pytest.mark.parametrize("slice_lines", [2000, 3])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, slice_lines):
    """Lines with changed words, windows of one text, equal words in another order, and odd ones.

    With slices of three lines, most words count as crowded.
    """
    monkeypatch.setattr(lines, "SLICE_LINES", slice_lines)
    monkeypatch.setattr(lines, "FIRST_TRIES", 16 if slice_lines > 3 else 1)
    rng = random.Random(6)
    long = _text(5, 200).split()
    made = [long[s : s + 40] for s in rng.sample(range(160), 40)]
    for k in range(60):
        words = _text(k % 7, 5 + k % 20).split()
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = rng.choice(long)
        made.append(rng.sample(words, len(words)))
    made += [["one", "two", "three"], ["Three", "two", "one", "four"], ["one"], ["one", "two"], []] * 2
    rng.shuffle(made)
    texts = ["\n".join(" ".join(words) for words in made[i : i + 3]) for i in range(0, len(made), 3)] + [None, "", " \n\t", "w " * 50_000]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, lines string, line int").repartition(3)
    found = {(r.doc_id, n) for r in lines.repeated_lines(docs).collect() for n in r.lines}
    assert found == _repeated_lines(texts) and found


def test_every_line_counts_towards_a_crowded_word(spark, monkeypatch):
    class Enough(Exception):
        pass

    def dealt(offers, *_):
        raise Enough({row["slices"] for row in offers.select("slices").collect()})

    monkeypatch.setattr(lines, "SLICE_LINES", 4)
    monkeypatch.setattr(lines, "_candidates", dealt)
    offers = spark.range(20).select(F.col("id").alias("doc_id"), F.lit(0).alias("line"), F.lit(7).alias("key"))
    with pytest.raises(Enough) as seen:
        lines._near_repeats(None, offers, None, 75)
    assert seen.value.args[0] == {5}


def test_only_words_that_may_be_crowded_are_marked(spark, monkeypatch):
    monkeypatch.setattr(lines, "SLICE_LINES", 3)
    docs = spark.createDataFrame([(i, f"often rare{i}") for i in range(4)], "doc_id long, text string")
    found = lines.describe_lines(docs, lines.Rarity(docs), 25).collect()
    assert {(len(r["keys"]), len(r["common"])) for r in found} == {(2, 1)}


def test_word_counts_send_only_words_that_occur(spark, monkeypatch):
    sent = []
    docs = spark.createDataFrame([(i, "a b b") for i in range(4)], "doc_id long, text string").repartition(4)
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: sent.append(collect(self)) or sent[-1])
    assert sorted(n for n in lines.word_counts(docs).tolist() if n) == [4, 8]
    assert sum(len(row["counts"]) for rows in sent for row in rows) == 2 * 8


def test_cleaned_documents_lose_their_repeats(spark):
    base = _text(3, 30)
    texts = [f"{base}\nshort line", f"{_text(4, 20)}\n{base}x", None, "short line\n\n" + base + " more", base]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in lines.cleaned_documents(docs).collect()}
    assert kept == {0: texts[0], 1: _text(4, 20), 2: None}


def test_repeats_of_short_lines_are_removed(spark):
    texts = ["Home\nAll rights reserved.\n\nHome page", "home\n\nall  rights reserved.\nnews", "news today\nHOME\n "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in lines.cleaned_documents(docs).collect()}
    assert kept == {0: texts[0], 1: "\nnews", 2: "news today\n "}


def test_empty_tables_give_empty_results(no_docs):
    assert neardup.near_duplicates(no_docs).count() == 0
    assert lines.cleaned_documents(no_docs).count() == 0
    assert mixing.mix(no_docs).count() == 0
    assert sharding.shuffle_into_shards(no_docs).count() == 0
    assert secrets.find_secrets(no_docs).count() == 0


def test_shards_hold_every_row_once(docs):
    rows = sharding.shuffle_into_shards(docs, shards=4, bucket_bytes=2000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(_rows())))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_targets_are_shared_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 990)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30
    assert targets["b"] == pytest.approx(1970 * 2 / 3) and targets[None] == pytest.approx(1970 / 3)


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9 + 1).cast("int")).alias("text"), F.when(F.col("id") % 3 > 0, "big").alias("source"))
    rows = mixing.mix(docs).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(rows) == 2 and all(abs(r.taken - r.target) <= 18 and r.most <= 3 for r in rows)


def test_encoding_equals_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.encode_texts(docs, pieces.default_model()).collect()
    texts = {r[0]: r[1] or "" for r in _rows()}
    assert all(r.round_trip and r.ids == model.encode(texts[r.doc_id]) for r in rows) and len(rows) == len(texts)


def test_weak_credentials_need_their_other_parts():
    """The credentials are made up for the test."""
    key = "Ab1" + "x" * 37
    assert secrets.scan_text(f"see {key} and http://host/path")[4] == ""
    spans = secrets.scan_text(f"AKIA{'Q' * 16} {key} http://host/path")[4]
    assert [s.split(":")[0] for s in spans.split(",")] == ["access", "key", "endpoint"]
    assert secrets.scan_text('password = "short"')[:3] == (0, 0, 0)
    assert secrets.scan_text("é api_key: abcdefghijkl")[4] == "assign:2:23"
    assert secrets.scan_text(None)[4] == ""


def test_keys_after_an_equals_sign_are_found():
    """The credentials are made up for the test."""
    text = f"AWS_ACCESS_KEY_ID=AKIA{'Q' * 16}\nAWS_SECRET_ACCESS_KEY=Ab1{'x' * 37}\n"
    assert secrets.scan_text(text)[4] == "access:18:38,key:61:101"


def test_an_address_can_lie_between_parts_that_are_far_apart():
    """The credentials are made up for the test."""
    text = f"login: someone{' ' * 150}http://host/path{' ' * 150}Ab1{'x' * 37}"
    assert secrets.scan_text(text)[4] == "endpoint:164:180"


def test_classifier_keeps_good_texts_and_rejects_noise(spark):
    good = [(i, _text(i, 80), "xx") for i in range(60)]
    noise = [(100 + i, "".join(random.Random(i).choice("#$%&XQZ@!") for _ in range(300)), "xx") for i in range(5)]
    docs = spark.createDataFrame(good + noise + [(200, None, None), (201, _text(201, 80), None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(100, 0, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert kept == {*range(60), 201}


def test_a_model_in_parts_scores_like_a_whole_one(spark, monkeypatch):
    texts = spark.createDataFrame([(i, _text(i, 60), "xx") for i in range(12)] + [(12, None, None), (13, "é?", "xx")], "doc_id long, text string, lang string")
    encoder, model = quality.train(texts.where("doc_id < 6").select("text"))
    model = model.cache()
    whole = {r.doc_id: r for r in quality.score(texts, encoder, model).collect()}
    monkeypatch.setattr(quality, "MODEL_GRAMS", model.count() // 3)
    parts = {r.doc_id: r for r in quality.score(texts, encoder, model).collect()}
    assert len(parts) == 14 and all(parts[i][:3] == whole[i][:3] for i in whole)
    assert all(parts[i].logp == pytest.approx(whole[i].logp) for i in whole)


def test_every_character_has_a_spelling_of_its_own(spark):
    """Also in texts with more characters than the alphabet holds."""
    chars = [chr(c) for c in (*range(32, 127), *range(0x4E00, 0x4E00 + 6000), 0x1F600, 0x10FFFF)]
    encoder = quality.Encoder([ord(c) for c in chars[: quality.ALPHABET]])
    spelt = {tuple(encoder.spell(c)[1]) for c in chars}
    assert len(spelt) == len(chars) and max(map(max, spelt)) < 1 << quality.BITS
    n, symbols = encoder.spell("".join(chars))
    assert n == len(chars) and symbols.tolist() == [x for c in chars for x in encoder.spell(c)[1]]

    seen = "".join(chars[95:5095])
    texts = spark.createDataFrame([(0, seen, "xx"), (1, seen[4000:4500], "xx"), (2, "".join(chars[5095:5595]), "xx")], "doc_id long, text string, lang string")
    scored = {r.doc_id: r for r in quality.score(texts, *quality.train(texts.where("doc_id = 0").select("text"))).collect()}
    assert scored[1].n_chars == scored[2].n_chars == 500
    assert scored[1].logp > 0.7 * scored[2].logp


def test_the_quality_model_learns_from_every_text_of_its_half(spark, monkeypatch):
    class Enough(Exception):
        pass

    def counted(texts):
        raise Enough(texts.count())

    # Made-up texts, all of them trusted.
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    monkeypatch.setattr(quality, "train", counted)
    with pytest.raises(Enough) as seen:
        quality.classify(docs, labels)
    assert seen.value.args[0] > 11_000


def test_model_is_loaded_without_copies(scratch):
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    from barflow.llm.quality import Encoder, Scorer

    n = 1_000_000
    grams = np.random.default_rng(1).permutation(n)
    pq.write_table(pa.table({"order": np.where(grams % 2, 3, -3).astype(np.int32), "gram": grams, "value": grams / 2}), f"{scratch}/model.parquet")
    tracemalloc.start()
    scorer = Scorer.load(Encoder([]), f"file://{scratch}", 0, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found, values = scorer._find(3, np.array([1, 2, 9]))
    assert found.tolist() == [True, False, True] and values[[0, 2]].tolist() == [0.5, 4.5]
    assert peak < 40 * n, "an n-gram takes 12 bytes, and while they are sorted not much more"
