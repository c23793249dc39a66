"""Vector searches against brute force, and archives against what was put into them."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import neighbours, topk, warc
from barflow.llm.tables import arrow_scheme, arrow_uri


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 16)).astype(np.float32)
    data[50:90] = data[50]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [float("nan")] * 16, "x"), (902, [0.0] * 16, "x"), (903, [None, 1.0], "x"), (904, [], "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string"), data


def test_top_k_is_exact(vectors):
    table, data = vectors
    whole = np.vstack([np.floor(1024 * data.astype(float)).astype(np.int64), np.zeros((1, 16), np.int64)])
    ids = np.append(np.arange(400), 902)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(table, F.col("vec_id") % 50 == 0).collect()}
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        assert [got[q, r + 1] for r in range(10)] == [(ids[i], scores[i]) for i in order]


def test_neighbours_are_found_with_ties_in_order(vectors):
    table, data = vectors
    rows = neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    found = {(r.query_id, r.vec_id) for r in rows}
    best = {(q, i) for q in range(0, 400, 10) for i in [i for i in np.argsort(-(unit @ unit[q]).round(12), kind="stable") if i != q][:5]}
    assert len(found & best) >= 0.9 * len(best)
    assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == 60] == [50, 51, 52, 53, 54]


def test_small_tables_give_all_other_vectors(spark):
    """Vectors that point away from the query count too when there are few."""
    data = np.random.default_rng(8).normal(size=(3, 64))
    rows = [(i, v.tolist()) for i, v in enumerate([*data, -data[0]])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3] and found[-1].vec_id == 3


def test_archive_round_trip_and_filters(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "same"), (2, "u2", "same"), (3, None, None), (4, "u4", "é" * 50_000), (5, "u5\r\nX: y", "")], "page_id long, url string, html string")
    warc.register_warc(spark)
    path = f"{scratch}/archive"
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    rows = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload is None
    assert rows["<urn:page:3>"].refers_to == "<urn:page:5>"
    assert rows["<urn:page:4>"].payload.decode() == "é" * 50_000
    assert rows["<urn:page:2>"].payload_digest == warc.payload_digest(b"same")
    found = spark.read.format("warc").load(path).where("record_type = 'response' and target_uri = 'u4'")
    assert [r.record_id for r in found.collect()] == ["<urn:page:4>"]


def test_archives_of_other_writers_are_read(spark, scratch):
    """Plain and compressed files; digests that are wrong, hexadecimal, of another kind or missing."""

    def record(name: str, payload: bytes, digest: str | None) -> bytes:
        headers = [f"WARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(payload)}"]
        headers += [f"WARC-Payload-Digest: {digest}"] if digest else []
        return f"WARC/1.0\r\n{'\r\n'.join(headers)}\r\n\r\n".encode() + payload + b"\r\n\r\n"

    right = "sha1:" + warc.payload_digest(b"one")
    plain = [record("a", b"one", right), record("b", b"x" * 200_000, right), record("c", b"\r\n\r\n", "md5:0123"), record("d", b"", None)]
    with open(f"{scratch}/plain.warc", "wb") as out:
        out.write(b"".join(plain))
    with open(f"{scratch}/packed.warc.gz", "wb") as out:
        out.write(gzip.compress(record("e", b"two" * 90_000, None)) + gzip.compress(record("f", b"one", "sha1:" + hashlib.sha1(b"one").hexdigest())))
    warc.register_warc(spark)
    rows = {r.record_id[1]: r for r in spark.read.format("warc").load(scratch).collect()}
    assert {k: len(r.payload) for k, r in rows.items()} == {"a": 3, "b": 200_000, "c": 4, "d": 0, "e": 270_000, "f": 3}
    assert {k: r.digest_matches for k, r in rows.items()} == {"a": True, "b": False, "c": None, "d": None, "e": None, "f": True}
    assert rows["c"].payload_digest == "md5:0123"


def test_an_empty_table_makes_an_empty_archive(spark, scratch):
    warc.register_warc(spark)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(f"{scratch}/none")
    assert spark.read.format("warc").load(f"{scratch}/none").count() == 0


def test_paths_are_resolved_as_spark_resolves_them(spark, scratch):
    assert arrow_uri(spark, scratch).endswith(scratch) and arrow_uri(spark, scratch).startswith("file:")
    assert arrow_scheme("s3a://bucket/folder") == "s3://bucket/folder"
    assert arrow_scheme("hdfs://name/folder") == "hdfs://name/folder"
