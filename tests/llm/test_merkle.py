"""Manifests against a plain computation of the same trees."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barflow.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, size string, tree string"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 26, 27, 28, 81, 100])
def test_nodes_stand_where_their_position_says(size):
    levels = _levels([_digest(str(i)) for i in range(size)])
    height = merkle.height_of(size)
    log = merkle.append_log(levels[0], height)
    assert len(levels) == height + 1 and len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[merkle.position(level, i, size, height)] for i in range(len(nodes))] == nodes


@pytest.fixture(scope="module")
def rows():
    """One source is larger than a block; the others are odd."""
    large = [(i, "large", "xx", 4, f"text {i}", "clash", "clash") for i in range(merkle.WIDTH + 20)]
    odd = [(5000, None, None, None, None, None, None), (5001, "", "", 0, "", None, None), (5002, "é", "xx", None, "é\n" * 50_000, None, None), (5003, None, "xx", 1, "a\nb", None, None)]
    return large + odd


def test_proofs_lead_to_the_root(spark, scratch, rows):
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/manifest")
    sources = [[r for r in rows if r[1] == s] for s in (None, "", "large", "é")]
    roots = [_levels([_leaf(r) for r in part])[-1][0] for part in sources]
    assert manifest.root == _levels(roots)[-1][0]
    proofs = merkle.prove(manifest, manifest.entries).withColumn("folded", merkle.folded("digest")).collect()
    assert {r.doc_id: r.digest for r in proofs} == {r[0]: _leaf(r) for r in rows}
    assert {r.folded for r in proofs} == {manifest.root}
    assert {(r.source, r.subroot) for r in proofs} == set(zip((None, "", "large", "é"), roots))


def test_changed_and_new_documents_are_found(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build_manifest(docs, f"{scratch}/manifest")
    changed = docs.withColumn("text", F.translate("text", "\n", "")).unionByName(spark.createDataFrame([(9999, "new", None, None, "x", None, None)], SCHEMA))
    found = merkle.audit(changed, manifest)
    assert {r.doc_id for r in found.where("not verified").collect()} == {5002, 5003, 9999}
    assert found.count() == len(rows) + 1


def test_repeated_rows_and_empty_tables(spark, scratch):
    twice = spark.createDataFrame([(1, "a", "xx", 1, "x", None, None)] * 2 + [(None, "a", "xx", 1, "y", None, None)], SCHEMA)
    found = merkle.audit(twice, merkle.build_manifest(twice, f"{scratch}/twice"))
    assert found.where("verified").count() == 3
    none = merkle.build_manifest(twice.limit(0), f"{scratch}/none")
    assert none.root is None and merkle.audit(twice.limit(0), none).count() == 0
    assert merkle.audit(twice, none).where("not verified").count() == 3
