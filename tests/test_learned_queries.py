"""Queries whose values are approximate or learned, checked against brute force and invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from barflow.plans import features, training
from barflow.schema import MODEL_INPUTS, SERIES
from barflow.session import work_path
from barflow.sources import tables
from oracle import data_dir


@pytest.fixture(scope="module")
def trained(spark):
    base = data_dir("sf0.001")
    return base, training.train_direction(spark, base, work_path(spark, "test-model", fresh=True))


def test_training_report_is_consistent(spark, trained):
    base, model = trained
    scored = model.result.model.transform(model.data)
    report = {r["split"]: r for r in training.split_report(scored, model.result.n_trees).collect()}
    shape = {
        r["split"]: r
        for r in training.split_shape_of(training.chrono_split_of(features.build_feature_table(spark, base)))
        .groupBy("split")
        .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
        .collect()
    }
    for split in ("train", "validation", "test"):
        assert report[split]["rows"] == shape[split]["rows"]
        assert report[split]["positives"] == shape[split]["positives"]
        for metric in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= report[split][metric] <= 1.0
        if report[split]["rows"]:
            assert report[split]["log_loss"] >= 0
    assert report["train"]["n_trees"] == model.result.n_trees


def test_importances_rank_and_csv(spark, trained):
    _, model = trained
    ranked = training.importances_frame(spark, model.result.model).orderBy("rank").collect()
    assert sorted(r["feature"] for r in ranked) == sorted(MODEL_INPUTS)
    assert sum(r["importance"] for r in ranked) == pytest.approx(1.0, abs=1e-6)
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranked, ranked[1:]))
    csv = spark.read.csv(model.importances_path, header=True).collect()
    assert [r["feature"] for r in csv] == [r["feature"] for r in ranked]


def test_saved_model_scores_reproducibly(spark, trained):
    base, model = trained
    rows = features.build_feature_table(spark, base)
    first = training.score_saved(spark, rows, model.model_dir).orderBy(*SERIES, "timestamp").collect()
    again = training.score_saved(spark, rows.repartition(3), model.model_dir).orderBy(*SERIES, "timestamp").collect()
    assert first == again
    assert all(0.0 <= r["prob_up"] <= 1.0 and r["prediction"] == int(r["prob_up"] > 0.5) for r in first)


def test_tuning_chooses_the_lowest_validation_loss(spark):
    rows = training.tune_on_validation(spark, data_dir("sf0.001")).collect()
    assert sorted((r["max_depth"], r["learning_rate"]) for r in rows) == sorted(training.TUNING_GRID)
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["val_log_loss"] == min(r["val_log_loss"] for r in rows)
    assert all(r["n_trees"] >= 1 for r in rows)
