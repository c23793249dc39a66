"""Physical plan shape of the main jobs: pushdown, pruning, shuffle count, no row-at-a-time Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from barflow.plans import features
from oracle import data_dir


def _plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_feature_table_plan(spark):
    df = features.build_feature_table(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan, "deduplication should share the numbering shuffle"
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert scans and all("received_at" not in s for s in scans)
    # Rows with all their values are dealt once by (series, chunk); the moving average's carry reads volumes only.
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(exchange, symbol, timeframe, _chunk" in line]
    assert sum("REPARTITION_BY_NUM" in line for line in wide) == 1


def test_jobs_without_the_moving_average_have_no_python_step(spark):
    base = data_dir("sf0.001")
    for df in [
        features.volume_spike_direction(spark, base),
        features.head_per_series(spark, base),
        features.spike_forward_returns(spark, base),
        features.features_without_average(spark, base),
    ]:
        plan = _plan(df)
        assert "Pandas" not in plan and "Python" not in plan and "Arrow" not in plan


def test_series_filter_reaches_the_scan(spark):
    df = features.build_feature_table(spark, data_dir("sf0.001")).where(F.col("symbol") == "VRX/USDQ")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert any("symbol" in p for p in pushed)
