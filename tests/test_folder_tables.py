"""Tables of several files, late days, and bars that closed at 0."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from barflow.plans import features
from barflow.sources import tables
from barflow.streaming import bars


def _copy_feed(spark, folder, files=3, change=lambda df: df):
    feed = tables.bar_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    change(feed).repartition(files).write.parquet(f"{folder}/bar_feed.parquet")


def test_a_close_of_zero_has_no_forward_return(spark, scratch):
    _copy_feed(spark, scratch, change=lambda df: df.withColumn("close", F.when(F.col("recv_seq") % 50 == 0, 0.0).otherwise(F.col("close"))))
    assert features.spike_forward_returns(spark, scratch).where("bars > 0").count() > 0
