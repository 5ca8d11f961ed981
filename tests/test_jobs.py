"""The job launcher, the event contract check and taps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changefeed import jobs
from changefeed.operators.metrics import count_where, tap
from changefeed.sources.json_feed import require_fields
from changefeed.sources.logs import read_log


def test_job_names_are_trimmed_and_checked():
    assert jobs.job_by_name("  onboarding \n") is jobs.JOBS["onboarding"]
    with pytest.raises(ValueError, match="unknown job"):
        jobs.job_by_name("onboard")
    with pytest.raises(ValueError):
        jobs.job_by_name("   ")


def test_read_log_gives_every_record(spark, tables_dir):
    path = os.path.join(tables_dir, "card_feed.parquet")
    assert read_log(spark, path).count() == spark.read.parquet(path).count()
    assert read_log(spark, path, streaming=True).isStreaming


def _events(spark):
    rows = [(0, 1, "k1", "D1", "CREATED"), (0, 2, "k2", None, "CREATED"), (0, 3, None, None, "X")]
    return spark.createDataFrame(rows, "partition int, offset long, key string, doc string, status string")


def test_require_fields_modes(spark):
    df = _events(spark)
    assert [r.offset for r in require_fields(df, ["key", "doc"], "skip").collect()] == [1]
    flagged = {r.offset: r.missing for r in require_fields(df, ["key", "doc"], "flag").collect()}
    assert flagged == {1: [], 2: ["doc"], 3: ["key", "doc"]}
    # Two records break the contract in different tasks; whichever task
    # fails first names its record, so either exact message is right.
    with pytest.raises(Exception, match=r"fields (doc missing at partition 0 offset 2|"
                                        r"key, doc missing at partition 0 offset 3)"):
        require_fields(df, ["key", "doc"], "fail").select("offset").collect()


def test_tap_counts_without_changing_rows(spark):
    df = _events(spark)
    tapped, obs = tap(df, "reads", count_where("no_doc", F.col("doc").isNull()))
    assert tapped.count() == 3
    assert obs.get["no_doc"] == 2
