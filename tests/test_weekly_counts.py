"""Weekly counts after stops, and over logs that grow."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changefeed.operators.temporal import log_records
from changefeed.plans import flow
from changefeed.sources.tables import read_table
from changefeed.streaming import weekly_counts


def test_stops_and_growing_logs_neither_lose_nor_repeat_counts(spark, tables_dir, scratch, monkeypatch):
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    commit, stopped = weekly_counts.KeyedTables.commit, []

    def stop(store, batch):
        # Once before a commit, and once after it but before the stream's own.
        if batch == 1 and len(stopped) < 2:
            stopped.append(batch)
            if len(stopped) == 2:
                commit(store, batch)
            raise InterruptedError("stopped in a micro-batch")
        commit(store, batch)

    monkeypatch.setattr(weekly_counts.KeyedTables, "commit", stop)
    for early in (True, False):
        for name in ("proposal_feed", "card_feed"):
            log = log_records(read_table(spark, tables_dir, name))
            chosen = (F.col("arrival") < "2026-03-23") if early else (F.col("arrival") >= "2026-03-23") & (F.col("arrival") < "2026-04-06")
            log.where(chosen).drop("arrival").write.mode("append").parquet(f"{tables}/{name}.parquet")
        for _ in range(2 if early else 0):
            with pytest.raises(Exception, match="stopped in a micro-batch"):
                weekly_counts.count_weeks(spark, tables, work)
        weekly_counts.count_weeks(spark, tables, work)
    assert len(stopped) == 2
    got = weekly_counts.counted_weeks(spark, work)
    weeks = got.select("week").distinct().count()
    assert weeks == 5 and got.count() == weeks * len(flow.STAGE_OUTCOMES)
    total = got.groupBy("stage", "outcome").agg(F.sum("records").alias("records"))
    assert sorted(map(tuple, total.collect())) == sorted(map(tuple, flow.onboarding_stage_counts(spark, tables).collect()))
