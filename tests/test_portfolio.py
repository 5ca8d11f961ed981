"""The holder table kept from changes in any split and order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changefeed.sources.tables import read_table
from changefeed.streaming import portfolio


def test_splits_repeats_and_restarts_give_the_same_holders(spark, tables_dir, scratch, monkeypatch):
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    for name in ("proposal_rows", "card_rows"):
        read_table(spark, tables_dir, name).write.parquet(f"{tables}/{name}.parquet")
    commit = portfolio.KeyedTables.commit

    def stop(store, batch):
        if batch == 0 and not stopped:
            stopped.append(batch)
            raise InterruptedError("stopped before its commit")
        commit(store, batch)

    stopped: list[int] = []
    monkeypatch.setattr(portfolio.KeyedTables, "commit", stop)
    for part in (2, 0, 1):  # later changes first, and some of them again
        for name in ("proposal_changes", "card_changes"):
            changes = read_table(spark, tables_dir, name)
            chosen = (F.xxhash64("offset") % 3 == part - 1) | (F.xxhash64("offset") % 3 == part) | (F.col("offset") % 7 == 0)
            changes.where(chosen).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
        try:
            portfolio.keep_portfolio(spark, tables, work).awaitTermination()
        except Exception as failed:
            assert "stopped before its commit" in str(failed)
            portfolio.keep_portfolio(spark, tables, work).awaitTermination()
    for name in ("proposal_changes", "card_changes"):
        read_table(spark, tables_dir, name).write.mode("append").parquet(f"{tables}/{name}.parquet")
    portfolio.keep_portfolio(spark, tables, work, max_files_per_trigger=1).awaitTermination()
    assert stopped
    got = portfolio.current_holders(spark, work)
    assert got.select("document").distinct().count() == got.count()
    assert sorted(map(str, got.collect())) == sorted(map(str, portfolio.holder_portfolio(spark, tables_dir).collect()))
