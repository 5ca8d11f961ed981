"""Continuous jobs fed in pieces, with a restart after every piece, equal
the batch jobs over the whole input."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from changefeed.plans import changes, flow
from changefeed.streaming import jobs
from tests.oracle import spark_rows

PIECES = 3


def _arrival_cut(table):
    """Piece of each record: records are cut at common arrival times, the
    running maximum timestamp of their partition by offset."""
    pdf = table.to_pandas()
    ts = pdf["timestamp"].astype("int64")
    arrival = ts.groupby(pdf["partition"]).transform(
        lambda s: s.loc[pdf.loc[s.index].sort_values("offset").index].cummax())
    return arrival.to_numpy()


def _write_pieces(table, piece, folder, name):
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    for i in range(PIECES):
        part = table.filter(piece == i)
        path = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        t = 1_700_000_000 + 100 * i
        os.utime(path, (t, t))


def _stage(src, dst, names, cuts):
    """Copy the tables ``names`` to ``dst`` split into pieces."""
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        _write_pieces(table, cuts(name, table), dst, name)


def _common_arrival_pieces(src):
    arrivals = {n: _arrival_cut(pq.read_table(os.path.join(src, f"{n}.parquet")))
                for n in ("proposal_feed", "card_feed")}
    allv = np.concatenate(list(arrivals.values()))
    edges = np.quantile(allv, [i / PIECES for i in range(1, PIECES)])

    def cuts(name, table):
        return np.searchsorted(edges, arrivals[name], side="left")
    return cuts


def _run_in_pieces(spark, src, staged, fn, names, cuts, scratch):
    """Reveal one piece per run and restart the job on the same checkpoint."""
    _stage(src, staged, names, cuts)
    live = os.path.join(scratch, "live")
    os.makedirs(live, exist_ok=True)
    for n in os.listdir(src):
        if n.endswith(".parquet") and n[:-8] not in names:
            os.symlink(os.path.join(src, n), os.path.join(live, n))
    work = os.path.join(scratch, "work")
    out = None
    for i in range(PIECES):
        for name in names:
            folder = f"{name}.parquet"
            os.makedirs(os.path.join(live, folder), exist_ok=True)
            f = f"part-{i:03d}.parquet"
            os.link(os.path.join(staged, folder, f), os.path.join(live, folder, f))
        out = fn(spark, live, max_files_per_trigger=1, work_dir=work)
    return out


@pytest.mark.parametrize("fn,batch", [
    (jobs.client_created_feed, flow.client_created_events),
    (jobs.onboarding_feed, flow.onboarding_routed),
    (jobs.latest_proposal_upserts, flow.latest_proposal_by_document),
], ids=["client_created_feed", "onboarding_feed", "latest_proposal_upserts"])
def test_joined_feeds_in_pieces(spark, tables_dir, scratch, fn, batch):
    names = ["proposal_feed", "card_feed"]
    cuts = _common_arrival_pieces(tables_dir)
    got = _run_in_pieces(spark, tables_dir, os.path.join(scratch, "staged"), fn, names, cuts, scratch)
    assert spark_rows(got) == spark_rows(batch(spark, tables_dir))


def test_unmatched_cards_in_pieces(spark, tables_dir, scratch):
    cuts = _common_arrival_pieces(tables_dir)
    got = _run_in_pieces(spark, tables_dir, os.path.join(scratch, "staged"), jobs.unmatched_cards_feed,
                         ["proposal_feed", "card_feed"], cuts, scratch)
    expected = flow.lookup_join_left(spark, tables_dir).where("proposal_key IS NULL").select(
        "document", "card_key", "cardnumber", "card_timestamp", "card_partition", "card_offset")
    assert spark_rows(got) == spark_rows(expected)


def _random_pieces(name, table):
    rng = np.random.default_rng(7)
    return rng.integers(0, PIECES, table.num_rows)


@pytest.mark.parametrize("fn,batch,table", [
    (jobs.proposal_created_feed, flow.proposal_created_events, "proposal_feed"),
    (jobs.card_created_feed, flow.card_created_events, "card_feed"),
    (jobs.client_product_topics, flow.clients_by_product, "client_feed"),
    (jobs.proposal_replica_upserts, changes.proposal_replica_merge, "proposal_changes"),
], ids=["proposal_created_feed", "card_created_feed", "client_product_topics", "proposal_replica_upserts"])
def test_unordered_feeds_in_pieces(spark, tables_dir, scratch, fn, batch, table):
    got = _run_in_pieces(spark, tables_dir, os.path.join(scratch, "staged"), fn, [table],
                         _random_pieces, scratch)
    assert spark_rows(got) == spark_rows(batch(spark, tables_dir))


@pytest.mark.parametrize("fn,batch,table", [
    (jobs.proposal_history_feed, changes.proposal_history, "proposal_changes"),
    (jobs.card_history_feed, changes.card_history, "card_changes"),
    (jobs.latest_proposal_upserts, flow.latest_proposal_by_document, "proposal_feed"),
], ids=["proposal_history_feed", "card_history_feed", "latest_proposal_upserts"])
def test_late_changes_are_applied(spark, tables_dir, scratch, fn, batch, table):
    got = _run_in_pieces(spark, tables_dir, os.path.join(scratch, "staged"), fn, [table],
                         _random_pieces, scratch)
    assert spark_rows(got) == spark_rows(batch(spark, tables_dir))


def test_changelog_has_every_event_once(spark, tables_dir, scratch):
    got = _run_in_pieces(spark, tables_dir, os.path.join(scratch, "staged"), jobs.proposal_table_changelog,
                         ["proposal_feed"], _random_pieces, scratch)
    events = flow.proposal_created_events(spark, tables_dir)
    assert spark_rows(got.select("partition", "offset")) == spark_rows(events.select("source_partition", "source_offset"))


def test_client_topics_stream_equals_batch_on_odd_tables(spark):
    from tests.conftest import data_dir

    odd = os.path.join(data_dir(), "odd")
    if not os.path.isdir(odd):
        pytest.skip(f"no tables at {odd}")
    got = jobs.client_product_topics(spark, odd)
    assert spark_rows(got) == spark_rows(flow.clients_by_product(spark, odd))


@pytest.mark.parametrize("feed", [jobs.proposal_history_feed, jobs.card_history_feed])
def test_history_needs_no_state_per_key(spark, tables_dir, scratch, feed):
    feed(spark, tables_dir, work_dir=scratch)
    assert os.path.isdir(os.path.join(scratch, "checkpoint", "commits"))
    assert not os.path.exists(os.path.join(scratch, "checkpoint", "state"))
