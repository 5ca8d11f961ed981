"""Latest proposals kept from one micro-batch to the next."""

from __future__ import annotations

from datetime import datetime

from changefeed.streaming import in_force

_FIELDS = ("src string, partition int, offset long, timestamp timestamp, outcome string, document string, key string, "
           "proposalnumber string, product string, cardnumber string, status string, deleted string")


def _run(spark, store, number, result, *records):
    """The rows that a micro-batch of (src, offset, key) writes; documents and
    keys are made up for the test."""
    rows = [(src, 0, offset, datetime(2026, 3, 2, 0, 0, offset), "event", "doc", key, "1", "private", None, "CREATED", "false")
            for src, offset, key in records]
    written = []
    in_force.apply_batch(store, spark.createDataFrame(rows, _FIELDS), number, result, lambda df, _: written.extend(df.collect()))
    return written


def test_cards_find_proposals_of_earlier_batches_once(spark, scratch):
    store = in_force.open_store(spark, scratch)
    first = _run(spark, store, 0, in_force.cards_in_force, ("card", 1, "early"), ("proposal", 2, "p2"), ("card", 3, "c3"), ("proposal", 4, "p4"))
    assert {r.card_key: r.p_key for r in first} == {"early": None, "c3": "p2"}
    store = in_force.open_store(spark, scratch)  # started again
    assert _run(spark, store, 0, in_force.cards_in_force, ("card", 1, "early")) == []
    # A late proposal of an earlier place does not replace the one in force.
    assert [r.p_key for r in _run(spark, store, 1, in_force.cards_in_force, ("card", 5, "c5"))] == ["p4"]
    _run(spark, store, 2, in_force.cards_in_force, ("proposal", 0, "p0"))
    assert [r.p_key for r in _run(spark, store, 3, in_force.cards_in_force, ("card", 6, "c6"))] == ["p4"]


def test_changelog_names_the_replaced_proposal_across_batches(spark, scratch):
    store = in_force.open_store(spark, scratch)
    first = _run(spark, store, 0, in_force.replaced_proposals, ("proposal", 1, "p1"), ("proposal", 2, "p2"))
    second = _run(spark, store, 1, in_force.replaced_proposals, ("proposal", 3, "p3"))
    assert {r.key: (r.previous_key, r.previous_offset) for r in first + second} == {
        "p1": (None, None), "p2": ("p1", 1), "p3": ("p2", 2)}


def test_events_are_stamped_once_for_all_that_read_them(spark, scratch):
    read = []

    def result(known, proposals, events):
        joined = in_force.cards_in_force(known, proposals, events)
        leaves = joined._jdf.queryExecution().optimizedPlan().collectLeaves()
        read.extend(leaves.apply(i).output().mkString(" ") for i in range(leaves.size()))
        return joined

    rows = _run(spark, in_force.open_store(spark, scratch), 0, result, ("proposal", 1, "p1"), ("card", 2, "c2"), ("card", 2, "c2"))
    assert [r.p_key for r in rows] == ["p1", "p1"]
    # Records come with their arrival, which is not worked out again.
    records = [columns for columns in read if "outcome#" in columns]
    assert records and all("arrival#" in columns for columns in records)
