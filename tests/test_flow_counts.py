"""Counts of the flow over small logs with odd records, all made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from changefeed.plans import flow

_LOG = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def _proposal(document, product, op="c"):
    return json.dumps({"key": "p", "proposalnumber": "1", "proponentdocument": document, "product": product, "status": "NEW", "__op": op})


def _card(document, op="c"):
    return json.dumps({"key": "c", "cardnumber": "1", "portadordocument": document, "status": "NEW", "__op": op})


@pytest.fixture
def write_logs(spark, scratch):
    def write(proposals, cards):
        for name, start, values in (("proposal_feed", 0, proposals), ("card_feed", 30, cards)):
            rows = [(b"k", None if v is None else bytearray(v, "utf-8"), name, 0, i, dt.datetime(2026, 3, 2, 12, 0, start + i)) for i, v in enumerate(values)]
            # The first record is delivered twice.
            spark.createDataFrame(rows + rows[:1], _LOG).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


PROPOSALS = [_proposal("a", "PRIVATE"), _proposal("b", "other"), None, "{", _proposal(None, "private"), _proposal("", "consignado", "u")]
# Two cards of one holder, one whose product has no topic, one without a proposal, an empty and a missing document.
CARDS = [_card("a"), _card("a", "u"), _card("b"), _card("d"), _card(""), _card(None), None]


def test_each_outcome_of_odd_records_counts_once(spark, write_logs):
    got = {(r.stage, r.outcome): r.records for r in flow.onboarding_stage_counts(spark, write_logs(PROPOSALS, CARDS)).collect()}
    assert got == {
        ("proposal_read", "event"): 3, ("proposal_read", "tombstone"): 1, ("proposal_read", "undecodable"): 1, ("proposal_read", "incomplete"): 1,
        ("card_read", "event"): 5, ("card_read", "tombstone"): 1, ("card_read", "undecodable"): 0, ("card_read", "incomplete"): 1,
        ("client", "matched"): 4, ("client", "unmatched"): 1, ("route", "event-new-client-private"): 2,
        ("route", "event-new-client-consignado"): 1, ("route", "dropped"): 1}


def test_empty_logs_count_nothing(spark, write_logs):
    assert {r.records for r in flow.onboarding_stage_counts(spark, write_logs([], [])).collect()} == {0}


def test_weekly_funnel_counts_odd_records_once(spark, write_logs):
    # Only creations count as proposals and cards; every matched card is a client.
    assert [tuple(r) for r in flow.onboarding_funnel_weekly(spark, write_logs(PROPOSALS, CARDS)).collect()] == [(dt.date(2026, 3, 2), 2, 4, 4, 3)]
