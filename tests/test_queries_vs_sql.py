"""Every query that has reference SQL equals it, on the small scale and on
the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from changefeed.plans import changes, flow
from changefeed.streaming import jobs as streaming_jobs
from changefeed.streaming import portfolio, weekly_counts
from tests.conftest import data_dir
from tests.oracle import compare, duck_connection

STREAMING = {
    "batch_stage_counts": (weekly_counts.batch_stage_counts, flow.WEEKLY_STAGE_COUNTS_SQL),
    "holder_portfolio": (portfolio.holder_portfolio, portfolio.HOLDER_PORTFOLIO_SQL),
    "proposal_created_feed": (streaming_jobs.proposal_created_feed, flow.PROPOSAL_CREATED_EVENTS_SQL),
    "card_created_feed": (streaming_jobs.card_created_feed, flow.CARD_CREATED_EVENTS_SQL),
    "client_created_feed": (streaming_jobs.client_created_feed, flow.CLIENT_CREATED_EVENTS_SQL),
    "onboarding_feed": (streaming_jobs.onboarding_feed, flow.ONBOARDING_ROUTED_SQL),
    "latest_proposal_upserts": (streaming_jobs.latest_proposal_upserts, flow.LATEST_PROPOSAL_BY_DOCUMENT_SQL),
    "proposal_replica_upserts": (streaming_jobs.proposal_replica_upserts, changes.PROPOSAL_REPLICA_MERGE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    d = os.path.join(data_dir(), request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no tables at {d}")
    return d, duck_connection(d)


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_stream_equals_sql(spark, scale, name):
    d, con = scale
    fn, sql = STREAMING[name]
    assert compare(fn(spark, d), con, sql) is None
