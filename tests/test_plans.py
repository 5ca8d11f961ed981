"""Physical plan shape: where the work runs and how often data moves."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from changefeed.operators.temporal import log_records
from changefeed.plans import changes, flow
from changefeed.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _python_nodes(plan: str) -> int:
    return len(re.findall(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan))


def test_batch_flow_runs_without_python(spark, tables_dir):
    for df in (changes.onboarding_end_to_end(spark, tables_dir),
               flow.lookup_join_left(spark, tables_dir),
               flow.client_created_events(spark, tables_dir)):
        assert _python_nodes(_plan(df)) == 0


def test_log_deduplication_and_arrival_share_one_large_shuffle(spark, tables_dir):
    plan = _plan(log_records(read_table(spark, tables_dir, "card_feed")))
    # One exchange moves whole records; the rest move per-block maxima.
    full = re.findall(r"Exchange hashpartitioning\(partition#\d+, _log_blk#\d+L?, \d+\), REPARTITION_BY_COL", plan)
    assert len(full) == 1
    assert "value" not in " ".join(re.findall(r"Exchange hashpartitioning\(partition#\d+, \d+\)[^\n]*", plan))


def test_decoding_parses_each_record_once(spark, tables_dir):
    plan = _plan(flow.proposal_created_events(spark, tables_dir))
    assert plan.count("from_json") == 1


def test_avro_decoder_runs_once(spark, tables_dir):
    plan = _plan(flow.clients_by_product(spark, tables_dir))
    assert _python_nodes(plan) == 1


def test_stream_copy_removal_keeps_state_per_partition(spark, tables_dir):
    from changefeed.sources.tables import read_table_stream
    from changefeed.streaming.jobs import once_per_record

    raw = read_table_stream(spark, tables_dir, "proposal_feed")
    plan = once_per_record(raw)._jdf.queryExecution().analyzed().toString()
    # No per-record deduplication state: copies are dropped by a stateful
    # step keyed by topic partition.
    assert "Deduplicate" not in plan
    assert "TransformWithStateInPySpark" in plan


def test_stream_copy_removal_splits_topic_partitions(spark, tables_dir):
    from changefeed.sources.tables import read_table_stream
    from changefeed.streaming.jobs import once_per_record

    plan = once_per_record(read_table_stream(spark, tables_dir, "client_feed"))._jdf.queryExecution().analyzed().toString()
    step = next(line for line in plan.splitlines() if "TransformWithStateInPySpark" in line)
    assert "offset_block" in step or "offset_block" in plan.split(step, 1)[1].splitlines()[1]


def test_key_hash_reads_the_key_once(spark):
    from changefeed.functions.partitioning import murmur2

    plan = spark.range(1).select(murmur2(F.encode(F.col("id").cast("string"), "UTF-8")))._jdf.queryExecution().analyzed().toString()
    # The key stands in the expression once, and in the column's name.
    assert plan.lower().count("encode(") == 2


def test_records_are_decoded_once_to_be_published(spark, tables_dir):
    from changefeed.plans.publishing import _outcomes
    from changefeed.schemas import PROPOSAL_FIELDS
    from changefeed.sources.json_feed import decode_json

    records = read_table(spark, tables_dir, "proposal_feed").withColumn("arrival", F.col("timestamp"))
    events = _outcomes(decode_json(records, PROPOSAL_FIELDS), F.lit("t"), F.col("proponentdocument"), PROPOSAL_FIELDS, 1, PROPOSAL_FIELDS)
    # Leaving tombstones out does not check all values before they are checked.
    assert events._jdf.queryExecution().optimizedPlan().toString().count("lengthOfJsonArray") == 1


def _lookups(df) -> int:
    """How often the proposals in force are looked up."""
    return len(re.findall(r"Join LeftOuter, [^\n]*_seg_bucket#", df._jdf.queryExecution().optimizedPlan().toString()))


def test_stage_counts_look_each_card_up_once(spark, tables_dir):
    assert _lookups(flow.onboarding_stage_counts(spark, tables_dir)) == 1


def test_weekly_funnel_looks_each_card_up_once(spark, tables_dir):
    assert _lookups(flow.onboarding_funnel_weekly(spark, tables_dir)) == 1
