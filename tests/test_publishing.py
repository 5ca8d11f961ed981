"""Jobs chained through topics: what they publish, stops, growing input, replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changefeed import jobs
from changefeed.functions.partitioning import murmur2
from changefeed.plans import flow, publishing, recovery
from changefeed.schemas import CARD_CREATED_TOPIC, CLIENT_CREATED_TOPIC, CLIENT_FIELDS, CLIENT_SUBJECT, PROPOSAL_CREATED_TOPIC
from changefeed.sources import topic_store
from changefeed.sources.avro_frames import decode_frames
from changefeed.sources.tables import read_table

_SOURCE = ["topic", "source_partition", "source_offset"]


def _plain_murmur2(data: bytes) -> int:
    """The published algorithm over whole numbers."""
    m, word = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    for i in range(0, len(data) // 4 * 4, 4):
        k = int.from_bytes(data[i:i + 4], "little") * m & word
        h = (h * m & word) ^ ((k ^ k >> 24) * m & word)
    if len(data) % 4:
        h = (h ^ int.from_bytes(data[len(data) // 4 * 4:], "little")) * m & word
    h = (h ^ h >> 13) * m & word
    return h ^ h >> 15


def test_keys_hash_as_log_clients_hash_them(spark):
    keys = [bytes(range(250 - i, 250)) for i in range(30)] + [b"12345678989", b"00000000000"]
    rows = spark.createDataFrame([(bytearray(k),) for k in keys] + [(None,)], "key binary").select("key", murmur2(F.col("key")).alias("h")).collect()
    assert all(r.h == (None if r.key is None else _plain_murmur2(bytes(r.key))) for r in rows)


def _published(spark, topics_dir, topic):
    found = topic_store.read_topic(spark, topics_dir, topic)
    return sorted(map(tuple, found.select(*_SOURCE, "timestamp", "key", "value").collect()))


def test_topics_hold_what_the_batch_jobs_give(spark, tables_dir, scratch):
    got = publishing.published_records(spark, tables_dir, scratch).persist()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()
    # Records of one key share a partition, and their offsets follow their order.
    rows = sorted(got.collect(), key=lambda r: (r.topic, bytes(r.key), r.timestamp, r.source_partition, r.source_offset))
    for a, b in zip(rows, rows[1:]):
        assert (a.topic, a.key) != (b.topic, b.key) or (a.partition == b.partition and a.offset < b.offset)
    registry = read_table(spark, tables_dir, "schema_versions")
    clients = decode_frames(got.where(F.col("topic") == CLIENT_CREATED_TOPIC), registry, CLIENT_SUBJECT, CLIENT_FIELDS)
    expected = flow.client_created_events(spark, tables_dir)
    columns = [*CLIENT_FIELDS, "source_partition", "source_offset"]
    assert sorted(map(tuple, clients.select(*columns).collect())) == sorted(
        map(tuple, expected.select(*CLIENT_FIELDS, "card_partition", "card_offset").collect()))
    routed = flow.onboarding_routed(spark, tables_dir).select("topic", "card_partition", "card_offset")
    assert sorted(map(tuple, got.where(F.col("topic").isin(*publishing.CLIENT_TOPICS)).select(*_SOURCE).collect())) == sorted(
        map(tuple, routed.collect()))


def test_stopped_and_repeated_runs_publish_every_record_once(spark, tables_dir, scratch, monkeypatch):
    """Input that grows between runs, with a stop just before each commit."""
    tables, topics, whole = (os.path.join(scratch, n) for n in ("tables", "topics", "whole"))
    read_table(spark, tables_dir, "schema_versions").write.parquet(f"{tables}/schema_versions.parquet")
    write_text = topic_store.write_text

    def stop(*_):
        raise InterruptedError

    for early in (True, False):
        for name in ("proposal_feed", "card_feed"):
            # Cut each log where its arrival passes one moment.
            log = topic_store.log_records(read_table(spark, tables_dir, name))
            log.where((F.col("arrival") < "2026-04-10") == F.lit(early)).drop("arrival").write.mode("append").parquet(f"{tables}/{name}.parquet")
        for job in publishing.FLOW:
            if early == job.startswith("client"):
                monkeypatch.setattr(topic_store, "write_text", stop)
                with pytest.raises(InterruptedError):
                    publishing.run_job(spark, job, tables, topics, "skip")
                monkeypatch.setattr(topic_store, "write_text", write_text)
            publishing.run_job(spark, job, tables, topics, "skip")
    publishing.run_job(spark, "card-created", tables, topics, "skip")  # nothing is new
    publishing.published_records(spark, tables_dir, whole)
    for topic in (PROPOSAL_CREATED_TOPIC, CARD_CREATED_TOPIC, CLIENT_CREATED_TOPIC, *publishing.CLIENT_TOPICS):
        assert _published(spark, topics, topic) == _published(spark, whole, topic)
        kept = topic_store.read_topic(spark, topics, topic)
        assert kept.select("partition", "offset").distinct().count() == kept.count()


def test_jobs_stop_at_a_bad_record_by_default(spark, tables_dir, scratch):
    with pytest.raises(Exception, match="(undecodable record|required fields .* missing) in cdc.* at partition \\d+ offset \\d+"):
        jobs.run(spark, " proposal-created ", tables_dir, scratch)
    with pytest.raises(Exception, match="undecodable frame .* at partition \\d+ offset \\d+"):
        jobs.run(spark, "client-feed-by-product", tables_dir, scratch)
    assert topic_store.read_topic(spark, scratch, PROPOSAL_CREATED_TOPIC).isEmpty()


def test_recovered_clients_are_published_once(spark, tables_dir, scratch):
    """The logs grow between two runs; a third finds nothing new."""
    tables, topics = os.path.join(scratch, "tables"), os.path.join(scratch, "topics")
    read_table(spark, tables_dir, "schema_versions").write.parquet(f"{tables}/schema_versions.parquet")
    for name in ("proposal_feed", "card_feed"):
        log = topic_store.log_records(read_table(spark, tables_dir, name))
        log.where("arrival < '2026-04-10'").drop("arrival").write.parquet(f"{tables}/{name}.parquet")
    publishing.run_job(spark, "client-created", tables, topics)
    first = recovery.recovered_clients(spark, tables, topics).collect()
    both = recovery.recovered_clients(spark, tables_dir, topics).collect()
    again = recovery.recovered_clients(spark, tables_dir, topics).collect()
    assert 0 < len(first) < len(both) and set(first) <= set(both) and sorted(both) == sorted(again)
    assert len({r.card_key for r in both}) == len(both)
    sent = topic_store.read_topic(spark, topics, CLIENT_CREATED_TOPIC)
    clients = decode_frames(sent, read_table(spark, tables_dir, "schema_versions"), CLIENT_SUBJECT, CLIENT_FIELDS)
    assert sorted(map(tuple, clients.select(*CLIENT_FIELDS).collect())) == sorted(tuple(r[f] for f in CLIENT_FIELDS) for r in both)
    assert sent.select("partition", "offset").distinct().count() == sent.count()


def test_records_are_worked_out_once_to_be_published(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(n):
        seen.add(1)
        return b"v%d" % n

    # Records made up for the test.
    records = spark.range(40).select(
        F.lit("letters").alias("topic"), F.timestamp_seconds("id").alias("timestamp"), F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
        F.udf(counted, "binary")("id").alias("value"), F.lit(0).alias("source_partition"), F.col("id").alias("source_offset"),
        *[F.lit(None).cast("string").alias(c) for c in ("source_topic", "outcome", "reason")])
    topic_store.JobRun(spark, scratch, "copy").publish(records, ["letters"], 3)
    assert topic_store.read_topic(spark, scratch, "letters").count() == 40
    assert seen.value == 40
