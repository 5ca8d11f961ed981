"""Topics kept as files, written by jobs that may stop at any point.

A run of a job reads what is new in its inputs, publishes records and ends
with a commit: one small file that names the folders the run wrote, how far it
has read every partition of its inputs, and the next offset of every partition
it writes. Readers see committed folders only. A run that stops before its
commit leaves folders that nothing reads, and the next one starts from the last
commit, so no record is lost and none is published twice.

A topic is the folder ``<topics_dir>/<topic>``, with one folder for each run.
Its records hold ``key``, ``value``, ``partition``, ``offset`` and
``timestamp``, and where they come from: ``source_partition`` and
``source_offset``. Jobs may share a topic, and take turns at writing it: one run
at a time is active for each topic.

Records that a job rejects go to the topic ``dead-letters`` in the same
commit, with their key and value as received, their ``source_topic``, and
``outcome`` and ``reason``.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.partitioning import key_partition
from changefeed.operators.graph import write_table
from changefeed.operators.numbering import number_rows
from changefeed.operators.temporal import log_records
from changefeed.session import is_folder, write_text

DEAD_LETTERS = "dead-letters"
_COMMITS = "_commits"

TOPIC_RECORD = ("partition int, offset long, timestamp timestamp, key binary, value binary, source_partition int, "
                "source_offset long, source_topic string, outcome string, reason string")
# Rows given to JobRun.publish: the topic, and what a job knows of a record.
PUBLISHED = ("topic", "timestamp", "key", "value", "source_partition", "source_offset", "source_topic", "outcome", "reason")
_SOURCE = ["source_topic", "source_partition", "source_offset"]
# Partitions of every topic of the flow.
PARTITIONS = 6


def _commits(spark: SparkSession, topics_dir: str) -> list[dict]:
    """All commits, oldest first; a few lines each, one for every run."""
    folder = os.path.join(topics_dir, _COMMITS)
    if not is_folder(spark, folder):
        return []
    texts = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True).collect()
    return sorted((json.loads(t.value) for t in texts), key=lambda c: (c["job"], c["run"]))


def read_topic(spark: SparkSession, topics_dir: str, topic: str) -> DataFrame:
    """All committed records of a topic."""
    folders = [os.path.join(topics_dir, topic, c["folder"]) for c in _commits(spark, topics_dir) if topic in c["topics"]]
    found = spark.read.schema(TOPIC_RECORD).parquet(*folders) if folders else spark.createDataFrame([], TOPIC_RECORD)
    return found.withColumn("topic", F.lit(topic))


def _by_key(values: dict[str, int], key: Column, default: int) -> Column:
    """``values[key]``; one entry for each topic partition."""
    if not values:
        return F.lit(default).cast("long")
    entries = F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*[F.lit(v).cast("long") for v in values.values()]))
    return F.coalesce(F.try_element_at(entries, key), F.lit(default).cast("long"))


class JobRun:
    """One run of ``job``, from its last commit to the next."""

    def __init__(self, spark: SparkSession, topics_dir: str, job: str):
        self.spark, self.topics_dir, self.job = spark, topics_dir, job
        commits = _commits(spark, topics_dir)
        self.done = [c for c in commits if c["job"] == job]
        self.last = self.done[-1] if self.done else {"run": 0, "read": {}, "latest": {}, "state": None}
        self.next: dict[str, int] = {}
        for commit in commits:
            for place, offset in commit["next"].items():
                self.next[place] = max(offset, self.next.get(place, 0))
        self.read, self.latest = dict(self.last["read"]), dict(self.last["latest"])

    def new_records(self, name: str, log: DataFrame) -> DataFrame:
        """The records of ``log`` (an input called ``name``) that no earlier
        run has read, without copies and with their ``arrival``.

        The end of the run is fixed first, so records that come in meanwhile
        are left to the next one.
        """
        place = F.concat(F.lit(f"{name}/"), F.col("partition").cast("string"))
        fresh = log.where(F.col("offset") >= _by_key(self.read, place, 0))
        ends = fresh.groupBy("partition").agg(
            (F.max("offset") + 1).alias("end"), F.unix_micros(F.max("timestamp").cast("timestamp")).alias("latest")).collect()
        before = F.timestamp_micros(_by_key(self.latest, place, -(1 << 62) // 1000))
        for r in ends:
            at = f"{name}/{r.partition}"
            self.read[at], self.latest[at] = r.end, max(r.latest, self.latest.get(at, r.latest))
        taken = log_records(fresh.where(F.col("offset") < _by_key(self.read, place, 0)))
        return taken.withColumn("arrival", F.greatest("arrival", before))

    def state(self, schema: str) -> DataFrame:
        """What the last run kept for this one."""
        if not self.last["state"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.last["state"])

    def all_states(self, schema: str) -> DataFrame:
        """What all runs of the job kept, for jobs that keep only what is new."""
        kept = [c["state"] for c in self.done if c["state"]]
        return self.spark.read.schema(schema).parquet(*kept) if kept else self.spark.createDataFrame([], schema)

    def not_yet_published(self, records: DataFrame, topics: Sequence[str]) -> DataFrame:
        """``records`` whose source has no record in ``topics`` yet."""
        for topic in topics:
            known = read_topic(self.spark, self.topics_dir, topic).select("topic", *_SOURCE)
            records = records.join(known, ["topic", *_SOURCE], "left_anti")
        return records

    def publish(self, records: DataFrame, topics: Sequence[str], partitions: int, state: DataFrame | None = None) -> None:
        """Write ``records`` (columns ``PUBLISHED``) to ``topics``, keep
        ``state`` for the next run, and commit.

        Equal keys share a partition, and offsets rise with the timestamp and
        the place of the source there. Records without a key stay together
        with those of their source's partition.
        """
        folder = f"run-{uuid.uuid4().hex}"
        own = F.coalesce(key_partition(F.col("key"), partitions), F.col("source_partition") % partitions)
        # Numbering reads its rows twice, so they are written first: records are decoded once.
        rows = write_table(records.select(*PUBLISHED, own.alias("partition")), "publishing")
        numbered = number_rows(rows, ["topic", "partition"], [F.col(c) for c in ("timestamp", "source_partition", "source_offset")], "offset")
        place = F.concat("topic", F.lit("/"), F.col("partition").cast("string"))
        numbered = numbered.withColumn("offset", F.col("offset") + _by_key(self.next, place, 0))
        following = dict(self.next)
        for topic in topics:
            path = os.path.join(self.topics_dir, topic, folder)
            numbered.where(F.col("topic") == topic).select(*[c.split()[0] for c in TOPIC_RECORD.split(", ")]).write.parquet(path)
            ends = self.spark.read.schema(TOPIC_RECORD).parquet(path).groupBy("partition").agg(F.max("offset").alias("last"))
            following |= {f"{topic}/{r.partition}": r.last + 1 for r in ends.collect()}
        kept = None
        if state is not None:
            kept = os.path.join(self.topics_dir, "_state", self.job, folder)
            state.write.parquet(kept)
        number = self.last["run"] + 1
        commit = {"job": self.job, "run": number, "folder": folder, "topics": list(topics), "read": self.read,
                  "latest": self.latest, "next": following, "state": kept}
        write_text(self.spark, os.path.join(self.topics_dir, _COMMITS, f"{self.job}-{number:09}.json"), json.dumps(commit))
