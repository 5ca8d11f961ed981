"""Reading and writing topics of a Kafka cluster, and logs kept as files.

The Kafka forms use Spark's own source and sink and need its connector on the
classpath. Topics that jobs keep as files are in ``topic_store``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from changefeed.sources.tables import read_table, read_table_stream


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish topic records with Spark's Kafka sink (key, value, topic,
    partition columns). Needs the Kafka connector on the classpath."""
    (records.select("key", "value", "topic", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def read_kafka(spark, bootstrap_servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None):
    """Read a topic from its earliest offset (on first start) as raw records:
    ``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``.
    ``max_offsets_per_trigger`` bounds the records of one micro-batch, and
    with it the state work of each batch. Needs the Kafka connector on the
    classpath."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def read_log(spark, source: str, streaming: bool = False, *, kafka_servers: str | None = None,
             max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None):
    """Raw records of a log from its first record: a Kafka topic when
    ``kafka_servers`` is given, else a folder or file of Parquet records."""
    if kafka_servers:
        return read_kafka(spark, kafka_servers, source, streaming,
                          max_offsets_per_trigger=max_offsets_per_trigger)
    folder, name = os.path.split(source.rstrip("/"))
    name = name[:-len(".parquet")] if name.endswith(".parquet") else name
    if streaming:
        return read_table_stream(spark, folder, name, max_files_per_trigger)
    return read_table(spark, folder, name)
