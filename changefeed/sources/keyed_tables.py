"""Current tables kept as files, one stored row for each key.

Continuous jobs merge every micro-batch into such tables. Rows are spread over
buckets by a hash of their key, and a merge rewrites the buckets that its keys
fall into. A commit, one small file, names the folder that holds each bucket of
every table and the micro-batch it belongs to, so readers see all tables as of
one batch, and a batch that is delivered again after a stop changes nothing.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.session import is_folder, write_text

BUCKETS = 64


def bucket_of(key: Column | str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class KeyedTables:
    """The tables under ``folder``: ``schemas`` gives each one's columns, and
    ``keys`` the column that a row is found by."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str], keys: dict[str, str]):
        self.spark, self.folder, self.schemas, self.keys = spark, folder, schemas, keys
        commits, self.batch, self.places = os.path.join(folder, "_commits"), None, {name: {} for name in schemas}
        if is_folder(spark, commits):
            # Each commit is complete, so the newest is enough.
            files = spark.read.option("pathGlobFilter", "*.json").text(commits, wholetext=True).select(
                F.get_json_object("value", "$.batch").cast("long").alias("batch"), "value")
            last = files.agg(F.max_by("value", "batch").alias("value")).first().value
            if last:
                last = json.loads(last)
                self.batch, self.places = last["batch"], last["places"]

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets."""
        wanted = self.places[name] if buckets is None else {str(b): self.places[name].get(str(b)) for b in buckets}
        paths = [path for path in wanted.values() if path]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def touched(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return [r.b for r in rows.select(bucket_of(self.keys[name]).alias("b")).distinct().collect()]

    def write(self, name: str, rows: DataFrame, buckets: list[int]) -> DataFrame:
        """Put ``rows``, all of them in ``buckets``, in place of what these
        hold; readers see it after :meth:`commit`. Returns the rows as
        written, with any columns the table does not keep."""
        path = os.path.join(self.folder, name, f"merge-{uuid.uuid4().hex}")
        bucketed = rows.withColumn("_bucket", bucket_of(self.keys[name]))
        # One task writes a bucket, so the number of files does not grow with the tasks before.
        bucketed.repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        written = {str(b): f"{path}/_bucket={b}" for b in buckets}
        self.places[name] = self.places[name] | {b: p if is_folder(self.spark, p) else None for b, p in written.items()}
        return self.spark.read.schema(bucketed.schema).parquet(path).drop("_bucket")

    def commit(self, batch: int) -> None:
        write_text(self.spark, os.path.join(self.folder, "_commits", f"{batch + 1:012}.json"),
                   json.dumps({"batch": batch, "places": self.places}))
        self.batch = batch
