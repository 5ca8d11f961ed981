"""Reading the captured tables and topic logs.

Every table lives at ``<tables_dir>/<name>.parquet``. Topic logs and change
tables may hold the same record more than once (a re-delivered copy keeps its
partition and offset), so readers of logs deduplicate on (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.session import is_folder

# Offsets per block when a per-partition scan over a log is split into
# independent pieces; see ``operators.segmented``.
OFFSET_BLOCK = 1 << 16


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files, in arrival order of the files.

    The table is either a single parquet file or a folder of parquet files
    appended over time; both are read with their declared schema.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(folder or "/")


def offset_block(offset: Column | str, block: int = OFFSET_BLOCK) -> Column:
    """Block number of an offset: offsets of one partition split into ranges."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(block)).cast("long")


def distinct_records(df: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """One row per log record: copies with equal (partition, offset) collapse.

    The deduplication groups on (partition, offset block, offset). The block
    is a function of the offset, so the result is the same as grouping on
    (partition, offset), but the shuffle is then hash-partitioned on
    (partition, block), which later per-partition scans of the same log
    reuse without another exchange.
    """
    cols = df.columns
    return (
        df.withColumn("_blk", offset_block("offset", block))
        .repartition("partition", "_blk")
        .dropDuplicates(["partition", "_blk", "offset"])
        .select(*cols)
    )
