"""Connected components as iterated DataFrame joins.

The graph is given as links between members and hubs: two members belong
together when a chain of shared hubs connects them. (An ordinary edge is a
hub with two members.) Each member gets the least member of its component.

Every round sends labels to the hubs (minimum per hub), back to the members
(minimum per member), then jumps each label to its own label, which halves
chain lengths. Rounds repeat until no label changes. Every join reads two
written tables, so adaptive execution can split a hub or a component that
holds a large share of all rows, and an executor lost between rounds costs
no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.session import new_work_dir


def write_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared working folder and
    read back: cuts its lineage and gives the planner its true size."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, member: str, hub: str) -> DataFrame:
    """Label every ``member`` of ``links`` with the least member of its
    connected component. Returns (``member``, ``component``)."""
    links = write_table(links.select(F.col(member).alias("_m"), F.col(hub).alias("_h"))
                        .where(F.col("_m").isNotNull() & F.col("_h").isNotNull()).distinct(), "links")
    labels = None
    while True:
        labelled = links.withColumn("_c", F.col("_m")) if labels is None else links.join(labels, "_m")
        hubs = labelled.groupBy("_h").agg(F.min("_c").alias("_hc"))
        pulled = links.join(write_table(hubs, "hubs"), "_h").groupBy("_m").agg(F.min("_hc").alias("_c"))
        pulled = write_table(pulled, "pulled")
        # Jump: a member takes its label's label, which is never greater.
        via = pulled.select(F.col("_m").alias("_c"), F.col("_c").alias("_far"))
        jumped = write_table(pulled.join(via, "_c").select("_m", F.col("_far").alias("_c")), "labels")
        if labels is not None and jumped.join(labels.withColumnRenamed("_c", "_old"), "_m").where(
                F.col("_c") != F.col("_old")).isEmpty():
            return labels.select(F.col("_m").alias(member), F.col("_c").alias("component"))
        labels = jumped
