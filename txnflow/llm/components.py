"""Connected components of an edge table, by alternating star contractions.

Each round links every node to smaller neighbours only, so long chains shrink
by a constant factor and stars of any size stay one row per node. All work is
joins and aggregations; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions import fs
from txnflow.llm.staging import write_once
from txnflow.session import work_dir


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for all nodes but the smallest.

    ``edges`` has two columns of one orderable type, in any direction; loops,
    repeated edges and edges with a null end add nothing.
    """
    spark = edges.sparkSession
    left, right = (F.col(f"`{c}`") for c in edges.columns)
    current = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), left.alias("l"), right.alias("r"))
    current = current.where("l != r").select("a", "b").distinct()
    before, old_path = None, None
    while True:
        path = work_dir(spark, "component-links")
        write_once(current, path)
        current = spark.read.schema(current.schema).parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if old_path:
            fs.delete_own(spark, old_path)
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, old_path = state, path
        current = _contract(current)
