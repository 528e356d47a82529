"""Connected components of a link table, as joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import materialize, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all linked nodes.

    ``links`` has long columns ``a`` and ``b``, in any order and repeated as they
    come; nulls and self-links are ignored. Alternating large-star and small-star
    steps turn every component into a star around its smallest node. Each step
    groups by node with partial aggregation, and every round is written to
    shared storage, so nothing is kept on one machine.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))).distinct())
        edges = materialize(small, f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
