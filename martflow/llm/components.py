"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of node ids of one type; direction and repeats do not
    matter, rows with a null end are ignored.  Returns (node, component) for every
    node that is linked with another one.

    Alternates "large-star" and "small-star" steps: each links a node's neighbours to
    its smallest neighbour, so a component of any shape turns into a star in a few
    rounds.  A step is a grouped minimum and a join on the node, never a list of
    neighbours, so a node with very many links is no burden.  Every round is
    checkpointed in the shared folder, which also keeps the plan short.
    """
    spark = links.sparkSession
    shared_dir(spark)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    stars = stars.distinct().checkpoint()
    before = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        before = after
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = (both.join(lowest, "node").where(F.col("component") > F.col("node"))
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (large.join(lowest, "node").where(F.col("component") != F.col("low"))
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        stars = small.unionByName(lowest.withColumnRenamed("low", "component")).distinct().checkpoint()
