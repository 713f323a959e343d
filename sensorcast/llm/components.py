"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    smallest = cut_lineage(both.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("near")))
    return (
        links.join(smallest, links["low"] == smallest["node"])
        .select(F.least("node", "near").alias("low"), "high").distinct()
    )


def _merge_smaller(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = cut_lineage(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
    joined = links.join(smallest, links["high"] == smallest["node"]).select("root", "low", "high")
    return (
        joined.select(F.col("root").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        .where("low < high").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns), the component being its smallest id.

    Each round rewires links toward smaller ids, which turns every component
    into a star in a logarithmic number of rounds.  Links stay in Spark tables;
    only a count and a checksum of each round reach the driver.  Each node's
    smallest neighbour is written before it is joined, so that Spark can split
    the links of a node that has very many.  Self-links and links with a null
    end are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = cut_lineage(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high")), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        stars = cut_lineage(_merge_smaller(cut_lineage(_toward_smallest(stars))))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
