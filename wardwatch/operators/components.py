"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("smallest"))


def _contract(links: DataFrame) -> DataFrame:
    """Hang larger neighbours, then smaller ones, on each node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    centre = F.least("node", "smallest")
    large = both.join(_smallest_neighbour(both, "node", "other"), "node").where("other > node").select(F.col("other").alias("high"), centre.alias("low"))
    small = large.join(_smallest_neighbour(large, "high", "low"), F.col("high") == F.col("node"))
    hung = F.array(F.struct(F.col("high"), F.col("smallest").alias("low")), F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))
    return small.select(F.explode(hung).alias("link")).select("link.*").where("high > low").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has the number columns ``high`` and ``low``; links to oneself,
    repeated ones and the order of the two don't matter. Each round is a few
    joins and sums over the links, stored under ``folder``, and the number of
    rounds grows with the logarithm of the nodes. Nodes not in the result stand
    alone.
    """
    spark = links.sparkSession
    current = links.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()
    before, number = None, 0
    while True:
        current.write.parquet(f"{folder}/links-{number}")
        current = spark.read.parquet(f"{folder}/links-{number}")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before, number = state, number + 1
        current = _contract(current)
    pairs = F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    return current.select(*pairs).distinct()
