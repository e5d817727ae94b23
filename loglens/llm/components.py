"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.staging import staged


def _by_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest end that a is linked to, a itself included."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has BIGINT columns a and b; direction, repeats and self-links
    do not matter. Returns node, component for each node with a link to
    another one. Null ends are ignored; an empty table gives an empty result.

    Rounds alternate between linking each node's larger neighbours and its
    smaller neighbours to the smallest one, until every component is a star.
    Long chains halve with each round. A node with very many links is spread
    by partial sums and split joins, never gathered. Each round is written to
    the shared folder.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staged(now.distinct(), job)
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _by_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        ranked = _by_smallest(large)
        small = ranked.select("a", F.col("m").alias("b")).unionByName(
            ranked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        now = staged(small.distinct(), job)
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
