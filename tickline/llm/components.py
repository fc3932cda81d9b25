"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of an edge.

    ``edges`` has two columns of one comparable type. Each round links every
    node to the smallest neighbour it knows of (first from its larger
    neighbours, then from its smaller ones), which halves path lengths, until
    each node is linked to its component's smallest node alone. Rounds are
    joins and partial aggregates, written with ``checkpoint()``; no list of
    neighbours is ever gathered. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct().checkpoint()
    state = None
    while True:
        # Large star: every node passes its smallest neighbour to its larger neighbours.
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(least.filter("m < u").select("u", F.col("m").alias("v"))).filter("u <> v").distinct()
        # Small star: every node links its smaller neighbours, and itself, to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        new_state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new_state == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = new_state
