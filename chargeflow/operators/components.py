"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.plans.common import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    Every round links each node's larger neighbours to the smallest node in
    its neighbourhood, then does the same for its smaller neighbours, until
    each component is a star around its smallest node.  The number of rounds
    grows with the logarithm of a component's size.  A node with very many
    links is only ever aggregated and joined, never held in one task.  Rows
    with a null end and links of a node to itself are ignored.
    """
    # A comparison with null is not true, so a link with a null end is left out here.
    stars = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = (both.where("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
            .alias("link")).select("link.u", "link.v")
        stars = materialize(smaller.where("u != v").distinct())
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
