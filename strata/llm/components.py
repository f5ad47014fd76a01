"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the representative of its component.

    ``links`` has two columns of one type, ``a`` and ``b``; null ends and links
    of a node to itself say nothing and are ignored. Returns ``node`` and
    ``root``, one row per node with a link to another one.

    Each pass lets every node point to the neighbour (or itself) that comes
    first in an order drawn anew for the pass, and merges nodes into what they
    point to. A constant share of the nodes disappears per pass, so chains take
    logarithmically many passes. Neighbours are only ever reduced to a minimum,
    so a node with very many links costs no task more than its share.
    """
    links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        def placed(name: str):
            return F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("place"), F.col(name).alias("node"))

        both = links.union(links.select("b", "a"))
        step = saved(both.groupBy("a").agg(F.min(placed("b")).alias("first"))
                     .select(F.col("a").alias("node"), F.least("first", placed("a"))["node"].alias("next")), "component-step")
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            roots = saved(roots.join(step.withColumnRenamed("node", "root"), "root", "left")
                          .select("node", F.coalesce("next", "root").alias("root")), "component-roots")
        a, b = (step.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}")) for c in "ab")
        links = saved(links.join(a, "a").join(b, "b").where("next_a <> next_b")
                      .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct(), "links")
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
