"""Fixity audit of web archives kept in two replicas.

Pages become WARC response records. The records of an archive are ordered by
key, and every record is hashed together with its offset range. Records are the
leaves of a tree: 16 neighbouring keys share a node, whose hash covers
its children's hashes in order, up to one root per archive. An audit compares
roots first and descends only below nodes that differ, so intact archives cost
one comparison, and a damaged one ends at the records that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import saved

FANOUT_BITS = 4  # a node covers 16 neighbouring keys or nodes
LEVELS = 3  # above the records; an archive spans 16 ** 3 keys


def warc_record(url: Column, payload: Column) -> Column:
    """The bytes of one WARC response record; null parts count as empty."""
    url, payload = (F.coalesce(c, F.lit("")) for c in (url, payload))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, payload, F.lit("\r\n\r\n")).cast("binary")


def fixity_tree(records: DataFrame) -> DataFrame:
    """Hashes of all nodes: ``level`` (0 for records), ``node``, ``digest`` and ``length`` in bytes.

    ``records`` has ``record_id`` (long) and ``record`` (binary). Rows with one
    id form one leaf, in the order of their hashes and with the number of their
    copies; null ids form an archive of
    their own. A node's number is that of its children without the last four bits.
    """
    leaves = (records.select(F.col("record_id").alias("node"), F.sha2("record", 256).alias("digest"), F.octet_length("record").cast("long").alias("length"))
              .groupBy("node", "digest", "length").agg(F.count("*").alias("copies"))
              .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("digest", "length", "copies"))).alias("rows"))
              .select("node", F.sha2(F.array_join(F.transform("rows", lambda r: F.concat_ws(":", r["copies"], r["digest"])), ",").cast("binary"), 256).alias("digest"),
                      F.aggregate("rows", F.lit(0).cast("long"), lambda s, r: s + r["length"] * r["copies"]).alias("length")))
    level = saved(leaves.withColumn("level", F.lit(0)), "fixity-tree")
    tree = level
    for height in range(1, LEVELS + 1):
        parent = F.shiftright("node", FANOUT_BITS).alias("node")
        # A child's range starts where the ranges before it end, so a changed length shows as well.
        level = (level.select(parent, F.struct("node", "digest", "length").alias("child")).groupBy("node").agg(F.sort_array(F.collect_list("child")).alias("children"))
                 .select("node", F.sha2(F.array_join(F.transform("children", lambda c: F.concat_ws(":", c["node"], c["length"], c["digest"])), ",").cast("binary"), 256).alias("digest"),
                         F.aggregate("children", F.lit(0).cast("long"), lambda s, c: s + c["length"]).alias("length"), F.lit(height).alias("level")))
        level = saved(level, "fixity-tree")
        tree = tree.unionByName(level)
    return tree


def differing_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records that differ between two trees: ``record_id`` and ``finding``, one of changed, missing and added.

    ``first`` is the original: a record that only ``second`` holds is added.
    """
    suspects = None
    for height in range(LEVELS, -1, -1):
        a, b = (t.where(F.col("level") == height).select("node", F.col("digest").alias(name)) for t, name in ((first, "original"), (second, "replica")))
        if suspects is not None:
            parent = F.shiftright("node", FANOUT_BITS)
            a, b = (t.join(suspects, parent.eqNullSafe(F.col("suspect")), "left_semi") for t in (a, b))
        a, b = a.withColumn("in_original", F.lit(True)), b.withColumnRenamed("node", "other").withColumn("in_replica", F.lit(True))
        both = a.join(b, F.col("node").eqNullSafe(F.col("other")), "full").where(~F.col("original").eqNullSafe(F.col("replica")))
        found = saved(both.select(F.when(F.col("in_original"), F.col("node")).otherwise(F.col("other")).alias("suspect"), "in_original", "in_replica"), "fixity-suspects")
        suspects = found.select("suspect")
    finding = F.when(F.col("in_replica").isNull(), "missing").when(F.col("in_original").isNull(), "added").otherwise("changed")
    return found.select(F.col("suspect").alias("record_id"), finding.alias("finding"))


def fixity_audit(pages: DataFrame, replica: DataFrame) -> DataFrame:
    """The pages (``page_id``, ``url``, ``html``) whose archived records differ in a replica."""
    trees = [fixity_tree(p.select(F.col("page_id").cast("long").alias("record_id"), warc_record(p["url"], p["html"]).alias("record"))) for p in (pages, replica)]
    return differing_records(*trees).withColumnRenamed("record_id", "page_id")
