"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Two documents are near duplicates when their fingerprints differ in
at most three bits, and groups are the connected components of that relation.

Every fingerprint in question emits the variants within half the radius: those
one bit away (as a centre) and those two bits away (as a reach). Three bits
lie in two halves of the word, so two of them share a half, and reaching two
bits within one half meets the other fingerprint's single flip. All that meet
at a variant are linked to its smallest centre; the link is true by
construction and is checked again. A group of n near copies thus yields links
in proportion to n, never its n * n pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import saved
from strata.sources.tables import read_table

MAX_DISTANCE = 3
SHINGLE_WORDS = 3
HASH_SEED = 42


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


# One bit away or none; two bits away within one half of the word.
CENTRES = [0] + [_signed(1 << i) for i in range(64)]
REACHES = [_signed(1 << i | 1 << j) for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]

# Six blocks of bits. At most three differing bits leave three blocks equal.
_EDGES = (0, 11, 22, 33, 44, 54, 64)
BLOCK_MASKS = [_signed(sum((1 << _EDGES[i + 1]) - (1 << _EDGES[i]) for i in three)) for three in combinations(range(6), 3)]


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; zero if it has no word.

    Only A-Z are lower-cased and only ASCII white space parts words. Fewer
    words than a shingle holds make one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1:].tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at: at + 65_536]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long with the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint_of(t, shingle_words)) for t in texts], dtype="int64")
    return of(text)


def _suspects(prints: DataFrame) -> DataFrame:
    """The fingerprints that share three blocks with another one; no other can be near any."""
    keys = prints.select("print", F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                                                      for i, m in enumerate(BLOCK_MASKS)])).alias("key")).select("print", "key.*")
    shared = (keys.groupBy("blocks", "bits").agg(F.min("print").alias("low"), F.max("print").alias("high"))
              .where("low < high").select("blocks", "bits"))
    return keys.join(shared, ["blocks", "bits"], "left_semi").select("print").distinct()


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the fingerprints within ``MAX_DISTANCE`` bits.

    ``prints`` has one row per distinct fingerprint in the column ``print``.
    Every link is a pair within the distance, and pairs within the distance are
    always connected by links, directly or through others.
    """
    suspects = saved(_suspects(prints), "simhash-suspects")

    def variants(masks: list[int]) -> DataFrame:
        flips = F.array(*[F.lit(m) for m in masks])
        return suspects.select("print", F.explode(F.transform(flips, lambda m: F.col("print").bitwiseXOR(m))).alias("variant"))

    centres = variants(CENTRES)
    hubs = centres.groupBy("variant").agg(F.min("print").alias("hub"))
    # Spark takes the variants for as few as the fingerprints they come from; it must not broadcast them.
    return (centres.union(variants(REACHES)).join(hubs.hint("merge"), "variant")
            .where((F.col("hub") != F.col("print")) & (F.bit_count(F.col("hub").bitwiseXOR(F.col("print"))) <= MAX_DISTANCE))
            .select(F.col("hub").alias("a"), F.col("print").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``print`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over near-duplicate
    links, the document itself included. Texts without words (null, empty,
    white space) have fingerprint zero and are linked like any other. Rows that
    repeat a document stay repeated; a null ``doc_id`` is kept and never names
    a component unless all its members are null. Other columns are ignored.
    """
    marked = saved(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("print")), "simhash-prints")
    prints = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(near_links(prints)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = saved(rooted.join(firsts, "root").select("print", "component_id"), "simhash-components")
    return marked.join(components, "print", "left").select("doc_id", "print", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` without near duplicates: of each group, the smallest ``doc_id`` stays.

    Columns stay as they are. Documents without an id cannot be told apart
    and stay.
    """
    later = saved(near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct(), "simhash-later")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
