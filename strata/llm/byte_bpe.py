"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is split into pieces, and each piece starts as single bytes. The pair of
neighbouring parts whose joined bytes have the lowest rank is merged, again and
again, until no pair has a rank; the ranks are the token ids. The rank map
is a literal of the plan, as an array of small maps found by hash.

Texts are cut into chunks, words with the white space before them. Merging is folded
once for each of the most frequent chunks of the corpus, counted over all documents;
their ids are sent to all tasks, in a table whose size does not follow the corpus. The
other chunks, rare or long, are merged by the same fold where they stand, so no token is
ever shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from strata.llm.chunks import chunk_of, distinct_chunks
from strata.llm.storage import most_frequent, saved
from strata.session import run_token
from strata.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# White space by its Unicode property, which Java's \s leaves out beyond ASCII.
_SPACE = "\\t-\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+|["
          + _SPACE + "]+(?![^" + _SPACE + "])|[" + _SPACE + "]+")

COMMON_CHUNKS = 1 << 21
COMMON_BYTES = 128
TEXT_TOGETHER = 1 << 23  # bytes of text that a task has cut into chunks at a time
LONG_PIECE = 64  # parts from which all pairs of the lowest rank merge in one step where that is safe
TOKEN_BUCKETS = 1 << 15


def _bucket(key: Column, buckets: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(buckets - 1)).cast("int")


def _looked_up(table: Column, key: Column, buckets: int) -> Column:
    """The value of ``key`` in a table made by ``_lookup_table``, or null."""
    return F.try_element_at(F.get(table, _bucket(key, buckets)), key)


def _lookup_table(entries: DataFrame, buckets: int) -> Column:
    """A literal that holds the columns ``key`` and ``value`` of a table of bounded size."""
    filled = entries.groupBy(_bucket(F.col("key"), buckets).alias("bucket")).agg(F.collect_list(F.struct("key", "value")).alias("entries"))
    every = entries.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(filled, "bucket", "left")
    none = F.array().cast(filled.schema["entries"].dataType)
    rows = every.select(F.struct("bucket", F.coalesce("entries", none).alias("entries")).alias("row"))
    return _literal(rows.agg(F.transform(F.sort_array(F.collect_list("row")), lambda r: F.map_from_entries(r["entries"]))))


_LITERAL = "bpe_literal_"


def _drop_literals(spark: SparkSession, columns: list[Column]) -> None:
    """Free literals; frames that were built with them keep their values."""
    for name in {name for c in columns for name in re.findall(_LITERAL + "[0-9a-f]+", str(c))}:
        spark.sql(f"DROP TEMPORARY VARIABLE IF EXISTS {name}")


def _literal(value: DataFrame) -> Column:
    """The one value of a table as a literal, held in a session variable: higher-order functions take no subqueries."""
    name = f"{_LITERAL}{run_token()}"
    spark = value.sparkSession
    spark.sql(f"DECLARE VARIABLE {name} {value.schema[0].dataType.simpleString()}")
    spark.sql(f"SET VAR {name} = (SELECT * FROM {{value}})", value=value)
    return F.expr(f"session.{name}")


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


class Vocabulary:
    """Token ranks as literals for column expressions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Read a rank file: per line a token in base 64 and its rank."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # A token that is part of one with a lower rank must merge on before its equals are merged.
        hasty = {part for token, rank in ranks.items() for cut in range(1, len(token)) for part in (token[:cut], token[cut:]) if ranks.get(part, -1) > rank}
        # One number per token, in the order of ranks: twice the rank, and one more for a hasty token.
        rows = [(2 * rank + (token in hasty), bytearray(token)) for token, rank in sorted(ranks.items(), key=lambda x: x[1])]
        table = spark.createDataFrame(rows, "value int, key binary")
        self._marks = _lookup_table(table, TOKEN_BUCKETS)
        self._tokens = _literal(table.agg(F.transform(F.sort_array(F.collect_list(F.struct("value", "key"))), lambda t: t["key"].cast("string"))))

    @property
    def literals(self) -> list[Column]:
        """The literals that expressions of this vocabulary refer to."""
        return [self._marks, self._tokens]

    def encoded(self, piece: Column) -> Column:
        """The token ids of one piece of text."""
        data = piece.cast("binary")
        return _bound(_looked_up(self._marks, data, TOKEN_BUCKETS), lambda whole: F.when(whole.isNotNull(), F.array(F.shiftright(whole, 1))).otherwise(self._merged(data)))

    def encoded_text(self, text: Column) -> Column:
        """The token ids of a text, piece by piece."""
        return F.flatten(F.transform(_pieces(text), self.encoded))

    def _merged(self, data: Column) -> Column:
        """Fold merges over the edges of the parts; ``pairs`` holds the mark of each two neighbouring parts, or null."""
        def mark(start: Column, end: Column) -> Column:
            return _looked_up(self._marks, F.substring(data, start + 1, end - start), TOKEN_BUCKETS)

        def marks(edges: Column, parts: int) -> Column:
            starts = F.slice(edges, 1, F.greatest(F.size(edges) - parts, F.lit(0)))
            return F.transform(starts, lambda start, i: mark(start, F.get(edges, i + parts)))

        def state(edges: Column, pairs: Column) -> Column:
            return F.struct(edges.alias("edges"), pairs.alias("pairs"))

        def step(now: Column, _: Column) -> Column:
            edges, pairs = now["edges"], now["pairs"]

            def merge_first(at: Column) -> Column:
                before = F.when(at > 1, F.array(mark(F.get(edges, at - 2), F.get(edges, at + 1)))).otherwise(F.slice(pairs, 1, 0))
                behind = F.when(at < F.size(pairs), F.array(mark(F.get(edges, at - 1), F.get(edges, at + 2)))).otherwise(F.slice(pairs, 1, 0))
                return state(F.array_remove(edges, F.get(edges, at)), F.concat(
                    F.slice(pairs, 1, F.greatest(at - 2, F.lit(0))), before, behind, F.slice(pairs, at + 2, F.size(pairs))))

            def merge_all(lowest: Column) -> Column:
                # A text with a 1 per pair to merge; replacing from the left keeps overlapping pairs apart.
                flags = F.array_join(F.transform(pairs, lambda p: F.when(p.eqNullSafe(lowest), "1").otherwise("0")), "")
                gone = F.regexp_replace(F.concat(flags, F.lit("00")), "1.", "0-").cast("binary")
                left = _bound(gone, lambda g: F.filter(edges, lambda _, i: F.substring(g, i + 1, F.lit(1)) != F.lit(b"-")))
                return _bound(left, lambda e: state(e, marks(e, 2)))

            def merge(lowest: Column) -> Column:
                all_at_once = (F.size(pairs) >= LONG_PIECE) & (lowest.bitwiseAND(F.lit(1)) == 0)
                first = _bound(F.array_position(pairs, lowest).cast("int"), merge_first)
                return F.when(lowest.isNull(), state(edges, F.slice(pairs, 1, 0))).when(all_at_once, merge_all(lowest)).otherwise(first)

            return F.when(F.size(pairs) > 0, _bound(F.array_min(pairs), merge)).otherwise(now)

        length = F.octet_length(data)
        start = _bound(F.sequence(F.lit(0), length), lambda e: state(e, marks(e, 2)))
        edges = F.aggregate(F.sequence(F.lit(1), length), start, step, lambda end: end["edges"])
        return _bound(edges, lambda e: F.transform(marks(e, 1), lambda m: F.shiftright(m, 1)))

    def decoded(self, ids: Column) -> Column:
        """The bytes of an array of token ids."""
        return F.array_join(F.transform(ids, lambda i: F.get(self._tokens, i)), "").cast("binary")


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECES), F.lit(0))


def common_chunks(docs: DataFrame) -> DataFrame:
    """The keys of the most frequent chunks of all texts, bounded in number and in bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, numbers, keys in distinct_chunks(batch["text"], TEXT_TOGETHER):
                yield pa.RecordBatch.from_arrays([keys.cast(pa.string()), pa.array(np.bincount(numbers, minlength=len(keys)))], ["key", "n"])

    counts = docs.select("text").mapInArrow(count, "key string, n long").where(F.octet_length("key") <= COMMON_BYTES).groupBy("key").agg(F.sum("n").alias("n"))
    return most_frequent(saved(counts.where("n > 1"), "chunk-counts"), COMMON_CHUNKS).select("key")


SEGMENTS = ArrayType(StructType([StructField("ids", ArrayType(IntegerType())), StructField("rest", StringType())]))


def segments(starts: np.ndarray, numbers: np.ndarray, keys: pa.Array, known: pa.Table) -> pa.ListArray:
    """Each text as a list of segments: ids of known chunks, then a chunk that is not known (null at the text's end)."""
    place = pc.index_in(keys, known["key"])
    joined = known["ids"].take(place.take(pa.array(numbers))).combine_chunks()
    edges = np.concatenate([[0], np.cumsum(pc.list_value_length(joined).fill_null(0).to_numpy())])
    ids = joined.flatten()
    rare = np.flatnonzero(pc.is_null(place).to_numpy(zero_copy_only=False)[numbers])
    # A segment ends behind each unknown chunk, and where the text ends.
    ends = np.concatenate([rare + 1, starts[1:]])
    order = np.argsort(ends, kind="stable")
    texts = pa.array([*map(chunk_of, keys.take(pa.array(numbers[rare])).to_pylist()), *[None] * (len(starts) - 1)], pa.string())
    rest = texts.take(pa.array(order))
    parts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], edges[ends[order]]]).astype(np.int32)), ids)
    last = np.flatnonzero(order >= len(rare)) + 1
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last]).astype(np.int32)), pa.StructArray.from_arrays([parts, rest], ["ids", "rest"]))


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with its token ``ids`` and their ``decoded`` bytes.

    ``ids`` equal those of the reference encoder for the same rank file, without
    special tokens. A null text counts as empty and has no ids.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, ranks_path)
    key = F.col("key")
    chunk = F.when(key.startswith("\0"), F.expr("substring(key, 2)")).when(key.startswith("\n"), key).otherwise(F.concat(F.lit(" "), key))
    table = saved(common_chunks(docs).repartition("key").select("key", vocabulary.encoded_text(chunk).alias("ids")), "common-chunks").toArrow()
    table = table.set_column(0, "key", table["key"].cast(pa.large_string())).combine_chunks()
    sent, place = spark.sparkContext.broadcast(table), docs.columns.index("text")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            at = 0
            for starts, numbers, keys in distinct_chunks(pc.struct_field(batch["doc"], [place]), TEXT_TOGETHER):
                yield pa.RecordBatch.from_arrays([batch["doc"].slice(at, len(starts) - 1), segments(starts, numbers, keys, known)], ["doc", "segments"])
                at += len(starts) - 1

    schema = StructType([StructField("doc", docs.schema), StructField("segments", SEGMENTS)])
    found = docs.select(F.struct("*").alias("doc")).mapInArrow(look_up, schema)
    none = F.array().cast("array<int>")
    ids = F.flatten(F.transform("segments", lambda s: F.concat(s["ids"], F.when(s["rest"].isNotNull(), vocabulary.encoded_text(s["rest"])).otherwise(none))))
    rows = found.select("doc", ids.alias("ids"))
    rows = rows.select("doc", "ids", vocabulary.decoded(F.col("ids")).alias("decoded"))
    _drop_literals(spark, vocabulary.literals)
    return rows


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document; ranks come from ``TOKENIZER_DIR``."""
    rows = encoded(read_table(spark, sf_dir, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return rows.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
