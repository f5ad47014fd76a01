"""Removal of line runs that already occurred in an earlier document or line.

Lines are numbered by content, and the suffixes of every document's line
sequence are sorted by distributed prefix doubling: after k passes a position's
rank orders its suffix by the first 2**k lines. Suffixes that agree on a prefix
form one interval of the suffix array. A repeated run is reported once its
common prefix holds ``MIN_WORDS`` words, so doubling ends after at most
log2(MIN_WORDS) passes, whatever the data. Runs are anchored at their first and
at their last line, which together cover every maximal repeated run. The first
copy in the order of documents stays; the lines of all later copies go.

Only lines that occur more than once take part, since no repeated run can hold
another line.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from strata.llm.storage import saved
from strata.sources.tables import read_table

MIN_WORDS = 50  # words that a repeated run holds at least

_SPACES = " \t\n\x0b\f\r"
_DOC = ["doc_id", "version"]


def _numbered_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place among those lines, its number in the text, content hashes and words."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("number")))
    worded = F.filter(lines, lambda x: F.btrim(x["line"], F.lit(_SPACES)) != "")
    return (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(worded).alias("place", "at"))
            .select(*_DOC, "place", "at.number", F.xxhash64("at.line").alias("content"), F.hash("at.line").alias("check"),
                    F.regexp_count("at.line", F.lit("[^\\x20\\x09-\\x0D]+")).alias("words")))


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add the rank of ``keys`` among their distinct values; equal keys have equal ranks, in the keys' order."""
    order = saved(rows.select(*keys).distinct().orderBy(*keys).withColumn(name, F.monotonically_increasing_id()), "line-ranks")
    return rows.join(order, keys)


def _repeated_positions(docs: DataFrame) -> DataFrame:
    """The positions of repeated lines, with their stretch and how many lines from or up to there hold ``MIN_WORDS`` words.

    A stretch is a sequence of neighbouring repeated lines in one document. Rows
    repeated in ``docs`` count as one document.
    """
    lines = _numbered_lines(docs)
    # Saved, so that the join's own partitions can be split where a line is very common.
    repeated = saved(lines.groupBy("content", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-lines")
    rows = lines.join(repeated, ["content", "check"]).repartition(*_DOC).dropDuplicates([*_DOC, "place"])
    in_doc = Window.partitionBy(*_DOC).orderBy("place")
    rows = (rows.withColumn("stretch", F.col("place") - F.row_number().over(in_doc))
            .withColumn("end", F.sum("words").over(in_doc)).withColumn("start", F.col("end") - F.col("words")))
    stretch = Window.partitionBy(*_DOC, "stretch")
    onward = stretch.orderBy("start").rangeBetween(0, MIN_WORDS - 1)
    back = stretch.orderBy(F.col("end").desc()).rangeBetween(0, MIN_WORDS - 1)
    return rows.select(
        *_DOC, "stretch", "place", "number", "content", "check",
        F.when(F.max("end").over(onward) - F.col("start") >= MIN_WORDS, F.count("*").over(onward)).alias("lines_on"),
        F.when(F.col("end") - F.min("start").over(back) >= MIN_WORDS, F.count("*").over(back)).alias("lines_back"))


def _level(length: Column) -> Column:
    return F.floor(F.log2(length)).cast("int")


def later_copies(docs: DataFrame) -> DataFrame:
    """The lines to remove: ``doc_id``, ``version`` (a hash of the text) and ``removed``, an array of line numbers from 0."""
    rows = saved(_repeated_positions(docs), "line-positions")
    longest = rows.agg(F.max(F.greatest("lines_on", "lines_back"))).first()[0] or 1
    rows = _ranked(rows, ["content", "check"], "rank_0").drop("content", "check")
    levels = int(math.log2(longest)) + 1
    in_stretch = Window.partitionBy(*_DOC, "stretch").orderBy("place")
    for k in range(1, levels):
        rows = rows.withColumn("next", F.coalesce(F.lead(f"rank_{k - 1}", 1 << k - 1).over(in_stretch), F.lit(-1)))
        rows = _ranked(rows, [f"rank_{k - 1}", "next"], f"rank_{k}").drop("next")
        rows = saved(rows, "line-suffixes")
    ranks = F.array(*[f"rank_{k}" for k in range(levels)]).alias("ranks")
    stretches = rows.groupBy(*_DOC, "stretch").agg(F.sort_array(F.collect_list(F.struct("place", "number", "lines_on", "lines_back", ranks))).alias("lines"))

    def run(first: Column, length: Column) -> Column:
        # Two overlapping prefixes of 2**level lines cover the run and decide whether two runs are equal.
        last = first + length - F.pow(F.lit(2), _level(length)).cast("int")
        return F.struct(length.alias("length"), F.get(F.get("lines", first)["ranks"], _level(length)).alias("head"),
                        F.get(F.get("lines", last)["ranks"], _level(length)).alias("tail"),
                        F.get("lines", first)["place"].alias("place"),
                        F.transform(F.slice("lines", first + 1, length), lambda x: x["number"]).alias("numbers"))

    runs = F.concat(F.transform("lines", lambda x, i: F.when(x["lines_on"].isNotNull(), run(i, x["lines_on"].cast("int")))),
                    F.transform("lines", lambda x, i: F.when(x["lines_back"].isNotNull(), run(i - x["lines_back"].cast("int") + 1, x["lines_back"].cast("int")))))
    runs = saved(stretches.select(*_DOC, F.explode(F.array_distinct(F.array_compact(runs))).alias("run")).select(*_DOC, "run.*"), "line-runs")
    interval = ["length", "head", "tail"]
    firsts = runs.groupBy(*interval).agg(F.min(F.struct(*_DOC, "place", "numbers")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # A run that repeats at once overlaps its first copy, whose lines stay.
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("version").eqNullSafe(F.col("first.version"))
    later = F.when(same_text, F.array_except("numbers", "first.numbers")).otherwise(F.col("numbers"))
    return (runs.join(firsts, interval).where(F.struct(*_DOC, "place") > F.struct("first.doc_id", "first.version", "first.place"))
            .groupBy(*_DOC).agg(F.array_distinct(F.flatten(F.collect_list(later))).alias("removed")).where(F.size("removed") > 0))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text, numbers):
        if text is None or numbers is None:
            return None
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return pd.Series([cut(t, r) for t, r in zip(texts, removed)], dtype=object)


def deduplicated(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, its ``text`` without later copies, and ``removed_lines``.

    Documents are taken in the order of ``doc_id`` (null first). A null text
    stays null, an empty one empty; a document that consists of later copies
    keeps its row with what is left. Lines without a word are never removed.
    """
    removed = saved(later_copies(docs), "line-removals").select(F.col("doc_id").alias("removed_id"), F.col("version").alias("removed_version"), "removed")
    rows = docs.select(F.struct("*").alias("doc"))
    # The removals of a partition are far smaller than its texts, so hashing them spares sorting the texts.
    same = F.col("doc.doc_id").eqNullSafe(F.col("removed_id")) & (F.xxhash64("doc.text") == F.col("removed_version"))
    rows = rows.join(removed.hint("shuffle_hash"), same, "left")
    changed = _without_lines(F.when(F.col("removed").isNotNull(), F.col("doc.text")), F.col("removed"))
    return rows.select("doc", F.coalesce(changed, "doc.text").alias("text"), F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after line dedup and the number of lines removed."""
    return deduplicated(read_table(spark, sf_dir, "documents")).select("doc.doc_id", "removed_lines", "text")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with ``text`` and its length ``n_chars`` after line dedup.

    Documents of which nothing with a word is left go; those that had no word before stay.
    """
    rows = deduplicated(docs)
    left = (F.col("removed_lines") == 0) | (F.btrim("text", F.lit(_SPACES)) != "")
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.where(left).select(doc.alias("doc")).select("doc.*")
