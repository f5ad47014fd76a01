"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when one measure of its text exceeds a cutoff.
Cutoffs are not guessed: per stratum (by default the language), documents
labelled good serve as a holdout. For each rule and candidate cutoff the exact
binomial tail tells whether so few false rejections would be likely if the true
rate were above the allowed one. Candidates are tested from the most lenient
on, so testing many of them costs nothing; over strata and rules the error
level is divided by their number, and each rule may use its share of the allowed
rate. With probability ``1 - ERROR_LEVEL`` all rules together reject at most
``FALSE_REJECTION`` of the good documents of any stratum.
Among certified cutoffs the one with the largest surplus of bad over good
documents rejected is taken, the most lenient of several.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
WORD_BREAK = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

FALSE_REJECTION = 0.08  # by all rules together, of the good documents of one stratum
ERROR_LEVEL = 0.05

# What a rule compares with its cutoff: a share between 0 and 1.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
CUTOFFS = [round(0.95 - 0.05 * i, 2) for i in range(19)]  # from the most lenient to the strictest

_POSITION_BITS = 28


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the struct ``measures`` beside the struct ``doc``, which holds all columns of ``docs``.

    Words are separated by ASCII white space; a null text has none. Repeated
    words are those in three-word windows found twice or more in the text. The
    windows of a text are found equal by sorting their hashes, each packed with
    its position into one long, and then compared word by word.
    """
    text = F.coalesce(F.col("doc")[text_column], F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.filter(F.split(text, WORD_BREAK), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))

    def window_hash(i: Column) -> Column:
        return F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))

    positions = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    low = (1 << _POSITION_BITS) - 1
    rows = rows.withColumn("packed", F.transform(positions, lambda i: F.shiftleft(window_hash(i), _POSITION_BITS).bitwiseOR(i.cast("long"))))
    rows = rows.withColumn("packed", F.sort_array("packed"))

    def same_hash(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a, _POSITION_BITS) == F.shiftright(b, _POSITION_BITS), F.lit(False))

    rows = rows.withColumn("alike", F.filter("packed", lambda v, i: same_hash(v, F.get("packed", i - 1)) | same_hash(v, F.get("packed", i + 1))))
    rows = rows.withColumn("alike", F.sort_array(F.transform("alike", lambda v: F.struct(
        F.concat_ws(" ", F.slice("words", v.bitwiseAND(F.lit(low)).cast("int") + 1, 3)).alias("window"),
        v.bitwiseAND(F.lit(low)).cast("int").alias("at")))))
    rows = rows.withColumn("alike", F.filter("alike", lambda v, i: F.coalesce(v["window"] == F.get("alike", i - 1)["window"], F.lit(False))
                                             | F.coalesce(v["window"] == F.get("alike", i + 1)["window"], F.lit(False))))
    covered = F.array_distinct(F.flatten(F.transform("alike", lambda v: F.array(v["at"], v["at"] + 1, v["at"] + 2))))
    return rows.select("doc", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
    ).alias("measures"))


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """The exact chance of ``k`` or fewer hits in ``n`` trials of chance ``p``, for k below n * p."""
    odds = F.ln(p) - F.log1p(-p)
    start = F.struct((n * F.log1p(-p)).alias("log_term"), F.lit(0.0).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, lambda acc, i: F.struct(
        (acc["log_term"] + F.ln((n - i) / (i + 1)) + odds).alias("log_term"),
        (acc["total"] + F.exp(acc["log_term"])).alias("total")), lambda acc: acc["total"])


def certified_cutoffs(labelled: DataFrame) -> DataFrame:
    """One row per stratum with the map ``cutoffs`` from rule to certified cutoff.

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``measures``. A rule
    without a certified cutoff is missing from the map and rejects nothing.
    """
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr("measures." + share.replace("/ ", "/ measures.")).alias("share"))
                       for name, share in RULES.items()])
    passed = F.size(F.filter(F.array(*[F.lit(c) for c in CUTOFFS]), lambda c: F.col("share.share") > c))
    levels = saved(labelled.select("stratum", "good", F.explode(shares).alias("share"))
                   .groupBy("stratum", F.col("share.rule").alias("rule"), passed.alias("passed"))
                   .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "quality-levels")
    grid = F.explode(F.transform(F.array(*[F.lit(c) for c in CUTOFFS]), lambda c, i: F.struct(c.alias("cutoff"), i.alias("step")))).alias("at")
    # Cutoffs fall with the steps, so a share above n of them is rejected at the last n steps.
    rejected = F.col("passed") >= len(CUTOFFS) - F.col("at.step")
    counts = (levels.select("*", grid).groupBy("stratum", "rule", "at")
              .agg(F.sum("good").alias("n_good"),
                   F.sum(F.when(rejected, F.col("good")).otherwise(0)).alias("lost"),
                   F.sum(F.when(rejected, F.col("bad")).otherwise(0)).alias("caught")))
    allowed = F.lit(FALSE_REJECTION / len(RULES))
    n_strata = levels.agg(F.count_distinct("stratum")).scalar()
    tail = F.when(F.col("lost") < F.col("n_good") * allowed, binomial_tail(F.col("lost"), F.col("n_good"), allowed)).otherwise(1.0)
    certified = counts.where(tail <= F.lit(ERROR_LEVEL / len(RULES)) / n_strata)
    best = (certified.where("caught > lost").groupBy("stratum", "rule")
            .agg(F.max_by("at.cutoff", F.struct(F.col("caught") - F.col("lost"), "at.cutoff")).alias("cutoff")))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judged(docs: DataFrame, labels: DataFrame, keep_columns: list[str] | None = None, stratum: str = "lang") -> DataFrame:
    """The struct ``doc``, its ``measures`` and the booleans ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are ignored, and so are labels of documents that the base rules reject. A document with fewer than ``MIN_WORDS`` words, or with
    more than half of them repeated, fails the base rules. All others are kept
    unless a certified cutoff of their stratum is exceeded. A null stratum
    counts as the empty text. ``keep_columns`` limits what ``doc`` carries.
    """
    rows = measured(docs)
    if keep_columns:
        rows = rows.select(F.struct(*[F.col("doc")[c].alias(c) for c in keep_columns]).alias("doc"), "measures")
    rows = saved(rows, "quality-measures")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    name = F.coalesce(F.col("doc")[stratum].cast("string"), F.lit("")).alias("stratum")
    base_failed = F.expr(f"measures.n_words < {MIN_WORDS} or 100 * measures.n_repeat_words > {MAX_REPEATED_PERCENT} * measures.n_words")
    labelled = rows.where(~base_failed).select(name, F.col("doc.doc_id").alias("doc_id"), "measures").join(known, "doc_id")
    cutoffs = saved(certified_cutoffs(labelled), "quality-cutoffs")
    exceeded = [F.coalesce(F.expr("measures." + share.replace("/ ", "/ measures.")) > F.col("cutoffs")[rule], F.lit(False))
                for rule, share in RULES.items()]
    over = exceeded[0]
    for more in exceeded[1:]:
        over = over | more
    return (rows.withColumn("stratum", name).join(cutoffs, "stratum", "left")
            .select("doc", "measures", base_failed.alias("base_failed"), (~base_failed & ~over).alias("kept")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    rows = judged(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ["doc_id", "lang"])
    return rows.select("doc.doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       "base_failed", "kept")


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are."""
    return judged(docs, labels).where("kept").select("doc.*")
