"""Reply trees formatted as conversations for training, with a loss mask.

Messages point to the message they answer. Self-joins that double the reach of
these pointers add up scores from every leaf to its root in logarithmically
many passes; branches are ranked by score, and the same pointers, followed from
the longest to the shortest, then list the messages of each chosen branch.

A formatted turn is ``### role</role>``, a line break, the text, ``</turn>`` and
a line break. Control strings inside roles and texts are escaped by backslashes,
so a text cannot open or close a turn, and unescaping gives it back exactly.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.storage import saved

HEAD, ROLE_END, TURN_END = "### ", "</role>\n", "</turn>\n"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("</"), F.lit("<\\/")), F.lit("###"), F.lit("\\###"))


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _joined(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` within conversations; null is a ``conv_id`` like any other."""
    right = right.withColumnsRenamed({"conv_id": "other_conv_id", key: "other_key"})
    same = F.col("conv_id").eqNullSafe(F.col("other_conv_id")) & (F.col(key) == F.col("other_key"))
    return left.join(right, same, how).drop("other_conv_id", "other_key")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each answering the one before.

    Repeated rows stay; rows of one turn are ordered by role and text, null first.
    Rows without ``conv_id`` form one conversation.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", place.alias("message"), F.when(place > 1, place - 1).alias("answers"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every tree: ``conv_id``, ``branch``, ``message``, ``depth``.

    ``messages`` has ``conv_id``, ``message`` (unique in its tree), ``answers``
    and ``score``. A branch's score is the mean of its messages' scores; ties go
    to the longer branch, then to the smaller leaf. Null scores count as zero.
    A message that answers an unknown one is a root. Messages that answer each
    other in a circle have no root and are left out. Messages without ``conv_id``
    belong together.
    """
    nodes = messages.select("conv_id", "message", "answers", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("conv_id", F.col("message").alias("answers"), F.lit(True).alias("known"))
    start = (_joined(nodes, known, "answers", "left")
             .select("conv_id", "message", F.when(F.col("known"), F.col("answers")).alias("above"), "score", F.lit(1).cast("long").alias("depth")))
    jumps = [saved(start, "reply-paths")]
    open_paths = jumps[0].where("above is not null").count()
    while open_paths:
        now = jumps[-1]
        up = now.select("conv_id", F.col("message").alias("above"), F.col("above").alias("next"), F.col("score").alias("more"), F.col("depth").alias("deeper"))
        longer = _joined(now.where("above is not null"), up, "above").select(
            "conv_id", "message", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("deeper")).alias("depth"))
        now = saved(now.where("above is null").union(longer), "reply-paths")
        still_open = now.where("above is not null").count()
        if still_open == open_paths:  # only circles are left
            break
        jumps.append(now)
        open_paths = still_open
    whole = jumps[-1].where("above is null")
    answered = nodes.select("conv_id", F.col("answers").alias("message"))
    leaves = _joined(whole, answered, "message", "left_anti")
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy((F.col("score") / F.col("depth")).desc(), F.col("depth").desc(), "message"))
    paths = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("conv_id", "branch", "message")
    for jump in reversed(jumps[:-1]):
        above = _joined(paths, jump.where("above is not null"), "message").select("conv_id", "branch", F.col("above").alias("message"))
        paths = saved(paths.union(above), "reply-branches")
    return _joined(paths, whole.select("conv_id", "message", "depth"), "message")


def formatted(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: ``conv_id``, ``branch``, the text ``formatted`` and ``loss``.

    ``loss`` lists the offset and length, in characters, of what is trained on:
    the texts of ``TRAINED_ROLE``, without markers.
    """
    rows = _joined(best_branches(messages, branches), messages.select("conv_id", "message", "role", "text"), "message")
    head, text = F.concat(F.lit(HEAD), escaped(F.col("role")), F.lit(ROLE_END)), escaped(F.col("text"))
    rows = rows.select("conv_id", "branch", "depth", "role", head.alias("head"), text.alias("body"))
    before = Window.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turn_length = F.length("head") + F.length("body") + len(TURN_END)
    offset = F.coalesce(F.sum(turn_length).over(before), F.lit(0)) + F.length("head")
    rows = rows.withColumn("span", F.when(F.col("role") == TRAINED_ROLE, F.struct(offset.alias("start"), F.length("body").alias("length"))))
    turns = F.sort_array(F.collect_list(F.struct("depth", F.concat("head", "body", F.lit(TURN_END)).alias("turn"), "span")))
    return (rows.groupBy("conv_id", "branch").agg(turns.alias("turns"))
            .select("conv_id", "branch", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                    F.array_compact(F.transform("turns", lambda t: t["span"])).alias("loss")))


def read_back(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold: their turns (``role``, ``text``) and the text under the loss mask, unescaped."""
    pieces = F.filter(F.split("formatted", TURN_END), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring(F.substring_index(p, ROLE_END, 1), len(HEAD) + 1, F.length(p))).alias("role"),
        unescaped(F.substring(p, F.length(F.substring_index(p, ROLE_END, 1)) + len(ROLE_END) + 1, F.length(p))).alias("text")))
    trained = F.transform("loss", lambda s: unescaped(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"])))
    return conversations.select("conv_id", "branch", "formatted", turns.alias("turns"), F.array_join(trained, "").alias("trained"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and digest each one as read back."""
    rows = read_back(formatted(linear_replies(turns)))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
