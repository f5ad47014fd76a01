"""Group spelling variants: words that differ by one letter from a much more frequent one.

A word is described by how often each group of letters occurs in it. These counts,
taken one group after another, are a path in a trie. Inserting a letter adds one to
a single count, deleting one takes one away, and replacing one may do both, so a
depth-first search that may spend one surplus and one deficit meets every word within
one edit. Words found at the leaves are then compared letter by letter.

The upper levels of the trie deal its subtrees out to tasks: each word is kept in
one subtree and searches the few that its budget can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from strata.llm.storage import saved

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"  # all of them have one byte in Latin-1
# One trie level each, the most telling first; all other letters make the last level.
LETTER_GROUPS = ["eéèêë", "nñ", "t", "aàáâä", "iìíîï", "oòóôö", "h", "r", "sß", "uùúûü", "l", "cç", "d", "fgpb", "mwyv"]
LEVELS = len(LETTER_GROUPS) + 1
MOST = 250  # higher counts are treated as equal, which may only add candidates

MIN_LETTERS = 7
MIN_COUNT = 2
MIN_RATIO = 10  # a form occurs at least so many times as often as its variant

SUBTREE = 50_000  # words whose subtree one task searches at a time
_PAIRS = 1 << 19  # candidate pairs compared at a time


def letter_counts(words: list[str]) -> np.ndarray:
    """Counts of each letter group: one row per word, one column per trie level."""
    level = np.full(256, LEVELS - 1)
    for i, letters in enumerate(LETTER_GROUPS):
        level[np.frombuffer((letters + letters.upper().replace("SS", "")).encode("latin-1"), np.uint8)] = i
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    cells = np.repeat(np.arange(len(words)) * LEVELS, lengths) + level[letters]
    return np.minimum(np.bincount(cells, minlength=len(words) * LEVELS), MOST).astype(np.uint8).reshape(-1, LEVELS)


class CountTrie:
    """Words arranged by their letter counts."""

    def __init__(self, counts: np.ndarray) -> None:
        self.order = np.lexsort(counts.T[::-1])
        node = np.zeros(len(counts), np.int64)
        self.levels = []  # per level the sorted keys of its nodes: 256 times the parent's number plus the count
        for column in counts[self.order].T:
            keys, node = np.unique(node * 256 + column, return_inverse=True)
            self.levels.append(keys)
        self.sizes = np.bincount(node)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def search(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Candidates for words of these counts, as row numbers of the searching and the found words.

        A surplus may be spent first and a deficit after it, so each pair of words with
        different counts is found from one side only. The flag tells whether counts differ.
        """
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), 0)]
        while stack:
            level, rows, nodes, spent = stack.pop()
            if level == len(self.levels):
                for part in np.array_split(np.arange(len(rows)), int(self.sizes[nodes].sum()) // _PAIRS + 1):
                    sizes = self.sizes[nodes[part]]
                    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    yield np.repeat(rows[part], sizes), self.order[np.repeat(self.starts[nodes[part]], sizes) + inside], spent > 0
                continue
            keys = nodes * 256 + counts[rows, level]
            for change, after in [(0, spent), *([(1, 1)] if spent == 0 else [(-1, 2)] if spent == 1 else [])]:
                at = np.searchsorted(self.levels[level], keys + change)
                there = self.levels[level][np.minimum(at, len(self.levels[level]) - 1)] == keys + change
                if there.any():
                    stack.append((level + 1, rows[there], at[there], after))


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    return words.astype(f"S{width}").view(np.uint8).reshape(-1, width)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of words (object arrays of Latin-1 bytes) differ by exactly one inserted, deleted or replaced letter."""
    if not len(a):
        return np.zeros(0, bool)
    sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b)]
    width = int(max(x.max() for x in sizes)) + 1
    swap = sizes[0] > sizes[1]
    short, long = _letters(np.where(swap, b, a), width), _letters(np.where(swap, a, b), width)
    apart = short != long
    shifted = short[:, :-1] != long[:, 1:]  # behind an inserted letter, all letters of the longer word stand one later
    first = np.where(apart.any(1), apart.argmax(1), width)
    last = np.where(shifted.any(1), width - 1 - shifted[:, ::-1].argmax(1), 0)
    longer = np.abs(sizes[0] - sizes[1])
    return np.where(longer == 0, apart.sum(1) == 1, (longer == 1) & (last <= first))


def _near_rows(words: np.ndarray, paths: np.ndarray, kept: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart, where at least one row is among those ``kept`` in the searched trie."""
    # One edit leaves the first or the last letters alone, which rules out most candidates at once.
    ends = min(3, min(map(len, words)) // 2)
    heads, tails = (np.unique(np.array(x, dtype=object), return_inverse=True)[1] for x in ([w[:ends] for w in words], [w[len(w) - ends:] for w in words]))
    for rows, hits, both_ways in CountTrie(paths[kept]).search(paths):
        hits = kept[hits]
        likely = (heads[rows] == heads[hits]) | (tails[rows] == tails[hits])
        rows, hits = rows[likely], hits[likely]
        longest = np.fromiter(map(len, words[rows]), np.int64, len(rows))
        for some in (np.flatnonzero(longest <= 32), *np.flatnonzero(longest > 32)[:, None]):  # long words one by one
            near = some[one_edit_apart(words[rows[some]], words[hits[some]])]
            yield rows[near], hits[near]
            if both_ways:
                yield hits[near], rows[near]


def word_counts(runs: DataFrame) -> DataFrame:
    """Distinct values of ``run`` with at least ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences, as ``word`` and ``n``."""
    return runs.where(F.length("run") >= MIN_LETTERS).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of letters of every text as ``run``, beside ``doc_id``; A to Z in lower case, a null text has none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))


@F.pandas_udf(BinaryType())
def _path(words: pd.Series) -> pd.Series:
    return pd.Series([row.tobytes() for row in letter_counts(words.tolist())], dtype=object)


def _matrix(paths: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(paths), np.uint8).reshape(-1, LEVELS)


def _buckets(depth: int, tasks: int):
    """A function of paths: the task that keeps the word's subtree, then those of all subtrees within its budget."""
    weights = np.random.default_rng(depth).integers(1, 1 << 62, depth, dtype=np.int64) | 1
    moves = [0, *weights.tolist(), *(int(weights[i] - weights[j]) for i in range(depth) for j in range(i + 1, depth))]

    @F.pandas_udf(ArrayType(IntegerType()))
    def buckets(paths: pd.Series) -> pd.Series:
        subtree = (_matrix(paths)[:, :depth] * weights).sum(1)
        found = ((subtree[:, None] + np.array(moves)) >> 20) % tasks
        return pd.Series(list(found.astype(np.int32)), dtype=object)

    return buckets


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words within one edit, in both directions: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct values of ``word`` and their counts ``n``. Only letters of Latin-1 are allowed.
    """
    placed = saved(words.select("word", "n", _path("word").alias("path")), "word-paths")
    total, depth = placed.count(), 1
    # Cut the trie where no subtree is too large for one task; a leaf cannot be cut.
    while depth < LEVELS and placed.groupBy(F.substring("path", 1, depth)).count().where(F.col("count") > SUBTREE).limit(1).count():
        depth += 1
    buckets = _buckets(depth, max(1, -(-total // SUBTREE)))("path")
    placed = placed.withColumn("buckets", buckets)
    visits = placed.select("word", "n", "path", F.col("buckets")[0].alias("home"), F.explode(F.array_distinct("buckets")).alias("bucket"))

    def search(found: pd.DataFrame) -> pd.DataFrame:
        kept = np.flatnonzero(found["home"] == found["bucket"])
        words, counts = found["word"].to_numpy(), found["n"].to_numpy()
        latin = np.array([w.encode("latin-1") for w in words], dtype=object)
        pairs = list(_near_rows(latin, _matrix(found["path"]), kept)) if len(kept) else []
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*pairs) if pairs else ((), ())))
        return pd.DataFrame({"word": words[a], "n": counts[a], "near": words[b], "near_n": counts[b]})

    return visits.groupBy("bucket").applyInPandas(search, "word string, n long, near string, near_n long")


def spelling_forms(words: DataFrame) -> DataFrame:
    """Every word with its number of near words, the more frequent ``form`` it is a variant of, and the ``root`` of its group.

    The form is the near word with the largest count, the first in code-point order among
    equals, if it occurs ``MIN_RATIO`` times as often as the word. The root is reached by
    following forms, and is the word itself where there is none.
    """
    words = saved(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= MIN_RATIO * F.col("n")
    forms = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:  # each pass doubles the steps taken; counts grow tenfold per step, so few passes are needed
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(roots.join(ahead, "root").select("word", "root", "next"), "word-roots")
        roots = further.select("word", F.col("next").alias("root"))
        if further.where("root <> next").isEmpty():
            return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
