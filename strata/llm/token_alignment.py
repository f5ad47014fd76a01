"""Align the tokens of two tokenizers and count which ids stand for the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text is cut into groups; tokens of one group are linked. The common ends are found by
galloping: the shorter list of ends is walked, and each end is sought in the longer one
by doubling steps and a binary search between the last two. The ranks of two successive
common ends in each list give the tokens of the group.

A first pass counts for each pair of ids the documents in which it is linked. A second
one sums these counts over each document's links. Counts of the most common pairs are
sent to all tasks; links of other pairs are written and joined to their counts.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from strata.llm.chunks import ChunkMemory
from strata.llm.storage import most_frequent, saved
from strata.sources.tables import read_table

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"

COMMON_PAIRS = 1 << 21  # pairs of ids whose counts are sent to every task
TOGETHER = 1 << 22  # bytes of text aligned together

_BROKEN = np.array([0xFFFFFFFF], "<u4").tobytes()  # a chunk that a tokenizer does not give back unchanged


def common_ends(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """Ranks in each of two ascending lists of the values that both hold."""
    ranks: tuple[list[int], list[int]] = ([], [])
    at, size = 0, len(long)
    for rank, value in enumerate(short):
        step = 1
        while at + step < size and long[at + step] < value:
            step *= 2
        at = bisect_left(long, value, at + step // 2, min(at + step + 1, size))
        if at == size:
            break
        if long[at] == value:
            ranks[0].append(rank)
            ranks[1].append(at)
    return ranks


class TokenPairs:
    """Encodes chunks of text with both tokenizers and aligns them."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces of this model reach across words or lines")
        byte_of = {chr(c): bytes([i]) for i, c in enumerate(_byte_letters())}
        self.bytes = (
            [b"".join(byte_of.get(letter, b"") for letter in self.first.id_to_token(i)) for i in range(self.first.get_vocab_size())],
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        )
        self.lengths = [np.array(list(map(len, x))) for x in self.bytes]
        self.memory = ChunkMemory(self._encoded)

    def _encoded(self, chunks: list[str]) -> list[bytes]:
        """For each chunk, the number of ids of the first tokenizer, these ids and those of the second."""
        first = self.first.encode_batch_fast(chunks, add_special_tokens=False)
        # A line break before the chunk takes the space that the model puts first; both are dropped again.
        second = self.second.encode(["\n" + chunk for chunk in chunks], num_threads=1)
        bytes_a, bytes_b = (x.__getitem__ for x in self.bytes)
        values = []
        for chunk, a, b in zip(chunks, first, second):
            a, b, data = a.ids, b[2:], chunk.encode()
            same = b"".join(map(bytes_a, a)) == data and b"".join(map(bytes_b, b)) == data
            values.append(array("I", [len(a), *a, *b]).tobytes() if same else _BROKEN)
        return values

    def aligned(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, Alignment]]:
        """For slices of the texts, each led by a space: where each text's chunks start, their numbers, and the chunks' alignment."""
        for starts, numbers, values in self.memory.of(pc.binary_join_element_wise(pa.scalar(" "), texts.fill_null(""), pa.scalar("")), TOGETHER):
            yield starts, numbers, Alignment(values, self.lengths)


def _byte_letters() -> list[int]:
    """The code point that byte-level vocabularies write for each byte: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [b if b in plain else next(others) for b in range(256)]


class Alignment:
    """Groups of linked tokens in each of many chunks."""

    def __init__(self, values: pa.Array, lengths: list[np.ndarray]) -> None:
        data = np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), "<u4").astype(np.int64)
        sizes = pc.binary_length(values).to_numpy() // 4
        heads = np.cumsum(sizes) - sizes
        self.broken = data[heads] == 0xFFFFFFFF
        n_a = np.where(self.broken, 0, data[heads])
        self.tokens = n_a, np.where(self.broken, 0, sizes - 1 - n_a)
        place = np.arange(len(data)) - np.repeat(heads, sizes) - 1
        known = (place >= 0) & ~np.repeat(self.broken, sizes)
        is_a = place < np.repeat(n_a, sizes)
        self.ids = data[known & is_a], data[known & ~is_a]
        ends = [np.cumsum(length[ids]) for length, ids in zip(lengths, self.ids)]
        turned = len(ends[0]) > len(ends[1])
        ranks = common_ends(*(x.tolist() for x in (ends[::-1] if turned else ends)))
        # Groups: the tokens after one common end up to the next.
        self.last = [np.array(x, np.int64) for x in (ranks[::-1] if turned else ranks)]
        self.in_group = [np.diff(x, prepend=-1) for x in self.last]
        chunk_of_a = np.repeat(np.arange(len(values)), n_a)
        self.chunk = chunk_of_a[self.last[0]]
        self.groups = np.bincount(self.chunk, minlength=len(values))
        self.links = np.bincount(self.chunk, self.in_group[0] * self.in_group[1], len(values)).astype(np.int64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The chunk of every link, in order, and its pair of ids as one number."""
        sizes = self.in_group[0] * self.in_group[1]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = np.repeat(self.in_group[1], sizes)
        a, b = (np.repeat(last - size + 1, sizes) for last, size in zip(self.last, self.in_group))
        return np.repeat(self.chunk, sizes), self.ids[0][a + within // width] << 32 | self.ids[1][b + within % width]

    def written(self) -> pa.Array:
        """The groups of each chunk as text: ids of a group joined by commas, both sides by a bar, groups by semicolons."""
        def joined(parts: pa.Array, ends: np.ndarray, sign: str) -> pa.Array:
            return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), parts), sign)

        sides = [joined(pa.array(ids).cast(pa.string()), last + 1, ",") for ids, last in zip(self.ids, self.last)]
        return joined(pc.binary_join_element_wise(*sides, "|"), np.cumsum(self.groups), ";")


@lru_cache(maxsize=1)
def _token_pairs(definition: str, model: bytes) -> TokenPairs:
    return TokenPairs(definition, model)


def _usable(texts: pa.Array, starts: np.ndarray, numbers: np.ndarray, found: Alignment) -> np.ndarray:
    """Which texts are not empty and given back by both tokenizers."""
    return ~np.logical_or.reduceat(found.broken[numbers], starts[:-1]) & (pc.binary_length(texts.fill_null("")).to_numpy() > 0)


def pair_counts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """For each linked ``pair`` of ids (the first one times 2 to the 32nd, plus the second) the number of documents ``n`` that link it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _token_pairs(definition, model)
        for batch in batches:
            at = 0
            for starts, numbers, found in both.aligned(batch["text"]):
                rows = len(starts) - 1
                usable = _usable(batch["text"].slice(at, rows), starts, numbers, found)
                at += rows
                chunks, pairs = found.pairs()
                names, pairs = np.unique(pairs, return_inverse=True)
                # Distinct chunks of each text, then distinct pairs of each text.
                width = len(found.groups)
                held = np.unique(np.repeat(np.arange(rows), np.diff(starts)) * width + numbers)
                held = held[usable[held // width]]
                sizes = found.links[held % width]
                first = (np.cumsum(found.links) - found.links)[held % width]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                linked = np.unique(np.repeat(held // width, sizes) * max(1, len(names)) + pairs[np.repeat(first, sizes) + within])
                counts = np.bincount(linked % max(1, len(names)), minlength=len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts)], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


ROW_COLUMNS = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, "
               "pair long, times long")


def aligned_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per document: ``doc_id``, numbers of tokens, groups and links, ``n_best``, ``count_sum`` and a digest of the groups.

    A link's count is the number of documents that link its two ids; ``n_best`` counts
    links whose count is the highest of their first id. Texts that are null, empty or
    changed by a tokenizer have no tokens: zeros and an empty digest. Rows that share a
    ``doc_id`` or have none are documents of their own.
    """
    spark = docs.sparkSession
    counts = saved(pair_counts(docs, definition, model).where("n > 0"), "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("highest"))
    counts = saved(counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-ranks")
    common = most_frequent(counts, COMMON_PAIRS).toPandas().sort_values("pair")
    sent = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _token_pairs(definition, model)
        names, n, best = sent.value
        for batch in batches:
            at = 0
            for starts, numbers, found in both.aligned(batch["text"]):
                rows = len(starts) - 1
                texts, ids, keys = (batch[c].slice(at, rows) for c in ("text", "doc_id", "row"))
                at += rows
                usable = _usable(texts, starts, numbers, found)
                chunks, pairs = found.pairs()
                place = np.minimum(np.searchsorted(names, pairs), len(names) - 1) if len(names) else np.zeros(len(pairs), np.int64)
                known = names[place] == pairs if len(names) else np.zeros(len(pairs), bool)
                width = len(found.groups)
                sums = [np.bincount(chunks[known], column[place[known]], width).astype(np.int64) for column in (best, n)]
                columns = [np.where(usable, np.add.reduceat(x[numbers], starts[:-1]), 0) for x in (*found.tokens, found.groups, found.links, *sums)]
                lists = pa.LargeListArray.from_arrays(pa.array(starts), found.written().take(pa.array(numbers)))
                digests = [sha256(text.lstrip(";").encode()).hexdigest() if ok else "" for text, ok in zip(pc.binary_join(lists, ";").to_pylist(), usable)]
                none = pa.nulls(rows, pa.int64())
                schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in ROW_COLUMNS.split(", ")])
                yield pa.RecordBatch.from_arrays([keys, ids, *map(pa.array, columns), pa.array(digests, pa.string()), none, none], schema=schema)
                if not known.all():  # links whose counts were not sent
                    rare, times = np.unique(np.stack([chunks[~known], pairs[~known]]), axis=1, return_counts=True)
                    for row in np.flatnonzero(usable).tolist():
                        held = numbers[starts[row]:starts[row + 1]]
                        sizes = np.bincount(held, minlength=width)[rare[0]]
                        there = np.flatnonzero(sizes)
                        if len(there):
                            part = [pa.array([keys[row].as_py()] * len(there), pa.int64()), *[pa.nulls(len(there), f.type) for f in list(schema)[1:-2]],
                                    pa.array(rare[1][there]), pa.array(sizes[there] * times[there])]
                            yield pa.RecordBatch.from_arrays(part, schema=schema)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = saved(rows.mapInArrow(align, ROW_COLUMNS), "aligned-documents")
    rest = found.where("pair is not null").select("row", "pair", "times").join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count"))
    return found.where("pair is null").join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), F.col("groups").alias("groups_sha256"))


def alignment_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two public tokenizers in all documents; their files come from ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, PIECE_TOKENIZER_FILE), "rb") as file:
        model = file.read()
    return aligned_documents(read_table(spark, sf_dir, "documents"), definition, model)
