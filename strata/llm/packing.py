"""Pack token ids of all documents into training sequences without padding.

Whole windows are cut from documents longer than one. What is left of each
document is placed by minimum bin slack: a window starts with the longest piece,
and a subset-sum table, one bit for each reachable length, tells which multiset of
the other lengths comes closest to filling it. Where no multiset fills it, another
piece is cut to close the gap. The last windows of a task are shorter, each a power
of two long.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chunks import text_encoder
from strata.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
WAITING = 64 * WINDOW  # ids that wait for later documents, so that a window has lengths to choose from
ROWS_TOGETHER = 4096  # pieces handed to Spark at a time

PIECE_COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Choose from ``counts`` (pieces of each length) the multiset whose sum is largest without exceeding ``room``."""
    mask = (1 << (room + 1)) - 1
    reach = 1
    steps = []  # what was reachable before a length was offered so many more times
    for length in sorted((x for x in counts if x <= room), reverse=True):
        offered, times = 0, 1
        most = min(counts[length], room // length)
        while offered < most and not reach >> room:
            times = min(times, most - offered)
            steps.append((reach, length, times))
            reach |= (reach << (length * times)) & mask
            offered, times = offered + times, times * 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int)
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return dict(chosen)


class Packer:
    """Takes documents one after another and hands out filled windows as lists of pieces."""

    def __init__(self, window: int = WINDOW) -> None:
        self.window = window
        self.pieces: dict[int, list[tuple]] = defaultdict(list)  # by length: (document, first id)
        self.counts: dict[int, int] = {}
        self.waiting = 0

    def _put(self, document: tuple, start: int, length: int) -> None:
        self.pieces[length].append((document, start))
        self.counts[length] = self.counts.get(length, 0) + 1
        self.waiting += length

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        self.waiting -= length
        return *self.pieces[length].pop(), length

    def add(self, document: tuple, length: int) -> Iterator[list[tuple]]:
        """Accept ``length`` ids of a document; yields the windows that it fills alone."""
        whole = length - length % self.window
        for start in range(0, whole, self.window):
            yield [(document, start, self.window)]
        if length > whole:
            self._put(document, whole, length - whole)

    def windows(self, keep: int = 0) -> Iterator[list[tuple]]:
        """Fill windows until at most ``keep`` ids wait. Each is full, or at the very end a power of two long."""
        while self.waiting > keep:
            size = self.window if self.waiting >= self.window else 1 << (self.waiting.bit_length() - 1)
            longest = max(self.counts)
            if longest >= size:
                chosen = []
            else:
                chosen = [self._take(longest)]
            room = size - sum(x[2] for x in chosen)
            for length, times in fill(self.counts, room).items():
                chosen += [self._take(length) for _ in range(times)]
                room -= length * times
            if room:  # every piece that is left is longer than the gap
                document, start, length = self._take(max(self.counts))
                chosen.append((document, start, room))
                self._put(document, start + room, length - room)
            yield chosen


def packed(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all sequences, with their ids as little-endian unsigned 32-bit numbers.

    ``start`` counts the document's ids before the piece and ``offset`` those of its
    sequence. A null text counts as empty and yields the end id only. Rows that share
    a ``doc_id``, or have none, are packed as documents of their own. Each task packs
    the rows that it reads and holds few ids at a time. Numbers of sequences are only
    stable once written, so save the result before using it twice.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(definition), Packer()
        end = np.array([END_ID], "<u4")
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def put(window: list[tuple]) -> None:
            nonlocal number
            at = 0
            for (key, ids), start, length in window:
                rows.append((key, start, length, ids[start:start + length].tobytes(), len(ids), number, at))
                at += length
            number += 1

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECE_COLUMNS.split(", ")])

        for docs in batches:
            for key, ids in zip(docs["doc_id"].to_pylist(), encoder.encode(docs["text"])):
                ids = np.concatenate([ids.astype("<u4"), end])
                for window in packer.add((key, ids), len(ids)):
                    put(window)
                    if len(rows) > ROWS_TOGETHER:
                        yield batch()
                if packer.waiting > 2 * WAITING:
                    for window in packer.windows(WAITING):
                        put(window)
                if len(rows) > ROWS_TOGETHER:
                    yield batch()
        for window in packer.windows():
            put(window)
        if rows:
            yield batch()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE_COLUMNS)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: ``sequence_id``, its ``ids`` and the ``lengths`` of its pieces, which bound attention."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids", "length")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"), F.col("pieces.length").alias("lengths"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents and digest each piece; the tokenizer comes from ``TOKENIZER_DIR``."""
    pieces = packed(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
