"""Token ids in binary files with constant-time access by document key.

Documents are written in ascending order of ``doc_id``. Each task writes one
shard: a payload file of raw little-endian ids, of 16 bits where the vocabulary
allows it and else of 32, every document closed by an end id, and an index file. The index is a minimal perfect hash over the
shard's document keys: levels of bit sets in which each key finds a bit of its
own, whose rank among all bits is the key's slot. A slot stores a fingerprint
of its key, to refuse keys that were never written, and the document's offset
and length. Reading a document therefore takes one slot and one range of bytes.

File names are new in each attempt of a task, and readers follow the returned
list of shards, so files of lost or repeated attempts are never seen.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.chunks import text_encoder
from strata.llm.storage import saved
from strata.session import fresh_folder
from strata.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

_SLACK = 2  # bits per key in each level
_FEW = 16  # rows that are read one by one
_BLOCK = np.dtype([("bits", "<u8"), ("rank", "<u8")])  # 64 bits of a level, and how many are set in all before them
_SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("offset", "<u8")])


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys."""
    x = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def record_keys(ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Keys of documents; the second and later rows with one ``doc_id`` have ``copies`` 1, 2 and so on."""
    return ids.astype(np.int64).view(np.uint64) + np.where(copies > 0, _mixed(copies.astype(np.uint64), 7), np.uint64(0))


class PerfectHash:
    """Maps each of n distinct 64-bit keys to its own number below n."""

    def __init__(self, sizes: list[int], levels: list) -> None:
        """``levels`` are tables of ``_BLOCK`` rows, in memory or in a file, each with the number of its bits in ``sizes``."""
        self.sizes, self.levels = sizes, levels

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels, total = [], [], 0
        while len(keys):
            size = _SLACK * len(keys)
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=-(-size // 64) * 64) == 1
            level = np.empty(len(alone) // 64, _BLOCK)
            level["bits"] = np.packbits(alone, bitorder="little").view("<u8")
            level["rank"] = total + np.cumsum(np.bitwise_count(level["bits"])) - np.bitwise_count(level["bits"])
            total += int(alone.sum())
            sizes.append(size)
            levels.append(level)
            keys = keys[~alone[at]]
        return cls(sizes, levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not in the set gets any slot or -1."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (size, blocks) in enumerate(zip(self.sizes, self.levels)):
            if not len(left):
                break
            at = _mixed(keys[left], level) % np.uint64(size)
            found, bit = blocks[(at >> np.uint64(6)).astype(np.int64)], at & np.uint64(63)
            here = (found["bits"] >> bit & np.uint64(1)) == 1
            below = found["bits"] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[left[here]] = (found["rank"] + np.bitwise_count(below))[here]
            left = left[~here]
        return slots


def index_bytes(keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> bytes:
    """An index file: the number of levels, their sizes, their blocks and the slots; offsets and lengths count ids."""
    table = PerfectHash.of(keys)
    slots = np.empty(len(keys), dtype=_SLOT)
    at = table.slots(keys)
    slots["fingerprint"][at] = _mixed(keys, 99) >> np.uint64(32)
    slots["offset"][at], slots["length"][at] = offsets, lengths
    sizes = np.array([len(table.levels), *table.sizes], dtype="<u8")
    return b"".join([sizes.tobytes(), *(level.tobytes() for level in table.levels), slots.tobytes()])


class StoredTable:
    """Rows of a file: few are read one by one, many by reading all rows once."""

    def __init__(self, file, kind: np.dtype, start: int, length: int) -> None:
        self.file, self.kind, self.start, self.length = file, kind, start, length
        self.whole: np.ndarray | None = None

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        width = self.kind.itemsize
        if self.whole is None and len(rows) <= _FEW:
            return np.frombuffer(b"".join(self.file.read_at(width, self.start + width * row) for row in rows.tolist()), self.kind)
        if self.whole is None:
            self.whole = np.frombuffer(self.file.read_at(width * self.length, self.start), self.kind)
        return self.whole[rows]


class Shard:
    """Keyed access to one shard. Opening it reads only the sizes of its tables."""

    def __init__(self, path: str) -> None:
        store, name = fs.FileSystem.from_uri(path)
        index = store.open_input_file(f"{name}.index")
        count = int(np.frombuffer(index.read_at(8, 0), "<u8")[0])
        sizes = np.frombuffer(index.read_at(8 * count, 8), "<u8").astype(int).tolist()
        at, levels = 8 * (count + 1), []
        for size in sizes:
            levels.append(StoredTable(index, _BLOCK, at, -(-size // 64)))
            at += _BLOCK.itemsize * len(levels[-1])
        self.hash, self.table = PerfectHash(sizes, levels), StoredTable(index, _SLOT, at, (index.size() - at) // _SLOT.itemsize)
        self.payload = store.open_input_file(f"{name}.ids")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key is present, its first id's position in the shard and its number of ids."""
        at = self.hash.slots(keys)
        slots = self.table[np.maximum(at, 0)] if len(self.table) else np.zeros(len(keys), _SLOT)
        present = (at >= 0) & (slots["fingerprint"] == (_mixed(keys, 99) >> np.uint64(32)))
        return present, slots["offset"].astype(np.int64), slots["length"].astype(np.int64)

    def ids(self, offset: int, length: int, width: int) -> np.ndarray:
        """The ids of one document, each stored in ``width`` bytes."""
        return np.frombuffer(self.payload.read_at(width * length, width * offset), f"<u{width}")


def _copies(ids: np.ndarray, last: tuple[int | None, int]) -> tuple[np.ndarray, tuple[int | None, int]]:
    """How many rows with the same id came before, in sorted ids; ``last`` carries the count across batches."""
    counts = np.zeros(len(ids), dtype=np.int64)
    before, n = last
    for i, key in enumerate(ids.tolist()):
        n = n + 1 if key == before else 0
        before, counts[i] = key, n
    return counts, (before, n)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode ``text`` and write all rows in the order of ``doc_id``; returns one row per shard.

    A null text counts as empty and yields the end id only. Rows that share a
    ``doc_id`` are all written. Rows without ``doc_id`` have no key and are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        end = END_ID.to_bytes(encoder.width, "little")
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        store, name = fs.FileSystem.from_uri(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        keys, lengths, last, first = [], [], (None, 0), None
        with store.open_output_stream(f"{name}.ids") as payload:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                if not len(ids):
                    continue
                first = int(ids[0]) if first is None else first
                copies, last = _copies(ids, last)
                keys.append(record_keys(ids, copies))
                for tokens in encoder.encode(batch["text"]):
                    payload.write(tokens.tobytes() + end)
                    lengths.append(len(tokens) + 1)
        if first is None:
            return
        lengths = np.array(lengths, dtype=np.int64)
        with store.open_output_stream(f"{name}.index") as index:
            index.write(index_bytes(np.concatenate(keys), np.cumsum(lengths) - lengths, lengths))
        row = {"shard": shard, "path": path, "first_id": first, "n_docs": len(lengths), "n_tokens": int(lengths.sum()), "width": encoder.width}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("path", pa.string()), *((c, pa.int64()) for c in ("first_id", "n_docs", "n_tokens")), ("width", pa.int32())]))

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, "shard int, path string, first_id long, n_docs long, n_tokens long, width int"), "token-shards")


def read_digests(keys: DataFrame, shards: DataFrame) -> DataFrame:
    """Look up every row of ``keys`` (column ``doc_id``) and digest the ids found; keys that were never written are left out."""
    files = shards.orderBy("shard").toPandas()  # one row per shard
    firsts, paths, widths = files["first_id"].to_numpy(), files["path"].tolist(), files["width"].tolist()
    starts = (files["n_tokens"].cumsum() - files["n_tokens"]).to_numpy()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, number, shard = (None, 0), -1, None
        for frame in frames:
            ids = frame["doc_id"].to_numpy(dtype=np.int64)
            copies, last = _copies(ids, last)
            wanted = record_keys(ids, copies)
            homes = np.searchsorted(firsts, ids, side="right") - 1
            out = []
            for home in np.unique(homes[homes >= 0]).tolist():
                if home != number:
                    number, shard = home, Shard(paths[home])
                rows = np.flatnonzero(homes == home)
                for i, present, offset, length in zip(rows.tolist(), *(x.tolist() for x in shard.find(wanted[rows]))):
                    if present:
                        out.append((int(ids[i]), int(starts[home]) + offset, length, crc32(shard.ids(offset, length, widths[home]).astype("<u4").tobytes())))
            yield pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = keys.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and digest each one as read back; the tokenizer comes from ``TOKENIZER_DIR``."""
    docs = read_table(spark, sf_dir, "documents")
    shards = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), fresh_folder(spark, "token-files"))
    return read_digests(docs, shards)
