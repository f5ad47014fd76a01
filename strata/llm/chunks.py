"""Encode texts by remembering the chunks they are made of.

Tokenizers that never join a character to the white space after it give each
chunk, a word with the one space or line break before it, the same ids wherever
it stands. A text is therefore cut into chunks, the distinct chunks of many texts
are looked up together, and only those not met lately are encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KEPT_CHUNKS = 1_500_000  # distinct chunks that a worker remembers
NEW_TOGETHER = 10_000  # new chunks encoded at a time; what tokenizers return is large
TOGETHER = 1 << 24  # bytes of text whose chunks are looked up together

_SPACES = "\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
# White space beside a space or line break, where a run of white space may be one token; NUL, which marks keys.
_UNUSUAL = rf"[ \n][{_SPACES}]|[{_SPACES}][ \n]|\x00"
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def chunk_keys(texts: pa.Array) -> pa.ListArray:
    """Cut texts into chunks, written as keys: a leading space is left out, and NUL stands before a chunk that has none."""
    unusual = pc.match_substring_regex(texts, _UNUSUAL)
    usual = texts.filter(pc.invert(unusual))
    mark, nothing = pa.scalar("\0", texts.type), pa.scalar("", texts.type)
    keys = pc.split_pattern(pc.binary_join_element_wise(mark, pc.replace_substring(usual, "\n", " \n"), nothing), " ")
    if len(usual) == len(texts):
        return keys
    others = pa.array([["\0" + chunk for chunk in _SAFE_CUT.split(text)] for text in texts.filter(unusual).to_pylist()], keys.type)
    order = np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([keys, others]).take(pa.array(np.argsort(order)))


def chunk_of(key: str) -> str:
    """The chunk that a key stands for."""
    if key[:1] == "\0":
        return key[1:]
    return key if key[:1] == "\n" else " " + key


def distinct_chunks(texts: pa.Array, together: int = TOGETHER) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For successive slices of the texts: where each text's chunks start (and the last ends), the chunks' numbers, and the key of each number."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + together, side="right")))
        keys = chunk_keys(texts.slice(at, end - at))
        distinct = keys.flatten().dictionary_encode()
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(keys).to_numpy())])
        del keys  # as large as the texts, and not needed while the slice is worked on
        yield starts, distinct.indices.to_numpy(), distinct.dictionary
        at = end
    # Arrow keeps freed memory for itself, and a worker process outlives its task.
    pa.default_memory_pool().release_unused()


class ChunkMemory:
    """The bytes that a function gives for each chunk, worked out for many new chunks at a time.

    Keys and values stay in Arrow arrays, which take a fraction of the memory of Python objects.
    """

    def __init__(self, work_out: Callable[[list[str]], list[bytes]], kept: int = KEPT_CHUNKS) -> None:
        self.work_out, self.kept = work_out, kept
        self._forget()

    def _forget(self) -> None:
        self.keys, self.values = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _values(self, keys: pa.Array) -> pa.Array:
        if len(self.keys) > self.kept:
            self._forget()
        place = pc.index_in(keys, self.keys)
        unknown = pc.is_null(place)
        new = keys.filter(unknown)
        if len(new):
            place = pc.replace_with_mask(place, unknown, pa.array(np.arange(len(self.keys), len(self.keys) + len(new)), place.type))
            parts = (new.slice(at, NEW_TOGETHER).to_pylist() for at in range(0, len(new), NEW_TOGETHER))
            values = [value for part in parts for value in self.work_out(list(map(chunk_of, part)))]
            self.keys, self.values = pa.concat_arrays([self.keys, new]), pa.concat_arrays([self.values, pa.array(values, pa.large_binary())])
        return self.values.take(place)

    def of(self, texts: pa.Array, together: int = TOGETHER) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Like ``distinct_chunks``, with the value of each number instead of its key."""
        for starts, numbers, keys in distinct_chunks(texts, together):
            yield starts, numbers, self._values(keys)


class TextEncoder:
    """Ids of whole texts by a tokenizer definition of the ``tokenizers`` library, special tokens being ordinary text."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.memory = ChunkMemory(self._encoded)

    def _encoded(self, chunks: list[str]) -> list[bytes]:
        kind = "H" if self.width == 2 else "I"
        return [array(kind, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned numbers of ``width`` bytes; a null text counts as empty."""
        for starts, numbers, values in self.memory.of(texts):
            joined = values.take(pa.array(numbers))
            edges = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1, 8 * joined.offset)[starts] // self.width
            ids = np.frombuffer(joined.buffers()[2], f"<u{self.width}") if edges[-1] else np.empty(0, f"<u{self.width}")
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                yield ids[start:end]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that tasks profit from what earlier ones have seen."""
    return TextEncoder(definition)
