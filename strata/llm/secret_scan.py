"""Secrets in texts: known patterns, and strings too novel to be code or prose.

Beside three fixed patterns, every long run of key-like characters behind a
word such as "secret" or "auth" is a candidate. Its novelty is what it adds to
the compressed size of its surroundings: a zstandard compressor is primed with
common identifiers and with the text around the candidate, and the bytes it
then needs for the candidate are counted. Names that occur nearby or in the
dictionary cost next to nothing, short random keys cost about a byte per
character. Long ones cost less, since the compressor makes use of their small
alphabet, so they are compared with random strings of their length and alphabet.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
MIN_KEY = 20  # characters of a key without a known pattern
MIN_NOVELTY = 0.8  # compressed bytes added per character
MIN_RANDOMNESS = 0.92  # the same as a share of what a random string adds
CONTEXT_CHARS = 1_000  # on either side, to prime the compressor
CLUE_CHARS = 40  # how far before a candidate a sensitive word may stand

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_KEY},}}")
_CLUE = re.compile(r"secret|token|passw|pwd|credential|private|auth|bearer|signature|api.?key|access.?key", re.IGNORECASE)

# Names that are common in code and configuration; they prime the compressor.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 https://www.example.com/index.html localhost:8080 "
    "application/json content-type authorization undefined function return import export default class static public private "
    "protected string integer boolean number object config configuration environment production development database username "
    "client_id client_secret access_token refresh_token api_key secret_key private_key public_key session_id user_id "
    "getElementById addEventListener createConnection DATABASE_URL SECRET_KEY_BASE placeholder your-api-key-here changeme xxxxxxxxxxxxxxxx "
    "00000000-0000-0000-0000-000000000000 ").encode()


_HEX_DIGITS = [string.digits + "ABCDEF", string.digits + "abcdef", string.hexdigits]
_BASE_32 = [string.ascii_uppercase + "234567", string.ascii_lowercase + "234567"]
_CLASSES = [string.digits, string.ascii_uppercase, string.ascii_lowercase]


def _added(data: bytes, known: zstandard.ZstdCompressionDict | None) -> int:
    """Compressed bytes of ``data`` beyond those of an empty text."""
    compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False, write_checksum=False)
    return len(compressor.compress(data)) - len(compressor.compress(b""))


@lru_cache(1_000)
def _random_cost(alphabet: str, length: int) -> int:
    """The least that a few random strings add; always the same ones."""
    rng = random.Random(length)
    return min(_added("".join(rng.choices(alphabet, k=length)).encode(), None) for _ in range(8))


def randomness(key: str, added: float) -> float:
    """``added`` compressed bytes of a key as a share of what a random string of its length and alphabet adds."""
    used = [c for c in key if c.isalnum()]
    alphabet = next((a for a in _HEX_DIGITS if sum(c in a for c in used) >= 0.9 * len(used)), None)  # a prefix may use other letters
    alphabet = alphabet or next((a for a in _BASE_32 if set(a).issuperset(used)), None) or "".join(c for c in _CLASSES if set(c).intersection(used))
    return added / _random_cost(alphabet, len(key))


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, per byte."""
    before, behind = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + behind.encode("utf-8", "replace") + before.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = text[start:end].encode("utf-8", "replace")
    return _added(data, known) / max(1, len(data))


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, overlapping ones as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def secret_spans(text: str | None) -> list[tuple[int, int, int, float]]:
    """Start, place of the kind in ``KINDS``, end and novelty of every secret, in order; ends are exclusive code points."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end(), novelty(text, *m.span(2))) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), novelty(text, *m.span())) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), novelty(text, *m.span())) for m in _HEX.finditer(text)]
    known, at = _joined([(start, end) for start, _, end, _ in spans]), 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        # In NAME=key, the name is a clue and no part of the key; padding at the end of a key is.
        start += m[0].rfind("=", 0, max(0, end - start - MIN_KEY)) + 1
        key = text[start:end]
        while at < len(known) and known[at][1] <= start:
            at += 1
        mixed = re.search("[0-9]", key) and re.search("[A-Za-z]", key)
        if mixed and _CLUE.search(text, max(0, start - CLUE_CHARS), start) and not (at < len(known) and known[at][0] < end):
            found = novelty(text, start, end)
            if found >= MIN_NOVELTY or randomness(key, found * len(key)) >= MIN_RANDOMNESS:
                spans.append((start, 3, end, found))
    return sorted(spans)


def secrets(text: Column) -> Column:
    """The secrets of a text column as an array of ``start``, ``kind``, ``end`` and ``novelty``; null texts have none."""
    @F.pandas_udf("array<struct<start: int, kind: int, end: int, novelty: double>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind", "end", "novelty"), s)) for s in secret_spans(t)] for t in texts], dtype=object)
    return of(text)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per kind and the spans of all secrets of every document."""
    docs = read_table(spark, sf_dir, "documents")
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return docs.select("doc_id", secrets(docs["text"]).alias("found")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), count(3).alias("n_novel"))
