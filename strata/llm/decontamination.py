"""Documents that contain benchmark questions, also with other numbers, names and units.

Texts are rewritten as templates: numbers, names and units become typed
placeholders, everything else is lower-cased without outer punctuation. Names
are told by their capitals, which say nothing in a text that is all capitals or
has none. So every text also has a caseless template, where names are words like
any other, and templates of one sort are compared with each other.

A stretch of ``MIN_RUN`` template words shared with a benchmark item always holds
one of the document's windows of ``WINDOW`` words that start at every
``STRIDE``-th word, so only those windows are looked up, by hash join against
the benchmark's windows at every word. Around each match the shared stretch is
then followed word by word, and its slots must be consistent: one value in the
benchmark always stands for one value in the document. Items with fewer words
are looked up whole, at every word of the documents.

A bit map of fixed size, filled from the benchmark's window hashes, goes to all
tasks to keep windows that cannot match out of the join. A larger benchmark
only makes it let more windows through.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from strata.llm.storage import saved
from strata.sources.tables import read_table

MIN_RUN = 10
WINDOW = 6
STRIDE = MIN_RUN - WINDOW + 1
MIN_LITERALS = 4  # words of a shared stretch that are no placeholders
FILTER_BITS = 23

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
NUMBER_WORDS = frozenset("zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
                         "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million".split())
UNITS = frozenset("mm cm m km in inch inches ft foot feet yard yards mile miles mg g gram grams kg kilogram kilograms lb lbs pound pounds oz "
                  "ounces ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week "
                  "weeks month months year years dollar dollars cent cents euro euros percent degrees km/h mph kmh w kw v hz".split())

_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_AMOUNT = re.compile(r"^\d[\d.,:/]*(\D*)$")
_LITERAL, _CAPITAL, _NUMBER, _UNIT, _MEASURE = range(5)
_KEPT_WORDS = 200_000  # distinct words a task remembers between batches


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


_HASHES = {kind: _hash(kind) for kind in (NUMBER, NAME, UNIT)}


def _classified(word: str) -> tuple[int, str]:
    """The kind of a word by itself, and its value without outer punctuation."""
    core = _EDGE.sub("", word) or word
    low = core.casefold()
    if amount := _AMOUNT.match(core):
        unit = amount[1].casefold()
        return (_MEASURE if unit in UNITS else _NUMBER if not unit or not unit.isalpha() else _LITERAL), low
    if low in NUMBER_WORDS:
        return _NUMBER, low
    if low in UNITS:
        return _UNIT, low
    return (_CAPITAL if core[:1].isupper() and len(core) > 1 else _LITERAL), low


Template = tuple[np.ndarray, np.ndarray, np.ndarray]  # hashes, kinds of slots (0 for a literal) and codes of the values


class Templates:
    """Turns texts into templates, remembering the words it has seen."""

    def __init__(self) -> None:
        self._reset()

    def _reset(self) -> None:
        self.codes: dict[str, int] = {}
        self.values: list[str] = []
        self.hashes: list[int] = []
        self.kinds: list[int] = []
        self.stops: list[bool] = []

    def _code(self, word: str) -> int:
        code = self.codes.get(word)
        if code is None:
            code = self.codes[word] = len(self.values)
            kind, value = _classified(word)
            self.values.append(value)
            self.kinds.append(kind)
            self.hashes.append(_HASHES[NUMBER] if kind in (_NUMBER, _MEASURE) else _hash(value))
            self.stops.append(word[-1] in ".!?:;|\"”»")
        return code

    def read(self, texts: Iterable[str | None]) -> Iterator[tuple[Template, Template]]:
        """The template with names and the caseless one of each text."""
        coded = []
        if len(self.codes) > _KEPT_WORDS:
            self._reset()
        get, code = self.codes.get, self._code
        for text in texts:
            words = (text or "").split()
            found = [get(w, -1) for w in words]
            if -1 in found:
                found = [c if c >= 0 else code(w) for c, w in zip(found, words)]
            coded.append(np.array(found, dtype=np.int64))
        hashes, kinds, stops = np.array(self.hashes, dtype=np.uint64), np.array(self.kinds, dtype=np.int8), np.array(self.stops, dtype=bool)
        for codes in coded:
            if not len(codes):
                yield ((np.empty(0, np.uint64), np.empty(0, np.int8), codes),) * 2
                continue
            kind, h = kinds[codes], hashes[codes]
            # A capital inside a sentence marks a name; a unit counts as one behind a number.
            name = (kind == _CAPITAL) & ~np.concatenate(([True], stops[codes[:-1]]))
            unit = (kind == _UNIT) & np.concatenate(([False], kind[:-1] == _NUMBER))
            number = (kind == _NUMBER) | (kind == _MEASURE)
            h = np.where(unit, np.uint64(_HASHES[UNIT]), h)
            slot = np.where(unit, 2, np.where(number, 3, 0)).astype(np.int8)
            first = ~(name & np.concatenate(([False], name[:-1])))  # a name of several words is one slot
            named = np.where(name, np.uint64(_HASHES[NAME]), h)[first], np.where(name, np.int8(1), slot)[first], codes[first]
            yield named, (h, slot, codes)


def _windows(hashes: np.ndarray, stride: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the windows of ``size`` words that start at every ``stride``-th word."""
    starts = np.arange(0, max(0, len(hashes) - size + 1), stride)
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + i]
    return starts, total ^ (total >> np.uint64(29))


_ROW = "caseless boolean, whole int, template array<long>, slots array<byte>, values array<string>, at int, seed long"


def _template_windows(rows: DataFrame, id_column: str, passing: np.ndarray | None = None, short: Iterable[tuple[bool, int]] = ()) -> DataFrame:
    """The windows of each text with what surrounds them.

    Benchmark items have windows at every word, or one window of all their words
    if these are fewer than ``MIN_RUN``; ``whole`` is then their number, else 0.
    For documents, ``passing`` is the bit map of window hashes worth keeping, and
    ``short`` has the sort of template and the length of all short items.
    """
    def lengths(caseless: bool, words: int) -> list[int]:
        if passing is None:
            return [words if words < MIN_RUN else 0]
        return [0, *(n for sort, n in short if sort == caseless)]

    def windows(hashes: np.ndarray, whole: int) -> tuple[np.ndarray, np.ndarray]:
        starts, seeds = _windows(hashes, 1 if whole or passing is None else STRIDE, whole or WINDOW)
        if passing is not None and len(starts):
            bits = seeds >> np.uint64(64 - FILTER_BITS)
            hit = (passing[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            starts, seeds = starts[hit], seeds[hit]
        return starts, seeds

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for frame in frames:
            out = []
            for at in range(0, len(frame), 500):
                part = frame.iloc[at: at + 500]
                for key, both in zip(part["id"], templates.read(part["text"])):
                    for caseless, (hashes, slots, codes) in zip((False, True), both):
                        for whole in lengths(caseless, len(hashes)):
                            starts, seeds = windows(hashes, whole)
                            reach = 0 if whole else MIN_RUN - WINDOW
                            for start, seed in zip(starts.tolist(), seeds.view(np.int64).tolist()):
                                low, high = max(0, start - reach), start + (whole or WINDOW) + reach
                                values = [templates.values[c] for c in codes[low:high]]
                                out.append((key, caseless, whole, hashes[low:high].view(np.int64), slots[low:high], values, start - low, seed))
            yield pd.DataFrame(out, columns=["id", "caseless", "whole", "template", "slots", "values", "at", "seed"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.select(F.col(id_column).alias("id"), "text").mapInPandas(cut, f"id {kind}, {_ROW}")


def shared_run(a: dict, b: dict, window: int = WINDOW) -> int:
    """Length of the slot-consistent stretch that two templates share around their windows.

    With fewer than ``MIN_LITERALS`` literal words, only a stretch with equal numbers, names and units counts.
    """
    meaning: dict[tuple[int, str], str] = {}
    literals = 0

    def agree(i: int, j: int) -> bool:
        nonlocal literals
        if not (0 <= i < len(a["template"]) and 0 <= j < len(b["template"])) or a["template"][i] != b["template"][j] or a["slots"][i] != b["slots"][j]:
            return False
        if not a["slots"][i]:
            literals += a["values"][i] == b["values"][j]
            return a["values"][i] == b["values"][j]
        return meaning.setdefault((a["slots"][i], a["values"][i]), b["values"][j]) == b["values"][j]

    def equal(i: int, j: int) -> bool:
        return 0 <= i < len(a["values"]) and 0 <= j < len(b["values"]) and a["slots"][i] == b["slots"][j] and a["values"][i] == b["values"][j]

    def stretch(same) -> int:
        if not all(same(a["at"] + i, b["at"] + i) for i in range(window)):
            return 0
        length = window
        for step, i in ((1, window), (-1, -1)):
            while same(a["at"] + i, b["at"] + i):
                length, i = length + 1, i + step
        return length

    length = stretch(agree)
    return length if literals >= MIN_LITERALS else stretch(equal)


def matching(item: dict, doc: dict, caseless: bool, whole: int) -> bool:
    """Whether the stretch around two equal windows is long enough; a short item with few literals must be equal word for word."""
    if whole and caseless and list(item["values"]) == list(doc["values"]):
        return True
    return shared_run(item, doc, whole or WINDOW) >= (whole or MIN_RUN)


@F.pandas_udf(BooleanType())
def _matching(item: pd.DataFrame, doc: pd.DataFrame, caseless: pd.Series, whole: pd.Series) -> pd.Series:
    return pd.Series([matching(*row) for row in zip(item.to_dict("records"), doc.to_dict("records"), caseless, whole)], dtype=bool)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` of documents that hold at least ``MIN_RUN`` template words of an item, or all if it has fewer, and the ``matches`` found.

    ``matches`` counts windows of the sort of template that has more of them.
    Where a document's capitals tell no names, other names than the item's end
    a shared stretch. An item of fewer than ``MIN_LITERALS`` literal words matches
    only with its own numbers, names and units; one of a single word matches
    wherever that word stands. Null and empty texts match nothing. Repeated rows
    give the same pair once. Other columns are ignored.
    """
    items = saved(_template_windows(benchmark, "item_id"), "benchmark-windows")
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int")
    filled = (items.select(F.shiftright(slot, 3).alias("byte"), slot.bitwiseAND(F.lit(7)).alias("bit")).groupBy("byte")
              .agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits")))
    passing = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for byte, bits in filled.collect():  # at most one row per byte of the map
        passing[byte] = bits
    short = [tuple(row) for row in items.where("whole > 0").select("caseless", "whole").distinct().collect()]  # fewer than 2 * MIN_RUN
    found = saved(_template_windows(docs, "doc_id", passing, short), "document-windows")
    sort = ["seed", "caseless", "whole"]
    columns = ["template", "slots", "values", "at"]
    pairs = (found.select(*sort, F.col("id").alias("doc_id"), F.struct(*columns).alias("doc"))
             .join(items.select(*sort, F.col("id").alias("item_id"), F.struct(*columns).alias("item")), sort))
    return (pairs.where(_matching("item", "doc", "caseless", "whole"))
            .groupBy("doc_id", "item_id").agg(F.greatest(F.count_if("caseless"), F.count_if(~F.col("caseless"))).alias("matches")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that leak benchmark items, with the items."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns as they are. Rows without ``doc_id`` stay."""
    leaks = saved(contaminated(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
