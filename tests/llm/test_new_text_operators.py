"""Packing, spelling variants and token alignment against plain versions. All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import chunks, packing, spelling, storage, token_alignment

DOCS = "doc_id long, text string, lang string, removed string"
SIGNS = ["a", "Bon", " ", " ", "\n", "\t", "'s", "é", "1", ".", " ", "　", "\x1c", "\0", "<s>", "<|endoftext|>", "́", "Σ", "!?", "\r", "漢", "▁", "thinwh"]


def made_up_texts(count, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 25))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts(150) + ["two words " * 5000, "x" * 20_000, "same text", "same text"]
    rows = [(i, text, "en", "x") for i, text in enumerate(texts)] + [(None, "no id", None, None), (7, "id again", None, None), (500, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer(name):
    found = Tokenizer.from_file(tokenizer_file(name))
    found.encode_special_tokens = True
    return found


def held_mb():
    """Memory of this process, without mapped files."""
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_cutting_texts_leaves_no_memory_taken():
    texts = pa.array([" ".join(f"word{i * j % 100_003}" for j in range(2000)) for i in range(2000)])
    pa.default_memory_pool().release_unused()
    before = held_mb()
    for _ in chunks.distinct_chunks(texts):
        pass
    assert held_mb() - before < texts.nbytes / 2 ** 20 / 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_give_the_ids_of_whole_texts(name):
    texts = made_up_texts(5000)
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = chunks.TextEncoder(file.read())
    encoder.memory.kept = 300  # so that the memory is emptied on the way
    found = [x for at in range(0, 5000, 700) for x in encoder.encode(pa.array(texts[at:at + 700]))]
    whole = tokenizer(name).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in found] == [x.ids for x in whole]


def test_most_frequent_keeps_to_its_limit(spark):
    counts = spark.createDataFrame([(i, 1 + i // 10) for i in range(1000)], "k long, n long")
    kept = {r.n for r in storage.most_frequent(counts, 200).collect()}
    assert kept == set(range(min(kept), 101)) and len(kept) <= 20 and storage.most_frequent(counts, 200).count() >= 100
    assert storage.most_frequent(counts.where("n = 1"), 5).count() == 0 and storage.most_frequent(counts.limit(0), 5).count() == 0


def test_fill_finds_the_largest_sum():
    rng = random.Random(2)
    for _ in range(500):
        counts, room = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(0, 5))}, rng.randint(0, 60)
        sums = (sum(length * k for length, k in zip(counts, ks)) for ks in product(*(range(n + 1) for n in counts.values())))
        chosen = packing.fill(counts, room)
        assert sum(length * k for length, k in chosen.items()) == max(x for x in sums if x <= room)
        assert all(k <= counts[length] for length, k in chosen.items())


def test_packed_ids_can_be_put_together_again(spark, docs):
    path = tokenizer_file(packing.TOKENIZER_FILE)
    pieces = storage.saved(packing.packed(docs, path), "pieces")
    rows = pieces.collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(held))]
        assert [offset for offset, _ in sorted(held)] == ends[:-1]
        assert ends[-1] == packing.WINDOW or (ends[-1] < packing.WINDOW and ends[-1].bit_count() == 1)
    whole = tokenizer(packing.TOKENIZER_FILE)
    expected = Counter((r.doc_id, tuple(whole.encode(r.text or "", add_special_tokens=False).ids) + (packing.END_ID,)) for r in docs.collect())
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in expected.items())
    once = {key: ids for key, ids in expected if key not in (None, 7)}
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert all(tuple(found[key]) == ids for key, ids in once.items())
    joined = packing.sequences(pieces).collect()
    assert {r.sequence_id: (len(r.ids) // 4, sum(r.lengths)) for r in joined} == {k: (sum(n for _, n in v),) * 2 for k, v in sequences.items()}
    assert packing.packed(docs.limit(0), path).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcnté") for _ in range(rng.randint(1, 6))): rng.choice([2, 3, 20, 200, 3000]) for _ in range(700)}
    words |= {"x" * 400: 2, "x" * 401: 30, "x" * 399 + "y": 500}
    monkeypatch.setattr(spelling, "SUBTREE", 60)  # many subtrees and tasks
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: r for r in spelling.spelling_forms(table).collect()}
    forms, near = {}, {w: [x for x in words if one_edit(w, x)] for w in words}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 10 * words[word] else None
    assert found.keys() == words.keys()
    for word, r in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (forms[word], root, words[word], len(near[word]), words.get(forms[word]))
    assert spelling.spelling_forms(table.limit(0)).count() == 0


def test_letter_runs_and_counts(spark):
    docs = spark.createDataFrame([(1, "Éclairs éCLAIRS, naïve-Strasse"), (2, None), (3, ""), (4, "strasse naïvé ")], "doc_id long, text string")
    runs = spelling.letter_runs(docs)
    assert Counter(r.run for r in runs.collect()) == Counter(["Éclairs", "éclairs", "naïve", "strasse", "strasse", "naïve"])
    assert [tuple(r) for r in spelling.word_counts(runs).collect()] == [("strasse", 2)]


def test_common_ends():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(60), rng.randint(0, 50))) for _ in range(2))
        ranks = token_alignment.common_ends(a, b)
        both = sorted(set(a) & set(b))
        assert ranks == ([a.index(x) for x in both], [b.index(x) for x in both])


@pytest.mark.parametrize("sent", [1 << 21, 40, 0])
def test_alignment_equals_a_plain_version(spark, docs, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", sent)  # counts of the others are joined
    first, path = tokenizer("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    second = SentencePieceProcessor(model_file=path)
    letters = {chr(c): bytes([i]) for i, c in enumerate(token_alignment._byte_letters())}

    def groups(text):
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        parts = [[b"".join(letters[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            return []
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        return [[[i for i, end in zip(ids, e) if low < end <= high] for ids, e in zip((a, b), ends)] for low, high in zip(cuts, cuts[1:])]

    rows = [(r.doc_id, groups(r.text or "")) for r in docs.collect()]
    held = Counter(pair for _, found in rows for pair in {p for a, b in found for p in product(a, b)})
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for key, found in rows:
        links = [p for a, b in found for p in product(a, b)]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected[key, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links), sum(held[p] == highest[p[0]] for p in links),
                 sum(held[p] for p in links), sha256(text.encode()).hexdigest() if found else ""] += 1
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as definition, open(path, "rb") as model:
        found = token_alignment.aligned_documents(docs, definition.read(), model.read())
    assert Counter(map(tuple, found.collect())) == expected
    assert "" in {r.groups_sha256 for r in found.collect()}
