"""Fill-in-the-middle texts, collocations and toxicity against brute force or held-out
labels, on made-up rows that include null and empty texts, repeated rows and ids, and a
column whose name could clash."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from patentscope.llm import collocations, fill_middle, ngram_lm, toxicity
from patentscope.llm.queries import fill_in_middle_rows

SCHEMA = "doc_id long, text string, lang string, id string, n long"


def made_up(seed=7, n=300):
    rng = random.Random(seed)
    pool = ["the", "The", "of", "New", "york", "À", "über", "wire,", "valve.", "a\tb", "x;y", "pump", "no\nend", "the the"]
    rows = [(i, " ".join(rng.choices(pool, range(20, 6, -1), k=rng.randrange(1, 60))), ["en", "de", None, "und"][i % 4], "x", i)
            for i in range(n)]
    rows += [(n, None, "en", None, None), (n + 1, "", "en", None, None), (n + 2, " \t\r\n ", "en", None, None), (None, "no id <here>", None, None, None),
             (n + 3, "it says <M> itself", "en", None, None), (n + 4, "ends with <P", "en", None, None), (n + 5, "<S " * 50, "en", None, None),
             (n + 6, "new york " * 40_000, "en", None, None), (n + 7, "loneword" * 9_000, "de", None, None), (n + 8, "   é\U0001f600 ", "fr", None, None)]
    return rows + [rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_middle(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    draw = digest(f"42:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, digest(text), digest(text)
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), digest(out), digest(text)


def test_fill_in_middle(docs, empty):
    got = collections.Counter(tuple(r) for r in fill_in_middle_rows(docs).collect())
    want = collections.Counter(expected_middle(r[0], r[1]) for r in made_up())
    assert got == want
    assert {r[2] for r in got} == {"plain", "spm", "psm"}
    assert fill_in_middle_rows(empty).collect() == []


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_cut_is_restored(form):
    text = "a <P b> é<S c".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            assert fill_middle.restored(fill_middle.rearranged(text, first, second, form), form) == text


def expected_collocations(rows, least, top):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    within = {(p[0], *p[i:j]) for p, a in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    found = collections.defaultdict(list)
    for p, a in phrases.items():
        if p not in within:
            cuts = [(1000 * a * totals[p[0]] // (counts[p[:k + 1]] * counts[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[(p[0], *p[k + 1:])]))
    return [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score) for lang, all_ in found.items()
            for i, (score, a, phrase, l, r) in enumerate(sorted(all_)[:top])]


@pytest.mark.parametrize("shard, block", [(2_000_000, 4_000_000), (300, 2_000)])
def test_collocations(docs, empty, monkeypatch, shard, block):
    # Small shards make most words too frequent for one, so phrases are summed over several.
    monkeypatch.setattr(collocations, "SHARD_SUFFIXES", shard)
    monkeypatch.setattr(collocations, "BLOCK_CHARS", block)
    got = collocations.collocations(docs, least=20, top=60).collect()
    want = expected_collocations(made_up(), 20, 60)
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert len(want) > 100
    assert collocations.collocations(empty).collect() == []


def test_collocation_bit_table_is_only_a_filter(docs, monkeypatch):
    monkeypatch.setattr(collocations, "TABLE_BITS", 5)  # every word shares a bit with others
    assert sorted(tuple(r) for r in collocations.collocations(docs, least=20, top=60).collect()) == sorted(
        expected_collocations(made_up(), 20, 60))


def test_collocations_of_words_without_a_number(docs, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_CODES", 3)
    assert sorted(tuple(r) for r in collocations.collocations(docs, least=20, top=60).collect()) == sorted(
        expected_collocations(made_up(), 20, 60))


def test_suffixes_take_equal_space_over_any_number_of_shards(spark, monkeypatch):
    sent = {}
    inner = collocations._suffixes

    def measured(*args):
        found = inner(*args).cache()
        sent[args[-1]] = sum(len(value) for row in found.collect() for value in row if isinstance(value, (bytes, bytearray)))
        return found

    monkeypatch.setattr(collocations, "_suffixes", measured)
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(100)), "en") for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    for size in (100_000, 600):
        monkeypatch.setattr(collocations, "SHARD_SUFFIXES", size)
        collocations.collocations(texts, least=5).collect()
    assert sorted(sent) == [1, 100]
    assert sent[100] < 1.1 * sent[1]


def test_toxicity_held_out(spark):
    """Made-up texts of random syllables; toxic ones also use made-up words of abuse."""
    rng = random.Random(3)
    syllables = ["an", "er", "ti", "on", "the", "re", "sh", "ou", "ly", "ing"]
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(40, 200))]
        toxic = int(i % 4 == 0)
        for _ in range(6 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zqvokk", "Wabbgux", "plomfdag", "kjuxxov"]))
        rows.append((i, " ".join(words), toxic))
    rows += [(900, None, None), (901, "", 0), (902, "x" * 200_000, None), (None, "no id", None), (0, rows[0][1], None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows[:900] if i % 5], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    score = dict(got)
    held_out = [(score[i] >= 0.5, bool(k)) for i, _, k in rows[:900] if i % 5 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.95
    assert score[900] == score[901] < 0.5
    assert toxicity.toxicity_scores(docs.limit(0), labels).collect() == []
    one_kind = toxicity.toxicity_scores(docs, labels.where("toxic = 0")).collect()
    assert {r["score"] for r in one_kind} == {0.0}


def test_packed_bits_take_little_memory():
    """Two million values are packed without spreading all their bits at once."""
    import tracemalloc

    values = np.arange(2_000_000, dtype=np.uint64) * np.uint64(1 << 30)
    tracemalloc.start()
    sequence = ngram_lm.EliasFano(values)
    assert tracemalloc.get_traced_memory()[1] < 150_000_000
    tracemalloc.stop()
    some = values[::1999]
    assert (sequence.find(some) == np.arange(0, 2_000_000, 1999)).all()
    assert (sequence.find(some + np.uint64(1)) == -1).all()
