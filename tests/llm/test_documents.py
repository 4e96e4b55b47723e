"""The document operators against brute force, on made-up rows that include null
and empty texts, repeated rows and ids, and a column whose name could clash."""

import base64
import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash

from patentscope.llm import bpe, exact_dedup, licences, mixing, ngram_lm, pseudonyms, quality, simhash
from patentscope.llm.queries import rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(seed=4, n=260):
    rng = random.Random(seed)
    pool = ["the", "À", "claim", "Of", "wire", "a b", "über", "valve", "to", "x1", "pump", "and"] + [f"w{i}" for i in range(80)]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(12, 60))) for _ in range(n)]
    rows = [(i, t, "en", "s1" if i % 3 else "s0", len(t), "x") for i, t in enumerate(texts)]
    rows += [(n, texts[0].upper(), "en", "s2", 0, None), (n + 1, texts[0], "en", "s2", 0, None),
             (n + 2, texts[1] + " end", None, None, None, None), (n + 3, None, "en", None, None, None),
             (n + 4, "", "de", "s1", 0, None), (n + 5, " \n\t", "de", "s1", 3, None), (None, "no id here", None, None, None, None),
             (n + 6, "one two three four five six\n" * 30, "en", "s1", 0, None), (n + 7, "word " * 30_000, "en", "s0", 0, None),
             (n + 8, " ".join(f"### {w} $$$" for w in pool), "en", "s0", 0, None)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty):
    groups = collections.defaultdict(list)
    for row in made_up():
        groups[lower(row[1])].append(row[0])
    want = collections.Counter((i, max((x for x in ids if x is not None), default=None), len(ids),
                                hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    got = exact_dedup.exact_duplicates(docs, keep="largest").collect()
    assert collections.Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r["text"]) for r in kept.collect()) == sorted(groups)
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0


def brute_fingerprint(text, width):
    w = lower(text).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + width]), 42) for i in range(max(1, len(w) - width + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("split_above", [20_000, 1], ids=["plain", "every bucket dealt again"])
def test_near_duplicates(docs, split_above):
    prints = {(r[0], r[1]): brute_fingerprint(r[1], 4) for r in made_up() if r[0] is not None}
    got = simhash.near_duplicates(docs, 4, 4, split_above=split_above).collect()
    assert len(got) == len(made_up())
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    for (i, text), mark in prints.items():
        assert int(by_id[i]["fingerprint"], 16) == mark
        reach, seen = [mark], {mark}
        while reach:
            x = reach.pop()
            new = {y for y in prints.values() if y not in seen and (x ^ y).bit_count() <= 4}
            seen |= new
            reach += new
        assert by_id[i]["component_id"] == min(k[0] for k, y in prints.items() if y in seen)


@pytest.mark.parametrize("second", [False, True])
def test_no_pair_within_the_radius_escapes_the_masks(second):
    rng = random.Random(2)
    masks = simhash.covering_masks(4, second)
    assert len(masks) == 31
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        assert any(flips & m == 0 for m in masks)


def test_two_masks_leave_few_bits_free():
    free = [64 - ((a | b) % (1 << 64)).bit_count() for a in simhash.covering_masks(4) for b in simhash.covering_masks(4, second=True)]
    assert max(free) == 20


def test_near_duplicates_with_text_ids(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [("b", text), ("a", text + " end"), (None, text), ("c", "something else altogether is said here")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id string, text string"), 4, 4).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {("a", "a"), ("b", "a"), (None, "a"), ("c", "c")}


def test_columns_with_clashing_names_survive(spark):
    names = ["row", "KEY", "kept", "kept_key", "text_key", "part", "budget", "times", "mix_copy", "mix_order", "id", "n", "_id", "_n", "_b"]
    docs = spark.createDataFrame([(*row[:5], *range(len(names))) for row in made_up(n=20)],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{name} int" for name in names))
    for stage in (quality.drop_low_quality, exact_dedup.drop_exact_duplicates, lambda x: simhash.drop_near_duplicates(x, 4, 4),
                  lambda x: mixing.mix_sources(x, repetition_limit=2.0).select(*x.columns)):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert {tuple(r)[5:] for r in kept.collect()} == {tuple(range(len(names)))}


def test_a_short_list_of_dropped_rows_is_broadcast(docs):
    kept = exact_dedup.drop_exact_duplicates(docs.where("doc_id < 100"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_text_statistics_and_verdicts(docs, empty):
    want = collections.Counter()
    for row in made_up():
        w, places = words(row[1]), collections.defaultdict(list)
        for i in range(len(w) - 4):
            places[tuple(w[i:i + 5])].append(i)
        repeated = {k for p in places.values() if len(p) > 1 for i in p for k in range(i, i + 5)}
        lines = [x for x in (row[1] or "").split("\n") if words(x)]
        want[(row[0], len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in row[1] or ""), len(lines) - len(set(lines)),
              len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w))] += 1
    got = quality.quality_verdicts(docs).collect()
    assert collections.Counter(tuple(r)[:7] for r in got) == want
    dropped = {r["doc_id"] for r in got if not r["kept"] and not r["base_failed"]}
    assert dropped == {268}  # the one full of symbols
    assert quality.quality_verdicts(empty).count() == 0


def vectors(rng, n, centre):
    return [[rng.gauss(c, 0.1 + 0.1 * i) for i, c in enumerate(centre)] for _ in range(n)]


def lower_quantile(values, share):
    return np.quantile(values, share, method="inverted_cdf")


def brute_estimate(x):
    """Minimum covariance determinant from medians and spreads: (centre, covariance, median distance)."""
    floors = np.diag([f * f for f in quality.FEATURES.values()])

    def distances(centre, scatter):
        return np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(scatter + floors), x - centre)

    q = [np.array([lower_quantile(column, share) for column in x.T]) for share in (0.25, 0.5, 0.75)]
    centre, scatter = q[1], np.diag(((q[2] - q[0]) / 1.349) ** 2)
    while True:
        d = distances(centre, scatter)
        core = x[d <= lower_quantile(d, quality.COVERAGE)]
        closer = core.mean(axis=0), np.cov(core.T, bias=True)
        size, before = (np.linalg.slogdet(s + floors)[1] / 2 for s in (closer[1], scatter))
        if size >= before - quality.SETTLED:
            return centre, scatter, lower_quantile(d, 0.5)
        centre, scatter = closer


def test_covariance_estimates_equal_numpy(spark):
    rng = random.Random(8)
    x = vectors(rng, 300, [1, 0, 0, 0, 5]) + vectors(rng, 40, [3, 4, 1, 1, 2])
    rows = spark.createDataFrame([("en", "=a", v) for v in x], "lang string, area string, x array<double>")
    got, want = quality.covariance_estimates(rows).first(), brute_estimate(np.array(x))
    assert got["centre"] == pytest.approx(want[0], abs=1e-6)
    assert got["scatter"] == pytest.approx(want[1].ravel(), abs=1e-6)
    assert got["middle"] == pytest.approx(want[2], abs=1e-6)


def test_one_more_row_hardly_moves_the_estimate(spark):
    rng = random.Random(9)
    large, small = vectors(rng, 2000, [1, 0, 0, 0, 5]), vectors(rng, 200, [1.5, 1, 0, 0, 6])

    def centre(n):
        rows = [("en", "=a", v) for v in large] + [("en", "=b", v) for v in small[:n]]
        found = quality.blended_estimates(spark.createDataFrame(rows, "lang string, area string, x array<double>"))
        row = found.where("area = '=b'").first()
        return np.array([*row["centre"], *row["whiten"], row["middle"]])

    # The source's own rows and those of its language count alike at 200 rows.
    assert centre(200)[4] == pytest.approx(5.5, abs=0.1)
    assert centre(199) == pytest.approx(centre(200), abs=0.1)


def test_scores_equal_the_model_written_out(docs):
    rows = made_up()
    tokens = {(r[0], r[1]): words(lower(r[1])) + [None] for r in rows}
    train = [tokens[r[0], r[1]] for r in rows if r[0] is not None and r[0] % 4]
    one = collections.Counter(t for x in train for t in x)
    two = collections.Counter(p for x in train for p in zip([0] + x, x))
    mass, m = sum(one.values()) + 0.1 * (len(one) + 1), ngram_lm.PRIOR
    got = ngram_lm.score_texts(docs, docs["doc_id"] % 4 != 0, shard_tokens=2_000).collect()
    assert collections.Counter(r["doc_id"] for r in got) == collections.Counter(r[0] for r in rows)
    by_id = {i: x for (i, _), x in tokens.items()}
    for r in got:
        x = by_id[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(x), sum(one[t] > 0 for t in x), sum(one.values()))
        assert r["base_score"] == pytest.approx(sum(math.log10((one[t] + 0.1) / mass) for t in x))
        score = sum(math.log10((two[v, t] + m * (one[t] + 0.1) / mass) / ((len(train) if v == 0 else one[v]) + m))
                    for v, t in zip([0] + x, x))
        assert r["score"] == pytest.approx(score, abs=1e-4 * len(x))


def test_a_frequent_pair_is_spread_over_shards(spark, monkeypatch):
    texts = spark.createDataFrame([(i, "ha " * 500 + f"end {i}") for i in range(64)], "doc_id long, text string").repartition(16, "doc_id")
    dealt, deal = [], ngram_lm._deal
    monkeypatch.setattr(ngram_lm, "_deal", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    training = texts["doc_id"] % 4 != 0
    spread, whole = ({r["doc_id"]: r["score"] for r in ngram_lm.score_texts(texts, training, shard_tokens=n).collect()}
                     for n in (4_000, 4_000_000))
    assert spread == pytest.approx(whole, rel=1e-3)
    largest = dealt[0].selectExpr("shard", "length(contexts) / 4 AS n").groupBy("shard").sum("n").agg({"sum(n)": "max"}).first()[0]
    assert largest < 64 * 500 / 2


def test_tokens_equal_tiktoken(spark, docs):
    with open(rank_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    reference = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["'", "s", "'re", "'ll", " ", "  ", "\n", "\r\n", "\xa0", "É", "9", "½", "中", "🙂", "!", "́", "\x1c", "ab"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(2000)] + ["x" * 5000, None, ""]
    coded = bpe.decode(bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rank_file()), rank_file())
    for r in coded.collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == reference.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_mixing_meets_its_target(docs, empty):
    got = mixing.mix_sources(docs, repetition_limit=1.5)
    assert {r["doc_id"] for r in got.collect()} == {r[0] for r in made_up()}
    assert got.agg({"mix_copy": "max"}).first()[0] <= 1
    size = {r["source"]: r["n"] for r in mixing.mix_sources(docs, entropy=1.9, tokens=400_000).selectExpr(
        "source", "regexp_count(coalesce(text, ''), '[^ \\\\t\\\\n]+') AS n").groupBy("source").sum("n").toDF("source", "n").collect()}
    total = sum(size.values())
    assert total == pytest.approx(400_000, rel=0.2)
    assert -sum(n / total * math.log2(n / total) for n in size.values() if n) >= 1.8
    assert mixing.mix_sources(empty, entropy=1.0).count() == 0


def test_pseudonyms_keep_form_and_links(spark):
    # Made-up values: a valid card, address, phone, dates and mail; then invalid ones.
    valid = ["4539 1488 0343 6467", "152.143.123.131", "+1 (659) 555-3949", "2019-02-28", "28/02/2019", "jo.19@mail8.example.com"]
    invalid = ["4539148803436468", "352.1.1.1", "2019-02-30", "12345"]
    rows = [(i, f"see {v}, or {v}.") for i, v in enumerate(valid + invalid)] + [(98, None), (99, "")]
    got = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert (got[98], got[99]) == (None, "")
    for i, value in enumerate(valid):
        first, second = re.fullmatch(r"see (.*), or (.*)\.", got[i]).groups()
        assert first == second != value
        if "@" not in value and "." not in value:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value)
    assert all(got[len(valid) + i] == f"see {v}, or {v}." for i, v in enumerate(invalid))


def test_pseudonyms_of_national_phones_and_month_first_dates(spark):
    # Made-up values.
    values = ["(650) 555-0123", "650-555-0123", "1-650-555-0123", "020 7946 0958", "(020) 7946 0958", "06 12 34 56 78"]
    dates = [f"{m:02}/{d}/1990" for m in (2, 12) for d in range(13, 29)]
    rows = [(i, f"call {v} 2019") for i, v in enumerate(values + dates)]
    got = {r["doc_id"]: r["text"][5:-5] for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for i, value in enumerate(values):
        assert got[i] != value and re.sub(r"\d", "9", got[i]) == re.sub(r"\d", "9", value)
        assert re.fullmatch(pseudonyms.AREA_PHONE if i < 3 else pseudonyms.TRUNK_PHONE, got[i])
    new = [got[len(values) + i] for i in range(len(dates))]
    assert len(set(new)) == len(dates) and all(a != b for a, b in zip(new, dates))
    assert all(int(x[:2]) <= 12 < int(x[3:5]) <= 31 and x[2] == x[5] == "/" for x in new)


def test_licence_notices(spark):
    rows = [(1, "Intro text\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "Released under the MIT License."),
            (3, "He renewed his driving license and read the version of the law."), (4, None), (5, "")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in got} == {(1, 1, "Apache"), (2, 0, "MIT")}


def test_licence_notices_in_wrapped_and_long_lines(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation, either version 3 of the License, or")
    story = "The album was released under the name of the band and sold well. " * 40
    rows = [(1, f"Title\n\n{mit}"), (2, gpl), (3, story + "Licensed under CC BY 4.0."), (4, story),
            (5, "Released under the MIT License. " * 2)]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [
        (1, 2, "MIT"), (2, 0, "GPL"), (3, 0, "CC"), (5, 0, "MIT"), (5, 0, "MIT")]


def test_pipeline_stages_keep_the_columns(spark, docs, data_root):
    import corpus_pipeline
    current = docs.drop("hash")
    for name, stage in corpus_pipeline.STAGES:
        before, current = current, stage(spark, current, os.path.join(data_root, "sf0.001"))
        if name != "tokens":
            assert current.columns == before.columns
    assert current.count() > 200
