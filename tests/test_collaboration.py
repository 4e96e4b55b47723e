"""Similar abstracts, doubtful identities and the collaboration network against DuckDB or
plain Python over the same rows."""

import collections
import itertools
import os
import random
import re

import pytest

from patentscope import expected_sql as sql
from patentscope import queries as q
from patentscope.operators import identities, similarity
from tests.compare import duck_over, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_set(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_over(path)


def expected(con, name):
    return con.sql(getattr(sql, f"{name}_SQL")).fetchall()


@pytest.fixture(scope="module")
def teams(data_set):
    links = data_set[1].sql(sql.INVENTOR_LINKS_SQL).fetchall()
    found = collections.defaultdict(set)
    for patent, inventor in links:
        found[patent].add(inventor)
    return list(found.values())


@pytest.mark.parametrize("name", ["duplicate_inventor_candidates", "technology_combinations"])
def test_matches_sql(spark, data_set, name):
    path, con = data_set
    got = sorted(rows_of(getattr(q, name)(spark, path)), key=repr)
    want = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in expected(con, name.upper())), key=repr)
    assert len(got) == len(want)
    assert got == [pytest.approx(r) if isinstance(r[-1], int) else (*r[:-1], pytest.approx(r[-1])) for r in want]


def test_near_duplicate_patents(spark, data_set):
    path, con = data_set
    got = {r[:2]: r[2] for r in map(tuple, q.near_duplicate_patents(spark, path).collect())}
    want = {r[:2]: r[2] for r in expected(con, "NEAR_DUPLICATE_PATENTS")}
    assert all(want[k] == v for k, v in got.items())
    assert len(got) >= 0.95 * len(want) and {k for k, v in want.items() if v == 1} <= got.keys()


def test_similar_pairs_of_edited_texts(spark):
    """Made-up families: each text is a copy of another with some words exchanged."""
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        base = rng.sample(pool, 60)
        for edits in (0, 0, 2, 4, 6, 8, 12):
            text = base[:]
            for at in rng.sample(range(60), edits):
                text[at] = rng.choice(pool)
            rng.shuffle(text)
            texts.append(" ".join(text).upper() if edits == 2 else ", ".join(text))
    texts += [None, "", "...", "É", "é!", "É é é"]
    sets = [set(re.findall(r"\w+", (t or "").lower())) for t in texts]
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(range(len(texts)), 2)
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {(a, b): s for a, b, s in similarity.similar_pairs(rows, "id", "text").collect()}
    assert all(want[k] == v for k, v in got.items())
    assert len(got) >= 0.95 * len(want) and {k for k, v in want.items() if v == 1} <= got.keys()
    assert similarity.similar_pairs(rows.limit(0), "id", "text").collect() == []


def test_sets_that_meet_by_chance_are_told_apart_by_their_marks(spark):
    """Equal smallest hashes bring sets together; marks never claim more differences than there are."""
    rng = random.Random(6)
    rows = [(bytes([i]), sorted(rng.sample([f"w{k}" for k in range(200)], 50 + i % 9))) for i in range(40)]
    rows += [(bytes([100 + i]), words[:-3] + ["new"]) for i, (_, words) in enumerate(rows)]
    words = dict(rows)
    marks = {bytes(r["set_id"]): (r["size"], (r["low"] % 2**64) << 64 | r["high"] % 2**64) for r in similarity._bands(
        spark.createDataFrame(rows + rows[:5], "set_id binary, words array<string>"), 2).collect()}
    for (a, (size, x)), (b, (_, y)) in itertools.combinations(marks.items(), 2):
        differ = len(set(words[a]) ^ set(words[b]))
        assert size == len(words[a]) and (x ^ y).bit_count() <= differ
        if differ > 50:
            assert (x ^ y).bit_count() > 0.25 * (len(words[a]) + len(words[b])) / 2


def test_namesakes_are_found_over_any_number_of_tasks(spark, monkeypatch):
    names = spark.createDataFrame([(f"i{k}", "Ann  Lee" if k % 3 else "ann lee") for k in range(6)] + [("x", "Bo Ek")], "inventor_id string, name string")
    links = spark.createDataFrame([(f"p{k}", i) for k in range(6) for i in (f"i{k}", "x")], "patent_id string, inventor_id string")
    owned = spark.createDataFrame([("p0", "c"), ("p1", "c"), ("p5", "d")], "patent_id string, company_id string")
    monkeypatch.setattr(identities, "TASK_LINKS", 1)
    got = sorted(map(tuple, identities.duplicate_inventor_candidates(names, links, owned).collect()))
    assert got == [(f"i{a}", f"i{b}", int((a, b) == (0, 1)), 1) for a, b in itertools.combinations(range(6), 2)]


def expected_groups(mentions, patents):
    parent = {c: c for c, _ in mentions}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    first = {}
    for company, name in mentions:
        key = "".join(x for x in (name or "").lower() if x.isalnum())
        if key:
            a, b = sorted((root(company), root(first.setdefault(key, company))))
            parent[b] = a
    names, owned = collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for company, name in mentions:
        names[root(company)].update([] if name is None else [name])
    for patent, company in patents:
        owned[root(company)].add(patent)
    return {(c, g := root(c), min(names[g], key=lambda n: (-names[g][n], n), default="Unknown"), len(owned[g])) for c in parent}


def test_merge_company_spellings(spark, data_set):
    path, con = data_set
    mentions = con.sql("SELECT assignee_id, disambig_assignee_organization FROM g_assignee_disambiguated WHERE assignee_id IS NOT NULL").fetchall()
    got = q.merge_company_spellings(spark, path).collect()
    assert {tuple(r) for r in got} == expected_groups(mentions, con.sql(sql.COMPANY_LINKS_SQL).fetchall())
    assert len(got) == len({r[0] for r in got})


def test_company_groups_follow_chains(spark):
    mentions = [("c", "A-1"), ("c", "B"), ("b", "b."), ("b", "C c"), ("a", "CC"), ("d", "..."), ("e", "..."), ("f", None), ("c", "B"), (None, "B")]
    rows = spark.createDataFrame(mentions, "company_id string, name string")
    links = spark.createDataFrame([("p", "a"), ("p", "c"), ("r", "b"), ("r", "f")], "patent_id string, company_id string")
    companies = rows.select("company_id").dropna().distinct()
    got = {tuple(r) for r in identities.company_groups(rows, companies, links).collect()}
    assert got == {("a", "a", "B", 2), ("b", "a", "B", 2), ("c", "a", "B", 2), ("d", "d", "...", 0), ("e", "e", "...", 0), ("f", "f", "Unknown", 1)}


def bonds_of(teams, weight):
    bonds = collections.defaultdict(lambda: collections.defaultdict(float))
    for team in teams:
        for a, b in itertools.permutations(team, 2):
            bonds[a][b] += weight(len(team))
    return bonds
