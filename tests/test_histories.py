"""Active inventors and companies per span of years, and turning points of growth."""

import os

import numpy as np
import pytest

from patentscope import expected_sql as sql
from patentscope import queries as q
from patentscope.operators import histories as hist
from tests.compare import duck_over


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_spans_come_close_to_exact_counts(spark, data_root, data_set):
    path = os.path.join(data_root, data_set)
    want = {row[:2]: row[2:] for row in duck_over(path).sql(sql.ACTIVE_ENTITIES_BY_SPAN_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in q.active_entities_by_span(spark, path).collect()}
    assert len(got) == 325 and got.keys() == want.keys()
    for span, counts in want.items():
        assert got[span] == pytest.approx(counts, rel=0.05)


def test_years_without_anyone(spark):
    links = spark.createDataFrame([("p", "i")], "patent_id string, inventor_id string")
    owners = spark.createDataFrame([], "patent_id string, company_id string")
    patents = spark.createDataFrame([("p", 2003), ("q", 2004)], "patent_id string, year int")
    got = hist.active_by_span(hist.yearly_activity(links, owners, patents), 2002, 2004).collect()
    assert {tuple(r) for r in got} == {(a, b, int(a <= 2003 <= b), 0) for a in range(2002, 2005) for b in range(a, 2005)}


def best_split(y, start=0):
    """Every split of ``y`` with its squared errors, by plain recursion: (error, turns)."""
    def error(a, b):
        x = np.arange(a, b)
        return np.square(y[a:b] - np.polyval(np.polyfit(x, y[a:b], 1), x)).sum()

    yield error(start, len(y)), ()
    for turn in range(start + 3, len(y) - 2):
        here = error(start, turn)
        for rest, turns in best_split(y, turn):
            yield here + rest, (turn, *turns)


def test_turning_points_equal_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(6):
        counts = np.round(np.exp(np.cumsum(rng.normal(0.1, 0.4, 13)) + 2))
        want = min(best_split(np.log1p(counts)), key=lambda s: 13 * np.log(max(s[0], 1e-9)) + 3 * np.log(13) * (len(s[1]) + 1))
        assert tuple(t[0] for t in hist.turning_points(counts)) == want[1]


def test_growth_that_turns_once(spark):
    up = [(2001 + i, np.expm1(1 + 0.3 * i if i < 10 else 4 - 0.1 * (i - 10))) for i in range(25)]
    rows = [("field", "turns", y, float(n)) for y, n in up] + [("field", "steady", y, 7.0) for y in range(2001, 2026)]
    rows += [("country", "none", 2005, 0.0), ("country", "old", 1999, 9.0), ("country", None, 2010, 5.0)]
    got = hist.growth_turning_points(spark.createDataFrame(rows, "kind string, name string, year int, patents double"), 2001, 2025)
    found = [tuple(r) for r in got.collect() if r["name"]]
    assert [r[:3] for r in found] == [("field", "turns", 2011)]
    assert found[0][3:] == pytest.approx((0.3, -0.1), abs=1e-9)


def test_turning_points_of_the_tables(spark, small_dir, odd_dir):
    for path in (small_dir, odd_dir):
        rows = q.growth_turning_points(spark, path).collect()
        assert len({(r["kind"], r["name"], r["year"]) for r in rows}) == len(rows)
        assert all(2004 <= r["year"] <= 2023 and r["kind"] in ("country", "field") for r in rows)
