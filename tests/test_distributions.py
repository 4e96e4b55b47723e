"""Distribution figures checked against direct computations with numpy on the
same counts, including one-value and tied inputs."""

import math

import numpy as np
import pytest

from patentscope.operators import distributions as dist

CASES = {
    "skewed": [1] * 40 + [2] * 15 + [3] * 6 + [5, 8, 13, 40],
    "single": [7],
    "tied": [4, 4, 4, 4],
    "two": [1, 100],
}


def counts_frame(spark, values):
    return spark.createDataFrame([(f"n{i}", v) for i, v in enumerate(values)], "name string, patent_count long")


def quartiles(x):
    return [float(np.percentile(x, p, method="linear")) for p in (25, 50, 75)]


@pytest.mark.parametrize("case", list(CASES))
def test_box_stats(spark, case):
    x = np.array(CASES[case])
    q1, med, q3 = quartiles(x)
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    row = dist.box_stats(counts_frame(spark, x.tolist())).first()
    assert (row["q1"], row["median"], row["q3"], row["iqr"]) == pytest.approx((q1, med, q3, iqr))
    assert row["lower_whisker"] == x[x >= lo].min() and row["upper_whisker"] == x[x <= hi].max()
    assert row["outliers"] == int(((x < lo) | (x > hi)).sum())


@pytest.mark.parametrize("case", list(CASES))
def test_histogram_bins_cover_every_name(spark, case):
    x = np.array(CASES[case])
    rows = dist.count_histogram(counts_frame(spark, x.tolist()), 20).collect()
    w = math.ceil((x.max() - x.min() + 1) / 20)
    want = {}
    for v in x:
        i = (v - x.min()) // w
        want[int(x.min() + i * w)] = want.get(int(x.min() + i * w), 0) + 1
    assert {r["bin_lo"]: r["n"] for r in rows} == want
    assert all(r["bin_hi"] == r["bin_lo"] + w - 1 for r in rows)


@pytest.mark.parametrize("case", list(CASES))
def test_density_matches_direct_kernel_sum(spark, case):
    x = np.array(CASES[case], dtype=float)
    n = len(x)
    s = x.std(ddof=1) if n > 1 else float("nan")
    q1, _, q3 = quartiles(x)
    iqr = q3 - q1
    if n < 2 or s == 0:
        h = 1.0
    else:
        h = 1.059 * (min(s, iqr / 1.349) if iqr > 0 else s) * n ** -0.2
    grid = (x.min() - 2 * h) + np.arange(50) * ((x.max() - x.min() + 4 * h) / 49)
    want = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    rows = dist.count_density(counts_frame(spark, CASES[case]), 50).collect()
    assert [r["point"] for r in rows] == list(range(50))
    assert [r["x"] for r in rows] == pytest.approx(grid.tolist())
    assert [r["density"] for r in rows] == pytest.approx(want.tolist(), rel=1e-9, abs=1e-15)


def test_concentration_curve_ends_at_100(spark):
    rows = dist.concentration_curve(counts_frame(spark, CASES["skewed"])).collect()
    assert rows[-1]["cumulative_percent"] == pytest.approx(100.0)
    assert rows[-1]["cumulative_entities"] == len(CASES["skewed"])
    assert [r["patent_count"] for r in rows] == sorted(set(CASES["skewed"]))


def test_empty_counts_give_no_rows(spark):
    empty = counts_frame(spark, [])
    assert dist.box_stats(empty).count() == 0
    assert dist.count_histogram(empty).count() == 0
    assert dist.count_density(empty).count() == 0
    assert dist.approx_quartiles(empty).count() == 0
