"""Quality rules: robust outliers among text statistics.

Each document becomes a short vector of transformed statistics.  Per language
and source a minimum-covariance-determinant estimate describes the ordinary
documents: starting from medians and spreads, the ``COVERAGE`` share of rows
closest to the centre gives the next centre and covariance, until the
determinant stops falling.  Junk in a source therefore does not widen what
counts as ordinary there.  Documents far from the centre by Mahalanobis distance
are rejected.

A few documents tell little about their source, so each source's estimate is
drawn towards that of its whole language.  The source's own share grows smoothly
with its documents, and no single document changes how the others are judged.

Everything is DataFrame expressions over one narrow table of statistics; each
step is two partial aggregations, so a source with a third of all rows is
counted in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentscope.llm.text import keep_decided
from patentscope.session import checkpointed

SYMBOLS = "#*$%&|<>"
# Share of a group's rows that the estimate rests on.
COVERAGE = 0.75
# Rows at which a source's own estimate counts as much as its language's.
EVEN_ROWS = 200
# Stands for all sources of a language; sources themselves begin with "=" or "?".
WHOLE = ""
# Rejection: squared distance against the group's median squared distance,
# times the median of a chi-squared variable with as many degrees of freedom.
CUTOFF = 400.0
CHI2_MEDIAN = {5: 4.351}
# Per feature: spread below which differences do not count as unusual.  Most
# clean texts have no symbols or repeats at all, and without a floor their
# covariance is singular.
FEATURES = {"word_length": 0.15, "symbol_rate": 0.35, "line_repeats": 0.08, "word_repeats": 0.08, "size": 1.0}
SETTLED = 0.01


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, lang, source, text_key and the counts n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words and n_lines (lines with a word) of whole texts.

    Words are separated by ASCII white space.  A null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    spaced = text
    for blank in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    split = docs.select(F.col(id_column).alias("id"), F.col("lang"), F.col("source"), text.alias("text"),
                        spaced.alias("spaced")).withColumns({
        "words": F.array_remove(F.split("spaced", " "), ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    # A window that would run past the end is null.
    windows = F.transform("words", lambda w, i: F.when(i + 5 <= F.size("words"), F.xxhash64(
        w, *[F.get(F.col("words"), i + k) for k in range(1, 5)])))
    blanks = F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "), F.lit("")))
    counted = split.select(
        "id", "lang", "source", F.xxhash64("text").alias("text_key"), F.size("words").cast("long").alias("n_words"),
        (F.length("text") - blanks).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"), F.array_compact(windows).alias("windows"))
    # Only texts with a repeated window are sorted to place the repeats.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    counted = counted.withColumn("placed", placed)
    found = F.filter("placed", lambda x, k: (x["w"] == F.get(F.col("placed"), k + 1)["w"])
                     | ((k > 0) & (x["w"] == F.get(F.col("placed"), F.greatest(k - 1, F.lit(0)))["w"])))
    places = F.sort_array(F.transform(found, lambda x: x["i"]))
    # Windows overlap: each adds the words after the one before it.
    start = F.struct(F.lit(-5).alias("at"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda s, p: F.struct(p.alias("at"), (
        s["n"] + F.least(F.lit(5), p - s["at"])).alias("n")), lambda s: s["n"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "placed")


def _features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log((F.col("word_chars") + 1) / words), F.log1p(100 * F.col("n_symbols") / words),
            F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), F.col("n_repeat_words") / words, F.log(words)]


def _whitened(estimates: DataFrame) -> DataFrame:
    """Turns ``scatter`` (a covariance, row by row) into ``whiten``, the inverse
    of its lower Cholesky factor, and ``spread``, half its log determinant.

    The floors of ``FEATURES`` are added to the variances."""
    p, df = len(FEATURES), estimates
    floors = [x * x for x in FEATURES.values()]
    for i in range(p):
        for j in range(i + 1):
            value = F.col("scatter")[i * p + j] + (floors[i] if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            df = df.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}{j}"))
    for i in range(p):
        for j in range(i + 1):
            value = F.lit(1.0) if i == j else -sum(F.col(f"l{i}{k}") * F.col(f"m{k}{j}") for k in range(j, i))
            df = df.withColumn(f"m{i}{j}", value / F.col(f"l{i}{i}"))
    cells = [F.col(f"m{i}{j}") for i in range(p) for j in range(i + 1)]
    return df.select("lang", "area", "centre", "scatter", F.array(*cells).alias("whiten"),
                     sum(F.log(F.col(f"l{i}{i}")) for i in range(p)).alias("spread"))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``d2``, the squared Mahalanobis distance to the group's centre."""
    p, cell, total = len(FEATURES), 0, F.lit(0.0)
    for i in range(p):
        z = F.lit(0.0)
        for j in range(i + 1):
            z = z + F.col("whiten")[cell] * (F.col("x")[j] - F.col("centre")[j])
            cell += 1
        total = total + z * z
    return rows.join(estimates, ["lang", "area"]).withColumn("d2", total)


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of ``x`` per group."""
    p = len(FEATURES)
    x = [F.col("x")[i] for i in range(p)]
    means = [F.avg(x[i]).alias(f"a{i}") for i in range(p)]
    products = [F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)]
    sums = rows.groupBy("lang", "area").agg(*means, *products)
    return sums.select("lang", "area", F.array(*[f"a{i}" for i in range(p)]).alias("centre"), F.array(*[
        f"c{max(i, j)}{min(i, j)}" for i in range(p) for j in range(p)]).alias("scatter"))


def covariance_estimates(rows: DataFrame) -> DataFrame:
    """(lang, area, centre, scatter, whiten, spread, middle) per group of ``rows``
    (lang, area, x); ``middle`` is the median squared distance."""
    p = len(FEATURES)
    quartiles = rows.groupBy("lang", "area").agg(*[
        F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}") for i in range(p)])
    spreads = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0)
               for i in range(p) for j in range(p)]
    estimates = checkpointed(_whitened(quartiles.select(
        "lang", "area", F.array(*[F.col(f"q{i}")[1] for i in range(p)]).alias("centre"), F.array(*spreads).alias("scatter"))))
    while True:
        near = checkpointed(_distances(rows, estimates).groupBy("lang", "area").agg(
            F.percentile_approx("d2", F.array(F.lit(0.5), F.lit(COVERAGE))).alias("cut")))
        core = _distances(rows, estimates).join(near, ["lang", "area"]).where(F.col("d2") <= F.col("cut")[1])
        closer = checkpointed(_whitened(_moments(core)))
        # A step never raises the determinant but by rounding of the quantile.
        old = estimates.select("lang", "area", F.col("spread").alias("before"))
        if closer.join(old, ["lang", "area"]).where(F.col("spread") < F.col("before") - SETTLED).isEmpty():
            middles = near.select("lang", "area", F.greatest(F.col("cut")[0], F.lit(1e-3)).alias("middle"))
            return checkpointed(estimates.join(middles, ["lang", "area"]))
        estimates = closer


def blended_estimates(rows: DataFrame) -> DataFrame:
    """(lang, area, centre, whiten, middle) per group of ``rows`` (lang, area, x):
    the moments of a mixture of the group's own estimate, with weight n / (n +
    ``EVEN_ROWS``) for n rows, and that of its language."""
    p = len(FEATURES)
    found = covariance_estimates(rows.withColumn("area", F.explode(F.array("area", F.lit(WHOLE)))))
    whole = found.where(F.col("area") == WHOLE).select("lang", F.struct("centre", "scatter", "middle").alias("whole"))
    sizes = rows.groupBy("lang", "area").agg((F.count("*") / (F.count("*") + EVEN_ROWS)).alias("own"))
    pairs = checkpointed(found.join(sizes, ["lang", "area"]).join(whole, "lang"))

    def mixed(own: Column, whole: Column) -> Column:
        return F.col("own") * own + (1 - F.col("own")) * whole

    gap = [F.col("centre")[i] - F.col("whole.centre")[i] for i in range(p)]
    centre = [mixed(F.col("centre")[i], F.col("whole.centre")[i]) for i in range(p)]
    scatter = [mixed(F.col("scatter")[i * p + j], F.col("whole.scatter")[i * p + j])
               + F.col("own") * (1 - F.col("own")) * gap[i] * gap[j] for i in range(p) for j in range(p)]
    blended = checkpointed(_whitened(pairs.select("lang", "area", F.array(*centre).alias("centre"), F.array(*scatter).alias("scatter"))))
    medians = _distances(rows, blended).groupBy("lang", "area").agg(F.percentile_approx("d2", 0.5).alias("median"))
    middles = medians.join(pairs, ["lang", "area"]).select(
        "lang", "area", F.greatest(mixed(F.col("median"), F.col("whole.middle")), F.lit(1e-3)).alias("middle"))
    return checkpointed(blended.join(middles, ["lang", "area"]).select("lang", "area", "centre", "whiten", "middle"))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of ``text_statistics`` with ``base_failed``, ``distance`` and
    ``kept`` per row of ``docs``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    repeated 5-word windows.  Rows that pass are kept unless their distance
    exceeds ``CUTOFF``.  Null languages and sources are groups of their own.
    Only rows that pass shape the estimates.  An empty table gives no rows."""
    counts = checkpointed(text_statistics(docs, id_column, text_column).withColumn("base_failed", (
        F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    named = counts.withColumns({"lang": F.coalesce("lang", F.lit("")), "area": F.concat(F.lit("="), "source"),
                                "x": F.array(*_features())}).withColumn("area", F.coalesce("area", F.lit("?")))
    passed = checkpointed(named.where(~F.col("base_failed")).select("lang", "area", "x", "id", "text_key"))
    estimates = blended_estimates(passed.select("lang", "area", "x"))
    distance = F.col("d2") / F.col("middle") * CHI2_MEDIAN[len(FEATURES)]
    far = checkpointed(_distances(passed, estimates).select("id", "text_key", distance.alias("distance")).where(
        F.col("distance") > CUTOFF).groupBy("id", "text_key").agg(F.max("distance").alias("distance")))
    same = (counts["id"].eqNullSafe(far["id"])) & (counts["text_key"] == far["text_key"])
    return counts.join(far, same, "left").select(
        counts["id"].alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("distance").isNull()).alias("kept"), "distance", counts["text_key"])


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows the quality rules reject."""
    return keep_decided(docs, quality_verdicts(docs))
