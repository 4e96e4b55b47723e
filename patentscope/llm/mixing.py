"""Mixing sources to target weights.

A source with share p of the tokens gets weight p^a / sum(p^a).  Exponent 1
keeps the natural mix and 0 weighs all sources alike; the exponent used is the
one where the mix just meets a target, found by repeated section of the interval.
The weights become token budgets, each source's documents are put in a keyed
random order, and the budget is filled from the front of that order, round after
round if a source must repeat.

The order is dealt in blocks: a document's hash names its block, block totals
(one short row each) are accumulated per source, and only the block in which a
budget ends is accumulated row by row.  No task ever orders a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.llm.text import free_name
from patentscope.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SECTIONS = 32
ROUNDS = 5
ROWS_PER_BLOCK = 2_000


def temperature(shares: DataFrame, repetition_limit: float | None = None, entropy: float | None = None) -> float:
    """The largest exponent in [0, 1] that meets the target, to 32^-5.

    ``shares`` has one row per source with its ``share`` of the tokens.
    ``repetition_limit`` instead asks for the smallest exponent at which no
    source is repeated more often than that relative to the least repeated one;
    ``entropy`` asks for at least so many bits.  A target out of reach gives the
    nearest exponent."""
    if (repetition_limit is None) == (entropy is None):
        raise ValueError("give one target: repetition_limit or entropy")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / SECTIONS
        grid = shares.select("share", F.explode(F.array(*[F.lit(low + k * step) for k in range(SECTIONS + 1)])).alias("a"))
        power = F.pow("share", F.col("a"))
        sums = grid.groupBy("a").agg(F.sum(power).alias("z"), F.sum(power * F.log("share") * F.col("a")).alias("e"),
                                     F.min("share").alias("least"), F.max("share").alias("most"))
        bits = (F.log("z") - F.col("e") / F.col("z")) / math.log(2)
        repeats = F.pow(F.col("most") / F.col("least"), 1 - F.col("a"))
        rows = sums.select("a", bits.alias("bits"), repeats.alias("repeats")).orderBy("a").collect()
        if not rows:
            return 1.0
        if entropy is not None:  # entropy falls as the exponent rises
            met = [r["a"] for r in rows if r["bits"] >= entropy - 1e-12]
            low = max(met, default=low)
            high = min(high, low + step)
        else:  # repetition falls as the exponent rises
            met = [r["a"] for r in rows if r["repeats"] <= repetition_limit + 1e-12]
            high = min(met, default=high)
            low = max(low, high - step)
    return low if entropy is not None else high


def source_budgets(docs: DataFrame, repetition_limit: float | None = None, entropy: float | None = None,
                   tokens: float | None = None) -> DataFrame:
    """(part, rounds, cut) per source of ``docs`` (part, words, place).

    A source's documents are ordered by ``place``, a random number in [0, 1);
    its budget holds ``rounds`` whole copies of it and once more the documents
    with a place up to ``cut`` (null: none)."""
    sizes = checkpointed(docs.groupBy("part").agg(F.sum("words").alias("size"), F.count("*").alias("n")))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    share = F.col("size") / total
    exponent = temperature(sizes.select(share.alias("share")), repetition_limit, entropy)
    weighted = sizes.withColumn("weight", F.pow(share, F.lit(exponent)))
    norm, scale = weighted.agg(F.sum("weight"), F.max(F.col("size") / F.col("weight"))).first()
    budget = F.col("weight") * ((scale or 0.0) if tokens is None else tokens / (norm or 1.0))
    rounds = F.floor(budget / F.col("size") + 1e-9)
    plan = checkpointed(weighted.select("part", F.ceil(F.col("n") / ROWS_PER_BLOCK).alias("blocks"), rounds.alias("rounds"),
                                        (budget - rounds * F.col("size")).alias("rest")))
    dealt = docs.join(plan.where(F.col("rest") >= 0.5), "part").withColumn(
        "block", F.floor(F.col("place") * F.col("blocks")))
    blocks = dealt.groupBy("part", "block", "rest").agg(F.sum("words").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("part").orderBy("block")) - F.col("held"))
    last = blocks.where(F.col("before") < F.col("rest")).groupBy("part").agg(
        F.max("block").alias("block"), F.max("before").alias("before"))
    inside = dealt.join(checkpointed(last), ["part", "block"])
    order = Window.partitionBy("part", "block").orderBy("place")
    start = F.col("before") + F.sum("words").over(order) - F.col("words")
    cuts = inside.withColumn("start", start).where(F.col("start") < F.col("rest")).groupBy("part").agg(
        F.max("place").alias("cut"))
    return checkpointed(plan.select("part", "rounds").join(cuts, "part", "left"))


def mix_sources(docs: DataFrame, repetition_limit: float | None = None, entropy: float | None = None,
                tokens: float | None = None, seed: str = "mix") -> DataFrame:
    """The rows of ``docs``, each as often as its source's budget holds it, with
    ``mix_copy`` (from 0) and ``mix_order`` (a number that shuffles the result).

    ``tokens`` is the total budget in words.  Without it, the budget is the
    smallest that uses every document at least once, so nothing is lost.  A
    document is included when its first word falls within the budget.  A null
    source is a source of its own, texts count as one word at least, and rows
    that repeat are separate documents.  An empty table gives no rows.  Where
    ``docs`` has a column of either name, the new one ends in an underscore."""
    part = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("?"))
    digits = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 52) - 1))
    place = digits / float(1 << 52)
    words = F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)), F.lit(1)).cast("long")
    budgets = source_budgets(checkpointed(docs.select(part.alias("part"), words.alias("words"), place.alias("place"))),
                             repetition_limit, entropy, tokens)
    source, budget, times = (free_name(docs, name) for name in ("part", "budget", "times"))
    copy, order = free_name(docs, "mix_copy"), free_name(docs, "mix_order")
    once_more = F.coalesce(place <= F.col(budget)["cut"], F.lit(False)).cast("int")
    named = budgets.select(F.col("part").alias(source), F.struct("rounds", "cut").alias(budget))
    copies = docs.join(named, part == F.col(source)).withColumn(times, (F.col(budget)["rounds"] + once_more).cast("int"))
    copies = copies.where(F.col(times) > 0).withColumn(copy, F.explode(F.sequence(F.lit(0), F.col(times) - 1)))
    return copies.withColumn(order, F.xxhash64(place, copy)).select(*docs.columns, copy, order)
