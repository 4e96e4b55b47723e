"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task.  When the larger side
is a fact table (bridge pairs, inventor mentions) and one key -- a prolific
inventor, a large company, a metropolitan location -- holds a third of its
rows, that task does a third of the work.  Adaptive execution can split such
a partition only when both join inputs are plain shuffles; here the smaller
side is usually the output of a per-key aggregation, so the split is done
explicitly:

1. ``key_load`` counts rows per key on a cheap source -- usually the raw
   extract, a scan with a map-side partial count -- and keeps the keys heavy
   enough to need splitting: at most ``MAX_HOT_KEYS`` of them, so the list
   has a proven size bound;
2. ``salted_join`` fetches that short list while the plan is built.  With no
   hot key it is a plain join.  Otherwise each row of a hot key on the large
   side gets one of ``ceil(rows / rows_per_salt)`` salts (from a hash of a
   spreading column), only the hot keys' rows of the small side are
   replicated once per salt, and the join is on (key, salt); cold keys get
   salt 0 and join as before.  The hot list is broadcast.

The result is exactly the plain join; only the distribution of work changes.
That is also why the fetched hot lists may be remembered for the session,
keyed by the load's plan: a stale list can only make the split less even,
never the answer different.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the broadcast list of hot keys (one short row each).  The
# heaviest are listed, so a key left out holds under a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000
# Rows of one key a single task should join; more are split.  Settable per
# session with this option.
ROWS_PER_SALT_CONF = "spark.patentscope.skew.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 1_000_000
# Hot lists remembered per session (each at most MAX_HOT_KEYS short rows).
_HOT_LISTS: OrderedDict = OrderedDict()
_HOT_LISTS_KEPT = 64


def rows_per_salt(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_SALT_CONF, None) or DEFAULT_ROWS_PER_SALT)


def key_load(rows: DataFrame, key: str, per_salt: int | None = None, max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """(key, _salts) for the at most ``max_hot`` heaviest keys of ``rows``
    with more than ``per_salt`` rows.  Counting is a partial aggregation, so
    the hot key itself is reduced map-side."""
    per_salt = per_salt or rows_per_salt(rows)
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    heavy = per_key.where(F.col("_n") > per_salt).orderBy(F.desc("_n")).limit(max_hot)
    salts = F.ceil(F.col("_n") / F.lit(per_salt)).cast("int")
    return heavy.select(key, salts.alias("_salts"))


def hot_list(load: DataFrame) -> list:
    """The rows of ``load`` (at most ``MAX_HOT_KEYS``), fetched once per
    session and load plan."""
    key = (id(load.sparkSession), load.semanticHash())
    if key in _HOT_LISTS:
        _HOT_LISTS.move_to_end(key)
        return _HOT_LISTS[key]
    rows = load.collect()
    _HOT_LISTS[key] = rows
    if len(_HOT_LISTS) > _HOT_LISTS_KEPT:
        _HOT_LISTS.popitem(last=False)
    return rows


def salted_join(big: DataFrame, small: DataFrame, key: str, load: DataFrame, spread: Sequence[str],
                how: str = "inner") -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``load`` split.

    ``spread`` names columns of ``big`` that vary within a key (their hash
    picks the salt).  ``how`` is 'inner' or 'left'."""
    hot_rows = hot_list(load)
    if not hot_rows:
        return big.join(small, key, how)
    hot = F.broadcast(big.sparkSession.createDataFrame(hot_rows, load.schema))
    salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_salts")))
    big_salted = big.join(hot, key, "left").withColumn("_salt", salt.cast("int")).drop("_salts")
    copies = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_salts") - F.lit(1)))
    small_salted = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_salts")
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
