"""Descriptive operators: profiles, column summaries, histograms, tie-aware top-k.

Everything is an aggregate that Spark computes partially per task before the
shuffle. Top-k uses ``rank()`` over a global order; Catalyst inserts a
``WindowGroupLimit`` on both sides of the exchange, so only the best k groups
(plus ties) of every task travel to the final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.ranking import exact_quantiles
from halfstar.session import materialize

# Columns with few distinct values by nature get their exact quartiles from
# Spark's ``percentile`` (one counter per distinct value); all others use the
# distributed range method of ``exact_quantiles``.
NARROW = {"rating", "rating_year", "hour", "movie_year", "movie_age"}

QUARTILE_PROBS = [0.25, 0.5, 0.75]


def top_k_with_ties(groups: DataFrame, weight: str, k: int, largest: bool = True, near: float = 0.0) -> DataFrame:
    """Groups whose weight is among the k largest (or smallest); ties at place k kept.

    A group is kept if fewer than k groups have a weight that is larger (smaller) by more than ``near``. Means that are
    equal in exact arithmetic can differ in their last digits, so ties of means need a small ``near``. Null weights are left out.
    """
    order = F.col(weight).desc() if largest else F.col(weight).asc()
    groups = groups.where(F.col(weight).isNotNull())
    if near:
        groups = materialize(groups)
        best = groups.orderBy(order).select(weight).limit(k).collect()
        last = best[-1][0] if best else 0.0
        return groups.where(F.col(weight) >= last - near if largest else F.col(weight) <= last + near)
    w = Window.orderBy(order)
    return groups.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


def flag_extremes(groups: DataFrame, key: str, weight: str, k: int, top: str, bottom: str, near: float = 0.0) -> DataFrame:
    """Add booleans: among the k largest / k smallest weights, ties kept (null weight: false).

    The groups are checkpointed once, the two tie-aware top-k lists are taken
    with a per-task limit before the exchange, and the flags are joined back
    by ``key`` (null-safe), so no task has to sort all groups.
    """
    done = materialize(groups)
    hi = top_k_with_ties(done, weight, k, largest=True, near=near).select(F.col(key).alias("_hi"), F.lit(True).alias(top))
    lo = top_k_with_ties(done, weight, k, largest=False, near=near).select(F.col(key).alias("_lo"), F.lit(True).alias(bottom))
    return (
        done.join(hi, F.col(key).eqNullSafe(F.col("_hi")), "left")
        .join(lo, F.col(key).eqNullSafe(F.col("_lo")), "left")
        .select(
            *groups.columns,
            F.coalesce(F.col(top), F.lit(False)).alias(top),
            F.coalesce(F.col(bottom), F.lit(False)).alias(bottom),
        )
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int, count_name: str, near: float = 0.0) -> DataFrame:
    """bin (1..bins), lo, hi, count: equal-width bins between min and max of ``col``.

    Bins are left-closed; the maximum falls in the last bin; empty bins are
    kept. If all values are equal, bin 1 holds them all and lo = hi. A value
    less than ``near`` below an edge counts as lying on it.
    """
    spark = values.sparkSession
    v = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    lo, hi = stats["lo"], stats["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select(
            "bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
            F.lit(0).cast("long").alias(count_name),
        )
    if hi - lo <= near:
        hi = lo
    width = (hi - lo) / bins
    if width > 0:
        # Values may be computed again for the counts, and the smallest then come out a little lower.
        b = F.greatest(F.lit(1), F.least(F.floor((F.col("v") - F.lit(lo) + F.lit(near)) / F.lit(width)) + 1, F.lit(bins)))
    else:
        b = F.lit(1)
    counts = v.select(b.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
        .orderBy("bin")
    )


def _basic_stats(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"min_{c}"),
            F.max(x).alias(f"max_{c}"),
            F.avg(x).alias(f"mean_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"null_{c}"),
        ]
    return df.agg(*aggs).collect()[0].asDict()


def column_summary(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """column, min, q1, median, q3, mean, max, n_null per column of ``cols``.

    min, max, mean and n_null are exact in both modes. Exact quartiles use
    Spark's ``percentile`` for narrow columns and the distributed range method
    for wide ones; ``exact=False`` uses ``percentile_approx`` (rank error about
    1/10,000 of the rows).
    """
    spark = df.sparkSession
    stats = _basic_stats(df, cols)
    quart: dict[str, list] = {}
    if exact:
        narrow = [c for c in cols if c in NARROW]
        if narrow:
            row = df.agg(
                *[F.percentile(F.col(c).cast("double"), QUARTILE_PROBS).alias(c) for c in narrow]
            ).collect()[0]
            for c in narrow:
                quart[c] = list(row[c]) if row[c] is not None else [None] * 3
        for c in cols:
            if c not in quart:
                quart[c] = exact_quantiles(df.select(F.col(c).cast("double").alias(c)), c, QUARTILE_PROBS)[0]
    else:
        row = df.agg(
            *[F.percentile_approx(F.col(c).cast("double"), QUARTILE_PROBS, 10000).alias(c) for c in cols]
        ).collect()[0]
        for c in cols:
            quart[c] = list(row[c]) if row[c] is not None else [None] * 3
    out = []
    for c in cols:
        q = quart[c]
        out.append(
            (
                c,
                stats[f"min_{c}"],
                None if q[0] is None else float(q[0]),
                None if q[1] is None else float(q[1]),
                None if q[2] is None else float(q[2]),
                stats[f"mean_{c}"],
                stats[f"max_{c}"],
                int(stats[f"null_{c}"]),
            )
        )
    return spark.createDataFrame(
        out,
        "column string, min double, q1 double, median double, q3 double, mean double, max double, n_null long",
    )
