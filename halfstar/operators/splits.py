"""Reproducible stratified hold-outs and folds, and the coverage rule.

* Strata: the rating cut at its 0, 25, 50, 75 and 100 % quantiles (each cut
  point once, intervals closed on the right, the lowest value in the first).
* Order: a 64-bit hash of (seed, userId, movieId), so the draw depends only on
  the seed and the row's key, never on partitioning or file order.
* Candidates: the first ceil(p x stratum rows) rows of each stratum in hash
  order; folds: rank modulo k, so fold sizes per stratum differ by at most one.
  The folds' exact rank is computed with :func:`halfstar.operators.ranking.rank_in_groups`
  and saved, as the coverage rule reads the ranked rows again.
* Coverage: a held-out row stays held out only if its user and its movie each
  have a training row. Putting rows back never makes other rows valid, so one
  pass is exact.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.ranking import bucket_bits_for, order_hash, rank_in_groups
from halfstar.session import materialize, sized

DEFAULT_SEED = 1
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def rating_breaks(rows: DataFrame, col: str = "rating") -> list[float]:
    """Distinct cut points at the 0, 25, 50, 75 and 100 % quantiles of ``col``.

    Spark's exact ``percentile`` keeps one counter per distinct value; the
    rating has at most ten, so the buffer stays tiny at any row count.
    """
    row = rows.agg(F.percentile(F.col(col), QUARTILES).alias("q")).collect()[0]
    if row["q"] is None:
        return []
    return sorted(set(float(x) for x in row["q"]))


def stratum_of(col: str, breaks: list[float]):
    """1-based stratum: (b_{i-1}, b_i], the lowest value in stratum 1."""
    if len(breaks) <= 1:
        return F.lit(1)
    expr = None
    for i, b in enumerate(breaks[1:], start=1):
        cond = F.col(col) <= F.lit(b)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(breaks) - 1))


def stratum_of_value(value: float, breaks: list[float]) -> int:
    """Python form of :func:`stratum_of`, for tests."""
    if len(breaks) <= 1:
        return 1
    return max(1, min(len(breaks) - 1, bisect.bisect_left(breaks, value)))


def ranked_strata(rows: DataFrame, seed: int = DEFAULT_SEED, total: int | None = None) -> DataFrame:
    """Rows with ``stratum`` and the exact ``rank`` in their stratum (hash order)."""
    breaks = rating_breaks(rows)
    total = rows.count() if total is None else total
    hashed = rows.withColumn("stratum", stratum_of("rating", breaks)).withColumn(
        "_h", order_hash(seed, "userId", "movieId")
    )
    return rank_in_groups(hashed, "stratum", "_h", ["userId", "movieId"], bucket_bits_for(total)).drop("_h")


def stratified_sample(rows: DataFrame, p: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows with ``stratum`` and ``candidate``: exactly ceil(p x stratum rows) per stratum.

    Counts per hash bucket tell in which bucket a stratum's last candidate is. Only the rows of that one are ranked;
    all others stay where they are.
    """
    bits = bucket_bits_for(rows.count())
    rows = rows.withColumn("stratum", stratum_of("rating", rating_breaks(rows)))
    order = order_hash(seed, "userId", "movieId")
    bucket = F.shiftrightunsigned(order, 64 - bits).cast("int")
    so_far, all_of = Window.partitionBy("stratum").orderBy("_bucket"), Window.partitionBy("stratum")
    counts = rows.groupBy("stratum", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_nb"))
    # p is applied on exact integer counts: ceil(p * n) with a guard against
    # floating noise such as 0.1 * 30 = 3.0000000000000004.
    quota = F.ceil(F.round(F.lit(p) * F.sum("_nb").over(all_of), 9))
    left = counts.select("stratum", "_bucket", "_nb", (quota - F.sum("_nb").over(so_far) + F.col("_nb")).alias("_left"))
    last = {r["stratum"]: r for r in left.where("_left > 0 and _left <= _nb").collect()}
    of = lambda name: F.coalesce(*[F.when(F.col("stratum") == k, F.lit(r[name])) for k, r in last.items()], F.lit(-1))
    ranked = rows.where(bucket == of("_bucket")).withColumn("candidate", F.row_number().over(all_of.orderBy(order, "userId", "movieId")) <= of("_left"))
    return rows.where(bucket != of("_bucket")).withColumn("candidate", bucket < of("_bucket")).unionByName(ranked)


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows with ``stratum`` and ``fold`` (1..k): rank modulo k inside each stratum."""
    ranked = materialize(ranked_strata(rows, seed))
    return ranked.withColumn("fold", (F.pmod(F.col("rank") - 1, F.lit(k)) + 1).cast("int")).drop("rank")


def cover_holdout(rows: DataFrame, candidate: str = "candidate") -> DataFrame:
    """Add ``held_out``: a candidate whose userId and movieId each occur in a non-candidate row."""
    out, held = rows, F.col(candidate)
    for key in ("movieId", "userId"):
        # Few users and movies have candidates alone, so their table stays small.
        bare = rows.groupBy(key).agg(F.bool_and(candidate).alias(f"_bare_{key}")).where(f"_bare_{key}")
        out = out.join(sized(bare).for_join(), key, "left")
        held = held & F.col(key).isNotNull() & F.col(f"_bare_{key}").isNull()
    return out.withColumn("held_out", held).drop("_bare_movieId", "_bare_userId")


def cover_folds(rows: DataFrame, fold: str = "fold") -> DataFrame:
    """Add ``held_out_fold``: the fold, if the row's user and movie occur in another fold; else null."""
    movies = sized(rows.groupBy("movieId").agg((F.min(fold) < F.max(fold)).alias("_others")))
    user = Window.partitionBy("userId")
    keep = F.col("_others") & F.col("userId").isNotNull() & (F.min(fold).over(user) < F.max(fold).over(user))
    return rows.join(movies.for_join(), "movieId", "left").withColumn("held_out_fold", F.when(keep, F.col(fold)).cast("int")).drop("_others")


def quota(p: float, n: int) -> int:
    """ceil(p x n) as used by :func:`stratified_sample`."""
    return math.ceil(round(p * n, 9))
