"""Exact order statistics without funnelling data through one task.

A global ``row_number()`` or ``percentile`` over a huge column sorts or keeps
everything in one task. The helpers here split the order into pieces that are
processed in parallel and glue them with small tables of running counts:

* ``rank_in_groups``: exact 1-based rank inside each group (for example a
  rating stratum) of a total order given by a 64-bit hash. Rows are spread over
  ``2**bits`` hash buckets; ``row_number`` runs per (group, bucket), and the
  counts of earlier buckets come from a small aggregate table.
* ``dense_index``: 0-based dense index of the distinct values of a column, via
  a range partitioning and per-partition offsets.
* ``exact_quantiles``: linear-interpolation quantiles: counts per distinct
  value are range-partitioned, per-partition totals locate the partitions that
  hold the wanted ranks, and only those partitions are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import materialize


def bucket_bits_for(rows: int, target_rows_per_bucket: int = 200_000) -> int:
    """Enough hash buckets that one bucket of one group holds about the target rows."""
    need = max(1, math.ceil(rows / target_rows_per_bucket))
    return min(22, max(6, math.ceil(math.log2(need))))


def order_hash(seed: int, *cols: str):
    """A reproducible 64-bit order key from a seed and the row's key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def rank_in_groups(
    df: DataFrame, group: str, hash_col: str, tie_cols: list[str], bits: int
) -> DataFrame:
    """Add ``rank`` (1-based) inside ``group`` ordered by (hash, tie columns).

    The bucket is the top ``bits`` bits of the hash, so bucket order is hash
    order; inside a bucket all hashes share the sign bit and a signed sort is
    the unsigned one. One shuffle by (group, bucket), evenly spread because
    buckets are hash-based.
    """
    b = F.shiftrightunsigned(F.col(hash_col), 64 - bits).cast("int")
    with_b = df.withColumn("_bucket", b)
    counts = with_b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_nb"))
    # Running count of earlier buckets per group: a table of at most
    # groups x 2**bits rows, ranked per group.
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        group, "_bucket", F.coalesce(F.sum("_nb").over(w), F.lit(0)).alias("_offset")
    )
    offsets = materialize(offsets)
    within = Window.partitionBy(group, "_bucket").orderBy(hash_col, *tie_cols)
    ranked = with_b.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(F.broadcast(offsets) if bits <= 16 else offsets, [group, "_bucket"])
        .withColumn("rank", (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def _range_pieces(df: DataFrame, value: str, weight: str, pieces: int | None) -> tuple[DataFrame, list]:
    """Range-partition (value, weight) rows and return them with piece ids and piece totals."""
    # Without a number of its own, the order is cut as finely as the session's shuffles.
    ranged = df.repartitionByRange(*([pieces] if pieces else []), value).withColumn(
        "_piece", F.spark_partition_id()
    )
    ranged = materialize(ranged)
    totals = (
        ranged.groupBy("_piece")
        .agg(F.sum(weight).alias("_w"), F.count(F.lit(1)).alias("_n"))
        .orderBy("_piece")
        .collect()
    )
    return ranged, [(r["_piece"], int(r["_w"]), int(r["_n"])) for r in totals]


def dense_index(ids: DataFrame, col: str, out: str, pieces: int | None = None) -> DataFrame:
    """(col, out): the 0-based position of each distinct value of ``col`` in ascending order."""
    distinct = ids.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranged, totals = _range_pieces(distinct, col, "_one", pieces)
    offsets, acc = [], 0
    for piece, _, n in totals:
        offsets.append((piece, acc))
        acc += n
    spark = ids.sparkSession
    off_df = spark.createDataFrame(offsets, "_piece int, _offset long")
    w = Window.partitionBy("_piece").orderBy(col)
    return (
        ranged.join(F.broadcast(off_df), "_piece")
        .select(col, (F.col("_offset") + F.row_number().over(w) - 1).cast("int").alias(out))
    )


def exact_quantiles(df: DataFrame, col: str, probs: list[float], pieces: int | None = None) -> tuple[list, int]:
    """Linear-interpolation quantiles of the non-null values of ``col``, and their count.

    The p quantile is the value at 1-based position 1 + p (n - 1) of the sorted
    values, interpolated between the two neighbouring order statistics.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranged, totals = _range_pieces(counts, col, "_c", pieces)
    n = sum(w for _, w, _ in totals)
    if n == 0:
        return [None for _ in probs], 0
    wanted = set()
    for p in probs:
        pos = 1 + p * (n - 1)
        wanted.update({math.floor(pos), math.ceil(pos)})
    # Pieces holding a wanted rank, with the count before each.
    start, acc, pieces_needed = {}, 0, set()
    for piece, w, _ in totals:
        start[piece] = acc
        for k in wanted:
            if acc < k <= acc + w:
                pieces_needed.add(piece)
        acc += w
    spark = df.sparkSession
    off_df = spark.createDataFrame([(p, start[p]) for p in pieces_needed], "_piece int, _offset long")
    w = Window.partitionBy("_piece").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    cum = (
        ranged.join(F.broadcast(off_df), "_piece")
        .withColumn("_cum", F.col("_offset") + F.sum("_c").over(w))
        .withColumn("_prev", F.col("_cum") - F.col("_c"))
    )
    cond = F.lit(False)
    for k in wanted:
        cond = cond | ((F.col("_prev") < k) & (F.col("_cum") >= k))
    hits = cum.where(cond).select(col, "_prev", "_cum").collect()

    def at(k: int):
        for r in hits:
            if r["_prev"] < k <= r["_cum"]:
                return float(r[col])
        raise AssertionError(f"rank {k} not found")

    out = []
    for p in probs:
        pos = 1 + p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = at(lo), at(hi)
        out.append(a + (pos - lo) * (b - a))
    return out, n
