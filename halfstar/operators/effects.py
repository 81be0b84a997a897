"""Chained additive group effects with shrinkage, fitted and scored as Spark aggregates.

Model: prediction = mu + b_1(key_1) + ... + b_K(key_K). Stage k is fitted on
the residual of all earlier stages:

    b_k(v) = sum over training rows with key_k = v of (rating - mu - earlier effects)
             / (rows with key_k = v + lambda_k)

One operator serves a single fit and a whole cross-validation grid:

* **groups** are training sets given as row conditions (one ``True`` group for
  a plain fit; "held-out fold is not f" for fold f). Each training row is
  expanded once per group it trains (a narrow ``explode`` inside the task, no
  shuffle), tagged with the group id ``_g``. Every group has its own mu and
  its own effects; tables are in long form, one row per (key, group).
* **variants** are lambda vectors (one lambda per stage). The sums of stage k
  depend only on the lambdas of stages before k, so the stage aggregate has one
  sum column per distinct lambda prefix. When stage k's own lambda does not
  branch the grid (one lambda per prefix, as in every one-lambda grid), the
  effect ``s / (n + lambda)`` is computed inside the small effect table, so
  the per-row work of later stages is a subtraction. When it branches (81
  lambda pairs over 9 movie lambdas), the table keeps the sums, and the effect
  is divided per row, so the table does not grow with the grid.

Rows stay narrow (a row copy carries only its own group's effect columns),
which keeps every join and aggregate inside whole-stage code generation with
methods small enough for the JIT; a wide row with every group's columns was
several times slower.

Each stage is one grouped aggregate keyed by (key, group), with partial
aggregation before the shuffle, so a hot key costs nothing extra. Once all keys
left are coarse ones, rows are summed to one per combination of them, and the
last stages read that table instead of the ratings. A fit of all six effects
so reads the ratings three times; mu comes from the sums of the first stage. Effect
tables are checkpointed to the shared folder and counted, then broadcast if
their size allows, else shuffle-joined. Ratings that lie in buckets by user are not
shuffled for it. Keys are matched null-safely: a null key is a group of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.session import Sized, materialize, sized

# The six effects of the full model, in fitting order.
SIX_KEYS = ["movieId", "userId", "genres", "movie_age", "hour", "weekday"]

# Keys whose combinations stay few however many ratings there are.
COARSE_KEYS = {"genres", "movie_age", "hour", "weekday"}

GROUP = "_g"


@dataclass
class EffectChain:
    keys: list[str]
    variants: list[tuple[float, ...]]
    mu: list[float]
    tables: list[Sized] = field(default_factory=list)
    null_key: list[bool] = field(default_factory=list)
    effect_index: list[dict[tuple, int]] = field(default_factory=list)
    sum_index: list[dict[tuple, int] | None] = field(default_factory=list)

    @property
    def groups(self) -> int:
        return len(self.mu)

    def mu_of(self, group: Column) -> Column:
        """mu of the row's training group."""
        if self.groups == 1:
            return F.lit(self.mu[0])
        return F.element_at(F.array(*[F.lit(m) for m in self.mu]), group + F.lit(1))

    def effect(self, j: int, lams: tuple[float, ...]) -> Column:
        """Effect column of stage j for lambdas ``lams`` (length >= j + 1), once stage j is joined."""
        sums = self.sum_index[j]
        if sums is not None:
            s = F.col(f"s{j}_{sums[tuple(lams[:j])]}")
            return F.try_divide(s, F.col(f"n{j}") + F.lit(float(lams[j])))
        return F.col(f"b{j}_{self.effect_index[j][tuple(lams[:j + 1])]}")


def _prefixes(variants, k: int) -> dict[tuple, int]:
    index: dict[tuple, int] = {}
    for v in variants:
        index.setdefault(tuple(v[:k]), len(index))
    return index


def _join_stage(rows: DataFrame, key: str, j: int, table: Sized, group: Column | None, null_key: bool = True) -> DataFrame:
    # Rows that lie in buckets by the key stay where they are only if it is compared plainly.
    cond = F.col(key).eqNullSafe(F.col(f"_k{j}")) if null_key else F.col(key) == F.col(f"_k{j}")
    if group is not None:
        cond = cond & (group == F.col(f"_g{j}"))
    return rows.join(table.for_join(), cond, "left").drop(f"_k{j}", f"_g{j}")


def coarse_from(keys: list[str]) -> int:
    """The first stage from which on several keys are left and all of them coarse; the number of keys if there is none."""
    return next((k for k in range(len(keys) - 1) if COARSE_KEYS.issuperset(keys[k:])), len(keys))


def with_effects(
    rows: DataFrame, chain: EffectChain, upto: int | None = None, group: Column | None = None, since: int = 0
) -> DataFrame:
    """Rows with n{j} and b{j}_* of the stages from ``since`` to before ``upto`` attached (left joins on key and group)."""
    upto = len(chain.tables) if upto is None else upto
    if chain.groups > 1 and group is None:
        raise ValueError("a chain fitted on several groups needs the row's group")
    g = group if chain.groups > 1 else None
    for j in range(since, upto):
        rows = _join_stage(rows, chain.keys[j], j, chain.tables[j], g, chain.null_key[j])
    return rows


def _means(sums: DataFrame, groups: int) -> list[float]:
    """The mean rating of each training group, from partial sums (_g, _n, _r0)."""
    found = {r[GROUP]: r["mu"] for r in sums.groupBy(GROUP).agg((F.sum("_r0") / F.sum("_n")).alias("mu")).collect()}
    empty = [g for g in range(groups) if found.get(g) is None]
    if empty:
        raise ValueError(f"training groups without rows: {empty}")
    return [float(found[g]) for g in range(groups)]


def fit_chain(
    train: DataFrame,
    keys: list[str],
    variants: list[tuple[float, ...]],
    groups: list[Column] | None = None,
) -> EffectChain:
    """Fit the chained effects of ``keys`` for every variant and training group.

    ``train`` needs a ``rating`` that is never null and the key columns; ``groups`` are boolean
    conditions selecting each group's training rows (default: all rows).
    """
    groups = groups if groups is not None else [F.lit(True)]
    variants = [tuple(float(x) for x in v) for v in variants]
    if any(len(v) != len(keys) for v in variants):
        raise ValueError("every variant needs one lambda per key")
    # Rows carry how many ratings they stand for, _n, and per lambda prefix the sum of what earlier stages leave of them, _r.
    need = [*dict.fromkeys(keys), F.lit(1).alias("_n"), F.col("rating").alias("_r0")]
    if len(groups) == 1:
        rows = train.where(groups[0]).select(*need, F.lit(0).alias(GROUP))
    else:
        member = F.filter(
            F.array(*[F.when(c, F.lit(g)) for g, c in enumerate(groups)]), lambda x: x.isNotNull()
        )
        rows = train.select(*need, F.explode(member).alias(GROUP))
    chain = EffectChain(keys=keys, variants=variants, mu=[])
    group = F.col(GROUP)
    if not keys:
        chain.mu = _means(rows.select(group, "_n", "_r0"), len(groups))
    since, summed = 0, {(): 0}

    def left_over(k: int, prefix: tuple[float, ...]) -> Column:
        out = F.col(f"_r{summed[prefix[:since]]}")
        for j in range(since, k):
            out = out - F.col("_n") * chain.effect(j, prefix)
        return out

    for k, key in enumerate(keys):
        prefixes = _prefixes(variants, k)
        effects_k = _prefixes(variants, k + 1)
        joined = with_effects(rows, chain, k, group, since) if k else rows
        if k == coarse_from(keys):
            sums = [F.sum(left_over(k, p)).alias(f"_r{i}") for p, i in prefixes.items()]
            joined = rows = materialize(joined.groupBy(GROUP, *keys[k:]).agg(F.sum("_n").alias("_n"), *sums))
            since, summed = k, prefixes
        aggs = [F.sum("_n").alias(f"n{k}")]
        for p, i in prefixes.items():
            aggs.append(F.sum(left_over(k, p)).alias(f"_s{i}"))
        sums = joined.groupBy(F.col(key).alias(f"_k{k}"), group.alias(f"_g{k}")).agg(*aggs)
        if k == 0:
            sums = materialize(sums)
            chain.mu = _means(sums.select(F.col("_g0").alias(GROUP), F.col("n0").alias("_n"), F.col("_s0").alias("_r0")), len(groups))
            sums = sums.withColumn("_s0", F.col("_s0") - F.col("n0") * chain.mu_of(F.col("_g0")))
            rows = rows.withColumn("_r0", F.col("_r0") - F.col("_n") * chain.mu_of(group))
        if len(effects_k) > len(prefixes):
            table = sums.select(
                f"_k{k}", f"_g{k}", f"n{k}", *[F.col(f"_s{i}").alias(f"s{k}_{i}") for i in prefixes.values()]
            )
            chain.sum_index.append(prefixes)
        else:
            table = sums.select(
                f"_k{k}",
                f"_g{k}",
                f"n{k}",
                *[
                    F.try_divide(F.col(f"_s{prefixes[p[:k]]}"), F.col(f"n{k}") + F.lit(p[k])).alias(f"b{k}_{i}")
                    for p, i in effects_k.items()
                ],
            )
            chain.sum_index.append(None)
        chain.effect_index.append(effects_k)
        chain.tables.append(sized(table))
        chain.null_key.append(not chain.tables[k].df.where(F.col(f"_k{k}").isNull()).isEmpty())
    return chain


def score_chain(test: DataFrame, chain: EffectChain, group_col: str | None = None) -> DataFrame:
    """Test rows with ``pred_<v>`` per variant and ``missing``.

    ``group_col`` (0-based) picks each row's training group; without it every
    row uses group 0. An effect absent for a row's key (no training row of its
    group) counts 0 and sets ``missing``.
    """
    group = F.col(group_col) if group_col else F.lit(0)
    rows = with_effects(test, chain, group=group)
    mu = chain.mu_of(group)

    def pred(v):
        total = mu
        for j in range(len(chain.keys)):
            total = total + F.coalesce(chain.effect(j, v), F.lit(0.0))
        return total

    missing = F.lit(False)
    for j in range(len(chain.keys)):
        missing = missing | F.col(f"n{j}").isNull()
    return rows.select(
        *test.columns,
        *[pred(v).alias(f"pred_{i}") for i, v in enumerate(chain.variants)],
        missing.alias("missing"),
    )


def rmse_by_group(scored: DataFrame, chain: EffectChain, group_col: str | None = None) -> list[dict]:
    """Per group and variant: rmse, n, n_missing (one aggregate grouped by the row's group)."""
    g_of = F.col(group_col) if group_col else F.lit(0)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("missing")).alias("m")]
    for i in range(len(chain.variants)):
        aggs.append(F.avg(F.pow(F.col("rating") - F.col(f"pred_{i}"), 2)).alias(f"e_{i}"))
    rows = {r["_g"]: r for r in scored.groupBy(g_of.alias("_g")).agg(*aggs).collect()}
    out = []
    for g in range(chain.groups):
        row = rows.get(g)
        for i, v in enumerate(chain.variants):
            mse = None if row is None else row[f"e_{i}"]
            out.append(
                {
                    "group": g,
                    "variant": i,
                    "lambdas": v,
                    "rmse": None if mse is None else float(mse) ** 0.5,
                    "n": 0 if row is None else int(row["n"]),
                    "n_missing": 0 if row is None else int(row["m"]),
                }
            )
    return out


def rmse_frame(scored: DataFrame, pred: str = "pred_0") -> DataFrame:
    """One row: rmse, n, n_missing of a scored table with ``pred`` and ``missing``."""
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col(pred), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("missing")).alias("n_missing"),
    )


def effect_rows(chain: EffectChain, variant: int = 0) -> DataFrame:
    """The fitted model of group 0 as (effect, key, b, n) rows, mu first."""
    spark = chain.tables[0].df.sparkSession
    v = chain.variants[variant]
    trained = chain.tables[0].df.where("_g0 = 0").agg(F.sum("n0").cast("long")).first()[0]
    parts = [spark.createDataFrame([("mu", None, chain.mu[0], trained)], "effect string, key string, b double, n long")]
    for j, key in enumerate(chain.keys):
        t = chain.tables[j].df.where(F.col(f"_g{j}") == 0)
        parts.append(
            t.select(
                F.lit(key).alias("effect"),
                as_key_text(F.col(f"_k{j}"), t.schema[f"_k{j}"].dataType).alias("key"),
                chain.effect(j, v).alias("b"),
                F.col(f"n{j}").cast("long").alias("n"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_key_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a key: integers in decimal, whole doubles without a fraction, strings as they are."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")
