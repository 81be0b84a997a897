"""Mixing sources to target weights: how many times the mix takes each document.

Sources share the total size by weight, but none gets more than ``most`` times its own
size; what it can't take is shared again by weight. A source's repetition rate is
its target over its size. Each of its documents is taken floor(rate) times, and once more with a
probability equal to the fraction, decided by a seeded hash of the document's id.
Of a few seeds each source uses the one that brings it nearest to its target, so
that a few very long documents don't throw it off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table
from halfstar.operators.ranking import dense_index
from halfstar.session import Sized, materialize, sized

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """The number of words that ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, target) for the rows (source, size) of all documents.

    Sources ordered by code point, null last, take ``weights`` in turn. The
    common level, the target of a source of weight 1, rises until the targets add up to the total.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    named = dense_index(totals, "source", "position")
    place = F.coalesce("position", F.lit(named.count()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    totals = materialize(totals.join(named, "source", "left").select("source", "source_size", weight.alias("weight")))
    total, free = totals.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.sum("weight")).first()
    level = total / free if free else 0.0
    while free:
        full = F.col("weight") * level > most * F.col("source_size")
        spent, rest = totals.agg(F.coalesce(F.sum(F.when(full, most * F.col("source_size"))), F.lit(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not rest or rest == free:
            break
        free, level = rest, (total - spent) / rest
    return totals.select("source", "source_size", F.least(most * F.col("source_size"), F.col("weight") * level).alias("target"))


def draw(seed: int, *cols: Column) -> Column:
    """A number from 0 up to 1 that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(1 << 53)


def copies_of(rate: Column, seed: Column, id_: Column) -> Column:
    return F.floor(rate) + (draw(seed, id_) < rate - F.floor(rate)).cast("long")


def mix_plan(measured: DataFrame, seeds: int = 32, **shares) -> Sized:
    """(of, source_size, target, rate, seed) per source, for the rows (id, source, size) of all documents.

    A source without words has target and rate 0.
    """
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = sized(source_targets(measured, **shares).select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate")))
    taken = [F.sum(F.col("size") * copies_of(F.col("rate"), F.lit(i), F.col("id"))) for i in range(seeds)]
    off = F.array(*(F.struct(F.abs(t - F.first("target")).alias("off"), F.lit(i).alias("seed")) for i, t in enumerate(taken)))
    best = measured.join(targets.for_join(), F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(F.array_min(off).seed.alias("seed"))
    return sized(targets.df.join(best.withColumnRenamed("of", "o"), F.col("of").eqNullSafe(F.col("o"))).drop("o"))


def measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(id, source, size) per row; a null text has size 0, and null is a source like any other."""
    return materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as many times as it is taken."""
    plan = mix_plan(measured(docs, id_col, text_col, source_col), **options)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    copies = copies_of(F.col("rate"), F.col("seed"), F.col("id")).cast("int")
    rows = rows.join(plan.for_join(), F.col("source").eqNullSafe(F.col("of"))).select("row", copies.alias("copies"))
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sizes = measured(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    rows = sizes.join(mix_plan(sizes).for_join(), F.col("source").eqNullSafe(F.col("of")))
    taken = F.col("size") * copies_of(F.col("rate"), F.col("seed"), F.col("id"))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))
