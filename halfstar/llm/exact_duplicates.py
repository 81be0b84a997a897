"""Exact duplicates of a new batch against an immutable snapshot and within itself.

Two texts are equal when they are identical without their ASCII white space.
The batch's own copies are grouped by digest first. A snapshot carries a binary fuse
filter for each bucket of digests; the batch's digests are screened by them, and
only those that a filter lets through are joined with the snapshot's groups, where
their texts are compared byte by byte. Texts that match nothing are not shuffled while the matches are few enough to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import fuse_filter
from halfstar.llm.common import read_table
from halfstar.session import materialize, sized

SPACES = " \t\n\v\f\r"
KEYS_PER_FILTER = 100_000


def with_digest(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The id, the text without white space, its digest, and the original text's length in code points; then ``more``."""
    bare = F.translate(F.coalesce(F.col(text_col), F.lit("")), SPACES, "")
    return docs.select(F.col(id_col).alias("id"), bare.alias("bare"), F.sha2(bare, 256).alias("digest"), F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("chars"), *more)


def grouped(rows: DataFrame) -> DataFrame:
    """Per digest the row to keep (the longest original, then the smallest id, null last) and the number of rows."""
    best = F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id"))
    return rows.groupBy("digest").agg(best.alias("keep"), F.count("*").alias("n"))


@dataclass
class Snapshot:
    """The groups of a load that no longer changes, and a filter for each of its buckets."""

    docs: DataFrame
    groups: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> Snapshot:
        """docs: with the columns of ``with_digest``."""
        groups = materialize(grouped(docs))
        buckets = max(1, math.ceil(groups.count() / KEYS_PER_FILTER))
        filters = keyed(groups, buckets).groupBy("bucket").applyInArrow(_filter, "bucket long, keys long, seed long, table binary")
        return cls(docs, groups, materialize(filters), buckets)


def keyed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.select("digest", F.xxhash64("digest").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def _filter(table: pa.Table) -> pa.Table:
    keys, seed, content = fuse_filter.build(table["key"].to_numpy().view(np.uint64))
    return pa.table({"bucket": table["bucket"][:1], "keys": [keys], "seed": [seed], "table": pa.array([content], pa.binary())})


def _screen(new: pa.Table, filters: pa.Table) -> pa.Table:
    if not (len(new) and len(filters)):
        return new.select(["digest"])[:0]
    keys, seed, table = (filters[c][0].as_py() for c in ("keys", "seed", "table"))
    return new.select(["digest"]).filter(pa.array(fuse_filter.may_contain(new["key"].to_numpy().view(np.uint64), keys, seed, table)))


def seen_before(groups: DataFrame, docs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """(digest, old, old_n): the snapshot's group for each of a batch's ``groups`` whose text it holds, byte for byte."""
    # A batch larger than the snapshot is dealt to several parts of each bucket, and each part gets the bucket's filter.
    parts = max(1, math.ceil(groups.count() / (snapshot.buckets * KEYS_PER_FILTER)))
    new = keyed(groups, snapshot.buckets).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    maybe = new.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(_screen, "digest string")
    old = snapshot.groups.select("digest", F.col("keep").alias("old"), F.col("n").alias("old_n"))
    found = sized(maybe.join(old, "digest").join(groups.select("digest", "keep"), "digest"))
    pairs = found.df
    text = lambda rows, keep, name: rows.select("digest", "id", "bare").join(found.for_join().select("digest", F.col(f"{keep}.id").alias("id")), ["digest", "id"]).groupBy("digest").agg(F.min("bare").alias(name))
    same = text(docs, "keep", "new_text").join(text(snapshot.docs, "old", "old_text"), "digest").where("new_text = old_text").select("digest")
    # A kept row without an id can't be looked up by it; its digest has to do.
    unnamed = pairs.where("keep.id is null or old.id is null").select("digest")
    return pairs.join(same.union(unnamed), "digest", "left_semi").select("digest", "old", "old_n")


def duplicate_groups(batch: DataFrame, snapshot: Snapshot | None = None) -> DataFrame:
    """Per digest of ``batch`` (with the columns of ``with_digest``) the row to keep and the group's size, the snapshot's rows included."""
    groups = materialize(grouped(batch))
    if snapshot is None:
        return groups
    both = groups.join(seen_before(groups, batch, snapshot), "digest", "left")
    return both.select("digest", F.least("keep", "old").alias("keep"), (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n"))


def all_groups(docs: DataFrame) -> DataFrame:
    """The groups of a whole table: half of it, chosen by a hash of the id, is the snapshot and the other half the batch."""
    first = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    snapshot = Snapshot.of(docs.where(first))
    new = materialize(duplicate_groups(docs.where(~first), snapshot))
    return new.union(snapshot.groups.join(new, "digest", "left_anti"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, keep_id, group_size, kept and text_sha256, the digest of the text without white space.

    A null text counts as empty. Rows that repeat both id and text share their verdict.
    """
    rows = with_digest(docs, id_col, text_col)
    groups = materialize(all_groups(rows)).hint("rebalance")
    kept = F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("keep.shorter") == -F.col("chars"))
    return rows.drop("bare").join(groups, "digest").select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, one for each distinct text."""
    rows = with_digest(docs, id_col, text_col, F.struct("*").alias("row"))
    kept = all_groups(rows.drop("row")).select("digest", F.col("keep.id").alias("kept_id"), (-F.col("keep.shorter")).alias("kept_chars"))
    same = (rows.digest == kept.digest) & rows.id.eqNullSafe(kept.kept_id) & (rows.chars == kept.kept_chars)
    return rows.drop("bare").join(kept, same, "left_semi").dropDuplicates(["digest", "id", "chars"]).select("row.*")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
