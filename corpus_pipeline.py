"""From raw documents to training data: filter, deduplicate, mix and encode.

Each stage takes all that the one before it kept. All but the last return whole
documents, so stages can be run, replaced or inspected one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, saved
from halfstar.llm.exact_duplicates import without_copies
from halfstar.llm.mixing import mixed_rows
from halfstar.llm.near_duplicates import near_duplicates
from halfstar.llm.piece_transducer import encoded, read_model
from halfstar.llm.toxicity import trained_on, without_toxic
from halfstar.session import sized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return without_toxic(docs, trained_on(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words, directly or through others.

    The smallest doc_id of a group stays. Rows with different texts are compared and kept on their own, even if they
    share a doc_id or have none. Of rows that repeat both, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "text", row.alias("row"))
    groups = near_duplicates(rows, "row").select("row", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = rows.select("doc_id", "row").join(groups, "row").groupBy("component_id").agg(first).select(F.col("first.row").alias("kept_row"))
    docs = docs.join(kept, row == F.col("kept_row"), "left_semi")
    # Only repeated rows have to be brought together.
    repeated = sized(rows.groupBy("row").count().where("count > 1").select(F.col("row").alias("repeated_row"))).for_join()
    once = docs.join(repeated, row == F.col("repeated_row"), "left_anti")
    return once.unionByName(docs.join(repeated, row == F.col("repeated_row"), "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks for."""
    return mixed_rows(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document of the mix."""
    return encoded(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read back before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
