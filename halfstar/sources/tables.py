"""Readers for the input tables, always with an explicit schema.

An explicit schema means no inference pass over the files, no surprise types,
and a clear error when a file does not carry the expected columns. Parquet
scans prune to the columns a job uses and receive its filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "rating_feed": FEED,
}


def table_path(data_dir: str, name: str) -> str:
    """Where a table lies. The feed arrives as one or more files or folders, which batch jobs and streams read alike."""
    return f"{data_dir.rstrip('/')}/{name}{'*' if name == 'rating_feed' else ''}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def rating_feed_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The rating feed as a file stream: every new ``rating_feed*.parquet`` file or folder is new events.

    The glob is on the path, so drops written as single files and drops
    written by Spark as folders of part files are both picked up.
    """
    reader = spark.readStream.schema(FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(data_dir, "rating_feed"))
