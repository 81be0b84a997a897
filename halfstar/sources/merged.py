"""Rating tables that take in new sources (drops, batches of events) by merging them, bucket by bucket.

A table's rows lie in buckets by a hash of user and movie. A merge reads and writes the buckets that its new rows fall
into and leaves the others as they are. The table keeps a record of the sources it holds, so a source is
merged once. If one of them has changed or is gone, the table is built anew.

Each merge is a part of its own in the store. Its record is written first and counts only once its rows are complete, so
a merge that stops halfway is done again, and readers see the table as it was before.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cleaning import PAIR, latest_per_pair
from halfstar.sources.store import TableStore, part_name

SCHEMA = "userId long, movieId long, rating double, timestamp long"
# A task merges one bucket, so this bounds its memory.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 16


def _in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    # The hash by which rows are dealt to tasks, so that each task gets one bucket.
    bucket = F.pmod(F.hash(*PAIR), F.lit(buckets)).cast("int").alias("bucket")
    return rows.select("userId", "movieId", "rating", "timestamp", bucket)


def _write(store: TableStore, name: str, part: str, rows: DataFrame, sources: list[str], buckets: int) -> None:
    """The latest rating per pair of ``rows``, which are in buckets, as a part of the table; with a record of its sources."""
    record = store.spark.createDataFrame([(sources, buckets)], "sources array<string>, buckets int")
    store.write(record.coalesce(1), f"{name}_sources", part)
    # Rows of a bucket come together once, for the choice of the latest and for the write.
    latest = latest_per_pair(rows.repartition(buckets, *PAIR), keys=["bucket", *PAIR])
    store.write(latest, name, part, partition_by=["bucket"])


def merged_ratings(
    store: TableStore, name: str, base: Callable[[], DataFrame], sources: list[str], rows_of: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """The latest rating per user and movie of ``base()`` and all ``sources``; written as table ``name``.

    A source's name must tell its state. ``rows_of`` gives the rows of some sources. Only those that the table
    doesn't hold yet are read and merged.
    """
    spark = store.spark
    read = lambda paths: spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)
    # Parts are numbered by build and merge: those of the last build make up the table.
    parts = [path.rstrip("/").split("/")[-2].removeprefix("p=") for path in store.latest_paths(name)]
    build, merge = map(int, parts[-1].split(".")) if parts else (-1, 0)
    current = part_name(f"{build:06d}.")
    complete = {part_name(p) for p in parts if part_name(p).startswith(current)}
    records = store.latest_paths(f"{name}_sources", complete.__contains__)
    held = spark.read.parquet(*records).collect() if records else []
    known = {source for r in held for source in r["sources"]}
    new = sorted(set(sources) - known)
    if not held or known - set(sources):
        rows = base()
        buckets = max(LEAST_BUCKETS, math.ceil(rows.count() / ROWS_PER_BUCKET))
        if new := sorted(set(sources)):
            rows = rows.unionByName(rows_of(new).select(rows.columns))
        build, merge = build + 1, 0
        _write(store, name, f"{build:06d}.{merge:06d}", _in_buckets(rows, buckets), new, buckets)
    elif new:
        buckets = held[0]["buckets"]
        rows = _in_buckets(rows_of(new), buckets)
        folders = store.bucket_paths(name, current)
        touched = [folders[r["bucket"]] for r in rows.select("bucket").distinct().collect() if r["bucket"] in folders]
        _write(store, name, f"{build:06d}.{merge + 1:06d}", rows.unionByName(_in_buckets(read(touched), buckets)), new, buckets)
    return read(list(store.bucket_paths(name, part_name(f"{build:06d}.")).values()))
