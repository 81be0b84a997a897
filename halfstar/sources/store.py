"""Output tables as immutable snapshots in the shared folder.

Every write of a table (or of one part of it, such as one day or one drop
file) goes to a fresh folder ``<table>/<part>/v=<stamp>``; Spark's committer
marks it complete with ``_SUCCESS``. Readers take, per part, the newest
complete snapshot. So

* a rerun with the same input writes an equal snapshot and the table does not
  change (idempotent),
* a job stopped in the middle leaves an incomplete snapshot that readers skip,
  and the rerun completes a new one (restart without loss or double rows),
* no job ever deletes or overwrites files, in particular none it did not make.

A table's folder also carries the state of the input tables it is built from. New
input files so give new, empty folders to the tables that read them, and to no others.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import TABLE_VERSION, data_tag, shared_dir
from halfstar.sources.tables import table_path

WHOLE = "all"

# Jobs submitted from several threads register a snapshot once.
_REGISTERING = threading.Lock()

INPUT_TABLES = ("ratings", "movies", "rating_lines", "movie_lines", "rating_feed")

# What stored tables are built from, themselves or through others. Tables not listed read all inputs.
BUILT_FROM = {
    ("ratings",): (
        "clean_ratings", "ratings_quarantine", "clean_user_index", "clean_item_index", "mf_tune", "mf_factors", "movie_pairs", "similar_movies",
        # These two record the updates that they hold by themselves.
        "ratings_with_drops", "ratings_with_drops_sources", "ratings_with_feed", "ratings_with_feed_sources",
    ),
    ("ratings", "movies"): (
        "enriched_ratings", "six_effect_model", "covered_folds", "fold_rows", "validation_split", "train_test_split", "lambda_board",
        "final_result", "mf_final_result", "main_user_index", "main_item_index", "mf_tune_main", "mf_factors_main", "recommendations",
        "rating_predictors",
    ),
    ("rating_feed",): ("feed_events", "feed_quarantine"),
    ("ratings", "rating_feed"): ("daily_movie_effects", "daily_movie_effects_run"),
    ("ratings", "movies", "rating_feed"): ("feed_predictions", "results"),
    ("rating_lines",): ("drop_lines",),
    ("movie_lines",): ("drop_movies", "drop_movies_quarantine"),
    ("movies", "movie_lines"): ("movies_upserted",),
    ("ratings", "movies", "rating_lines", "movie_lines"): ("refreshed_model",),
}
INPUTS_OF = {name: inputs for inputs, names in BUILT_FROM.items() for name in names}


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def part_name(value: str) -> str:
    """A folder-safe, readable and injective name for a part value."""
    out = []
    for ch in str(value):
        if ch.isalnum() or ch in "-.":
            out.append(ch)
        else:
            out.append(f"_{ord(ch):x}_")
    return "p=" + "".join(out)


def _registered_name(path: str) -> str:
    return f"halfstar_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


class TableStore:
    """Named snapshot tables under one root folder.

    ``states`` tells the state of each input table, for tables that are derived from them.
    """

    def __init__(self, spark: SparkSession, root: str, states: dict[str, list[tuple]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.states = states
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store for outputs derived from the tables in ``data_dir``.

        The folder names carry the input folder, the version of the stored tables and the state of
        each table's inputs, so a changed input or a new version never reads stale outputs.
        """
        probe = cls(spark, data_dir)
        states = {name: sorted(probe._state(table_path(data_dir, name))) for name in INPUT_TABLES}
        return cls(spark, f"{shared_dir(spark)}/halfstar/{data_tag(data_dir)}-v{TABLE_VERSION}", states)

    @classmethod
    def for_streams(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store for what streams over ``data_dir`` have done so far; it stays the same when inputs grow."""
        return cls(spark, f"{shared_dir(spark)}/halfstar/streams/{data_tag(data_dir)}")

    def _state(self, path: str) -> list[tuple]:
        """Name, bytes, number of files and last change of each file or folder that ``path``, a glob, names."""
        fs = self._fs(path)
        out = []
        for found in fs.globStatus(self._Path(path)) or []:
            content = fs.getContentSummary(found.getPath())
            out.append((found.getPath().getName(), content.getLength(), content.getFileCount(), found.getModificationTime()))
        return out

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _list_dirs(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._Path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _complete(self, path: str) -> bool:
        fs = self._fs(path)
        return fs.exists(self._Path(path + "/_SUCCESS"))

    def path(self, name: str) -> str:
        """The folder of a table, for the inputs as they are now."""
        if self.states is None:
            return f"{self.root}/{name}"
        state = repr([(table, self.states[table]) for table in INPUTS_OF.get(name, INPUT_TABLES)])
        return f"{self.root}/{name}-{hashlib.sha1(state.encode()).hexdigest()[:10]}"

    # -- API -----------------------------------------------------------------
    def write(
        self, df: DataFrame, name: str, part: str = WHOLE, partition_by: list[str] | None = None, in_buckets: tuple[int, str] | None = None
    ) -> str:
        """Write ``df`` as a new snapshot of ``name`` (or of one part of it).

        ``partition_by`` lays the snapshot out in Hive-style folders by those
        columns, so readers that filter on them skip the other folders.
        """
        target = f"{self.path(name)}/{part_name(part)}/v={_stamp()}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if in_buckets:
            writer.bucketBy(*in_buckets).sortBy(in_buckets[1]).format("parquet").option("path", target).saveAsTable(_registered_name(target))
        else:
            writer.parquet(target)
        return target

    def write_in_buckets(self, df: DataFrame, name: str, key: str, buckets: int, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as a new snapshot of ``name`` in ``buckets`` by a hash of ``key``.

        Later sums per ``key``, and joins by it with tables too large to broadcast, take the buckets as
        they lie and don't shuffle the table again. ``df`` should be dealt to ``buckets`` tasks by ``key``:
        each then writes one file per folder.
        """
        self.write(df, name, f"{key}.{buckets}", partition_by, in_buckets=(buckets, key))

    def read_in_buckets(self, name: str, schema: str, folder: str = "") -> DataFrame:
        """The rows of a table written by :meth:`write_in_buckets`, or of one of its folders, in its buckets.

        Spark takes buckets only from its catalogue, so the snapshot is registered there as an external table.
        """
        path = self.latest_paths(name)[-1]
        key, buckets = path.split("/")[-2].removeprefix("p=").rsplit(".", 1)
        path += f"/{folder}" if folder else ""
        table = _registered_name(path)
        with _REGISTERING:
            if not self.spark.catalog.tableExists(table):
                location = path.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
        return self.spark.table(table)

    def latest_paths(self, name: str, wanted: Callable[[str], bool] = bool) -> list[str]:
        """The newest complete snapshot of each part whose folder name is ``wanted``."""
        base = self.path(name)
        paths = []
        for part in filter(wanted, self._list_dirs(base)):
            versions = [v for v in self._list_dirs(f"{base}/{part}") if v.startswith("v=")]
            for version in reversed(versions):
                candidate = f"{base}/{part}/{version}"
                if self._complete(candidate):
                    paths.append(candidate)
                    break
        return paths

    def bucket_paths(self, name: str, prefix: str) -> dict[int, str]:
        """The newest folder of each bucket, over the parts of ``name`` whose folder names start with ``prefix``, in their order."""
        found = {}
        for path in self.latest_paths(name, lambda part: part.startswith(prefix)):
            found |= {int(d.split("=")[1]): f"{path}/{d}" for d in self._list_dirs(path) if d.startswith("bucket=")}
        return found

    def exists(self, name: str) -> bool:
        return bool(self.latest_paths(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The table's rows. A table that can be without rows, and so without files, needs its ``schema``."""
        paths = self.latest_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no complete snapshot in {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def read_or_build(
        self, name: str, build, partition_by: list[str] | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read ``name`` if a snapshot exists, else build it with ``build()``, write, read.

        A table written in folders by ``partition_by`` needs its ``schema``, as folder names don't tell types.
        """
        if not self.exists(name):
            self.write(build(), name, partition_by=partition_by)
        return self.read(name, schema)

    def replace(self, df: DataFrame, name: str, part: str = WHOLE) -> DataFrame:
        """Write a snapshot and return the table as read back (lineage cut)."""
        self.write(df, name, part)
        return self.read(name)
