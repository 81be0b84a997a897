"""Session-level helpers: the shared work folder, materialization, broadcast checks.

On a cluster, jobs never choose a machine-local folder. The shared folder is read from the
session: ``spark.halfstar.store`` if set, else ``spark.checkpoint.dir`` (the
folder the cluster names for reliable checkpoints). Lineage is cut with
``DataFrame.checkpoint`` into that same folder, so a lost executor costs a
recomputation of at most one stage, never a wrong result.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Effect and dimension tables up to this many bytes are broadcast; larger ones
# are joined by shuffle and left to adaptive execution (skew splitting).
DEFAULT_BROADCAST_MAX_BYTES = 128 << 20

# Raise this when a job's stored tables change their meaning, so that older ones are not read.
TABLE_VERSION = 5


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as configured on the session.

    On a cluster the folder must be configured. A local-mode session (one
    machine, so a local folder is shared by construction) without one gets a
    fresh folder of its own, which is also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    for key in ("spark.halfstar.store", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="halfstar-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or spark.halfstar.store) "
        "to a folder that every executor can read and write."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a plan would otherwise be evaluated several times (a chain of
    effect stages, a ranking that is read by two branches).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parallel_jobs(spark: SparkSession) -> int:
    """How many independent jobs a driver may submit at once (``spark.halfstar.parallelJobs``, default 4)."""
    value = spark.conf.get("spark.halfstar.parallelJobs", None)
    return max(1, int(value)) if value else 4


def run_concurrently(spark: SparkSession, tasks: list[Callable[[], object]]) -> list:
    """Run independent driver-side tasks (each submitting its own Spark jobs) from a few threads.

    Spark schedules jobs of different threads side by side, so small fits
    that each leave executors idle between stages share the cluster instead
    of running one after another. Results come back in the order of ``tasks``.
    """
    workers = min(parallel_jobs(spark), len(tasks))
    if workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def broadcast_max_bytes(spark: SparkSession) -> int:
    value = spark.conf.get("spark.halfstar.broadcastMaxBytes", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_BYTES


def size_in_bytes(df: DataFrame) -> int:
    """The bytes that the rows of ``df`` take in memory: its texts, and 16 for every column."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind in ("string", "binary")]
    return df.agg(F.coalesce(F.sum(sum(texts, F.lit(16 * len(df.columns)))), F.lit(0))).first()[0]


@dataclass
class Sized:
    """A materialized DataFrame together with its measured size."""

    df: DataFrame
    bytes: int

    def for_join(self) -> DataFrame:
        """Broadcast when the measured size allows, else let Spark shuffle."""
        if self.bytes <= broadcast_max_bytes(self.df.sparkSession):
            return F.broadcast(self.df)
        return self.df


def sized(df: DataFrame) -> Sized:
    """Materialize ``df`` and measure it, so a broadcast decision is checked."""
    done = materialize(df)
    return Sized(done, size_in_bytes(done))


def data_tag(data_dir: str) -> str:
    """A short, stable name for an input folder, used to separate outputs."""
    norm = data_dir.rstrip("/")
    base = os.path.basename(norm) or "data"
    safe = "".join(c if c.isalnum() or c in "-_." else "_" for c in base)
    return f"{safe}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"
