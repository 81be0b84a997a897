"""What several corpus operators share: reading tables, held-out rows, bounded samples, word caches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file's path, in ``folder`` or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back, which cuts its lineage.

    Unlike a checkpoint, the result is columnar: later readers load only the columns they use.
    """
    path = f"{shared_dir(df.sparkSession)}/halfstar-llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for rows whose id, written as text, has a CRC-32 that leaves ``fold`` modulo ``folds``."""
    crc = F.crc32(F.col(id_col).cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(folds)) == fold, F.lit(False))


def bounded_sample(df: DataFrame, label: str, id_col: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of each value of ``label``, or all where there are fewer.

    Rows are drawn by a hash of their id, so a rerun draws the same ones. Only
    the label column is read to find the shares.
    """
    counts = df.groupBy(label).count().collect()
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == r[label], F.lit(min(1.0, rows / r["count"]))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(draw < share)


class RowCache:
    """Numeric rows by key, computed for many missing keys at once and forgotten when there are too many.

    ``compute`` takes a list of new keys and returns an array with a row for each.
    """

    def __init__(self, compute: Callable[[list], np.ndarray], width: int, most: int = 200_000):
        self.compute, self.most = compute, most
        self.index: dict = {}
        self.rows = np.empty((1024, width))

    def look_up(self, keys: list) -> np.ndarray:
        """The rows of ``keys``, in their order."""
        index = self.index
        found = list(map(index.get, keys))
        if None in found:
            new = [k for k in dict.fromkeys(keys) if k not in index]
            if len(index) + len(new) > self.most:
                index.clear()
                new = list(dict.fromkeys(keys))
            start, end = len(index), len(index) + len(new)
            if end > len(self.rows):
                grown = np.empty((max(end, 2 * len(self.rows)), self.rows.shape[1]))
                grown[:start] = self.rows[:start]
                self.rows = grown
            self.rows[start:end] = self.compute(new)
            index.update(zip(new, range(start, end)))
            found = list(map(index.__getitem__, keys))
        return self.rows[found]
