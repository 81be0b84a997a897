"""Document fingerprints from closed syncmers.

A run of ``RUN`` code points is a closed syncmer when the smallest hash of its inner
runs of ``INNER`` lies at its first or last place. Whether a run is chosen
depends on its own characters alone, so a passage gives the same anchors
wherever it stands. A fingerprint holds all anchors of its text, repeated ones too, with
their places. A fingerprint is about two thirds as long as its text. Two fingerprints are as alike as the share of anchors they have in
common in the same order.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN, INNER = 24, 6
BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
ANCHOR = np.dtype([("hash", np.uint32), ("place", np.int64)])
# Of any RUN - INNER + 1 runs in a row one is a syncmer, so the step from one anchor to the next fits a byte.
STORED = np.dtype([("hash", ">u4"), ("step", "u1")])
ROWS = 500


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of each run of ``length`` values."""
    total = codes[: len(codes) - length + 1]
    for i in range(1, length):
        total = total * BASE + codes[i : len(codes) - length + 1 + i]
    return (total * SPREAD) >> np.uint64(32)


def anchors(text: str) -> np.ndarray:
    """The (hash, place) pairs of all syncmers, in the text's order. A text without a syncmer is one anchor as a whole."""
    if not text:
        return np.empty(0, dtype=ANCHOR)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    places = np.empty(0, dtype=np.int64)
    if len(codes) >= RUN:
        inner = run_hashes(codes, INNER)
        width, least, covered = RUN - INNER + 1, inner, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        places = np.flatnonzero((inner[: len(least)] == least) | (inner[width - 1 :] == least))
    if len(places):
        # Inner runs side by side cover the whole run.
        whole = inner[places]
        for s in range(INNER, RUN, INNER):
            whole = whole * BASE + inner[places + s]
        hashes = (whole * SPREAD) >> np.uint64(32)
    else:
        places, hashes = np.zeros(1, dtype=np.int64), run_hashes(codes, len(codes))
    out = np.empty(len(hashes), dtype=ANCHOR)
    out["hash"], out["place"] = hashes, places
    return out


def write_fingerprint(found: np.ndarray) -> str:
    """Anchors as text: of each the hash and the step from the place before, in Base64."""
    out = np.empty(len(found), dtype=STORED)
    out["hash"], out["step"] = found["hash"], np.diff(found["place"], prepend=0)
    return b64encode(out.tobytes()).decode()


def read_fingerprint(text: str) -> np.ndarray:
    stored = np.frombuffer(b64decode(text), dtype=STORED)
    out = np.empty(len(stored), dtype=ANCHOR)
    out["hash"], out["place"] = stored["hash"], np.cumsum(stored["step"], dtype=np.int64)
    return out


def same_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    other = a[:n] != b[:n]
    return int(other.argmax()) if other.any() else n


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence of two arrays of hashes."""
    start = same_start(a, b)
    a, b = a[start:], b[start:]
    end = same_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    there = defaultdict(list)
    for place, h in zip(range(len(b) - 1, -1, -1), b[::-1].tolist()):
        there[h].append(place)
    if sum(len(there[h]) for h in a.tolist()) <= 8 * (len(a) + len(b)):
        # Few pairs of equal hashes: the longest rising chain of their places in b.
        order: list[int] = []
        for place in (p for h in a.tolist() for p in there[h]):
            at = bisect_left(order, place)
            order[at : at + 1] = [place]
        return start + end + len(order)

    # Many repeats: a row of the table of all pairs at a time, one bit for each place in b.
    @lru_cache(1000)
    def places(h: int) -> int:
        return int.from_bytes(np.packbits(b == h, bitorder="little").tobytes(), "little")

    full = (1 << len(b)) - 1
    row = full
    for h in a.tolist():
        hit = row & places(h)
        row = (row + hit | row - hit) & full
    return start + end + len(b) - row.bit_count()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0, nothing in common, to 1, equal: twice the anchors in common in the same order over all anchors of both."""
    if not (len(a) and len(b)):
        return float(len(a) == len(b))
    return 2 * common_in_order(a["hash"], b["hash"]) / (len(a) + len(b))


def fingerprints(docs: DataFrame, text_col: str = "text", others: dict[str, str] | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row: the columns ``keep``, n_chars, fingerprint, and for each column in ``others`` that text's fingerprint and its likeness.

    others: names for the results by text column; name n gives the columns
    ``n_fingerprint`` and ``near_n``. Null texts count as empty. Empty texts have an
    empty fingerprint, are equal to each other and like no other text.
    """
    others = others or {}

    def run(batches):
        # The texts of a batch and all their anchors take several times its memory, so it is answered in parts.
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            texts = [t or "" for t in batch["text"].to_pylist()]
            own = [anchors(t) for t in texts]
            out = [*(batch[f"keep_{i}"] for i in range(len(keep))), pa.array(map(len, texts), pa.int64()), pa.array(map(write_fingerprint, own), pa.string())]
            for i in range(len(others)):
                found = [anchors(t or "") for t in batch[f"other_{i}"].to_pylist()]
                out += [pa.array(map(write_fingerprint, found), pa.string()), pa.array(map(likeness, own, found), pa.float64())]
            yield pa.RecordBatch.from_arrays(out, names=names)

    names = [*keep, "n_chars", "fingerprint", *(c for n in others.values() for c in (f"{n}_fingerprint", f"near_{n}"))]
    kinds = [*(docs.schema[c].dataType.simpleString() for c in keep), "long", "string", *["string", "double"] * len(others)]
    given = [*(F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)), F.col(text_col).alias("text"), *(F.col(c).alias(f"other_{i}") for i, c in enumerate(others))]
    return docs.select(*given).mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
