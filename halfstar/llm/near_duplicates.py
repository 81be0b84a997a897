"""Near-duplicate documents by circulant MinHash, bands and exact Jaccard similarity.

A document is the set of its distinct word shingles. Each shingle has a place in
a domain of 2**20. One permutation scatters the places; a second one,
shifted round by k, gives the order in which coordinate k looks for its minimum.
As neighbouring shifts lie next to each other in memory, all
coordinates of a shingle are one slice of the second permutation.

Documents that agree on all coordinates of a band are candidates. With the
defaults, 40 bands of 6, a pair of similarity 0.8 escapes all bands with probability
(1 - 0.8 ** 6) ** 40, about 5 in a million, and more similar pairs far more
rarely. Every link is confirmed on the full shingle sets.

Large groups never become all their pairs. Equal sets count once, and so do buckets with
equal members. In each bucket the members are first compared with its smallest one. Members that this leaves
outside their bucket's largest component are then held against the others in blocks, which are bounded by the
shingles that they hold. A block returns no more links than it takes to join its components.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, saved
from halfstar.llm.components import connected_components
from halfstar.session import materialize

DOMAIN_BITS = 20
MULTIPLIER, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
KNOWN_WORDS = 300_000
# About how many shingles of a bucket's members, and of those to hold against them, come together in one task.
BLOCK = 400_000


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@functools.cache
def word_hashes() -> WordHashes:
    """The hashes that a Python worker keeps from task to task."""
    return WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * MIXER
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, in lower-case ASCII.

    Words are what ASCII white space separates. A text with fewer words is one
    shingle; one without words has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    width = min(words, len(each))
    out = each[: len(each) - width + 1]
    for i in range(1, width):
        out = mix(out * MULTIPLIER) + each[i : len(each) - width + 1 + i]
    return np.unique(mix(out))


@functools.cache
def permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each place its slice of the shifted one."""
    places = np.arange(1 << DOMAIN_BITS, dtype=np.uint64)
    scatter = np.argsort(mix((places + np.uint64(1)) * MULTIPLIER)).astype(np.int32)
    order = np.argsort(mix((places + np.uint64(1 << 40)) * MULTIPLIER)).astype(np.int32)
    around = np.concatenate([order, order[: coordinates - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The minimum over all shingles for every shift of the second permutation."""
    scatter, slices = permutations(coordinates)
    at = scatter[shingles >> np.uint64(64 - DOMAIN_BITS)]
    parts = [slices[at[i : i + 2048]].min(0) for i in range(0, len(at), 2048)]
    return functools.reduce(np.minimum, parts)


def _signatures(words: int, bands: int, rows: int):
    def run(batches):
        hashes, number = word_hashes(), np.arange(bands, dtype=np.uint64)
        for batch in batches:
            sizes, keys, buckets = [], [], []
            for text in batch["text"].to_pylist():
                found = shingle_set(text, words, hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                if not len(found):
                    buckets.append([])
                    continue
                band = number
                for column in signature(found, bands * rows).reshape(bands, rows).T:
                    band = mix(band * MULTIPLIER + column.astype(np.uint64))
                buckets.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))], names=["id", "size", "set_key", "buckets"])

    return run


def _sets(words: int):
    def run(batches):
        hashes = word_hashes()
        for batch in batches:
            sets = [shingle_set(t, words, hashes).view(np.int64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def sets_of(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) for the rows of ``docs`` whose id is in ``ids``."""
    return saved(docs.join(ids, "id", "left_semi").mapInArrow(_sets(words), "id long, shingles array<long>"), "shingles")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are at least ``percent`` % similar."""
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, words)
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b").distinct()


def shared_buckets(entries: DataFrame) -> DataFrame:
    """(bucket, pivot, n) for the buckets of ``entries`` (id, bucket) with several members; of those with the same members, one.

    Similar documents meet in many of their buckets. Members are told by their number, the smallest id and two
    sums over 32 bits each of their hashes, which no number of members that fits a table brings to overflow.
    """
    member = F.xxhash64("id")
    sums = [F.sum(F.shiftright(member, 32)).alias("high"), F.sum(member.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    shared = entries.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n"), *sums).where("n > 1")
    return shared.groupBy("pivot", "n", "high", "low").agg(F.min("bucket").alias("bucket")).select("bucket", "pivot", "n")


def in_blocks(placed: DataFrame) -> DataFrame:
    """Deal the rows (bucket, id, size, component) of buckets with several components to blocks (bucket, part, block).

    Each member outside its bucket's largest component, marked ``asks``, meets every member in some block.
    """
    each = placed.groupBy("bucket", "component").agg(F.sum("size").alias("n"))
    buckets = each.groupBy("bucket").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main")).where("most < n")
    buckets = buckets.select("bucket", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"), F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("blocks"))
    rows = materialize(placed.join(buckets, "bucket"))
    dealt = lambda into: F.pmod(F.xxhash64("id"), F.col(into)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    members = rows.select("bucket", dealt("parts").alias("part"), every("blocks").alias("block"), F.lit(False).alias("asks"), "id", "component")
    asking = rows.where("component <> main").select("bucket", every("parts").alias("part"), dealt("blocks").alias("block"), F.lit(True).alias("asks"), "id", "component")
    return members.union(asking)


def _links_in_block(percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.take(np.argsort(pc.list_value_length(block["shingles"]).to_numpy(), kind="stable"))
        asks, ids, component = (block[c].to_numpy() for c in ("asks", "id", "component"))
        component = component.copy()
        sets = block["shingles"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy().astype(np.int64))
        _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        wanted, links = np.zeros(codes.max() + 1, dtype=np.int64), []
        for q in np.flatnonzero(asks):
            # Rows come by size, and similar sets are of similar size.
            first = np.searchsorted(sizes, -(-percent * sizes[q] // 100))
            end = np.searchsorted(sizes, 100 * sizes[q] // percent, side="right")
            own, here = codes[starts[q] : starts[q] + sizes[q]], slice(first, end)
            wanted[own] = 1
            both = np.add.reduceat(wanted[codes[starts[first] : starts[end - 1] + sizes[end - 1]]], starts[here] - starts[first])
            wanted[own] = 0
            near = np.zeros(len(ids), dtype=bool)
            near[here] = 100 * both >= percent * (sizes[here] + sizes[q] - both)
            for other in np.unique(component[near & (component != component[q])]):
                links.append((ids[q], ids[np.argmax(near & (component == other))]))
                component[component == other] = component[q]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, bands: int = 40, rows: int = 6) -> DataFrame:
    """Per row of ``docs``: its id, n_shingles, component_id (the smallest id linked to it, directly or not) and kept.

    ``kept`` marks the document that gives a component its id. Texts without
    words, null ones included, have no shingles and stand alone. Rows with a null id
    are linked with nothing. Rows that repeat an id count as versions of
    one document, and a link of either version links it.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(docs.mapInArrow(_signatures(words, bands, rows), "id long, size long, set_key binary, buckets array<long>"), "signatures")
    distinct = signed.where("id is not null and size > 0").groupBy("set_key").agg(F.min(F.struct("id", "size", "buckets")).alias("first"))
    entries = distinct.select("first.id", "first.size", F.explode("first.buckets").alias("bucket"))
    members = materialize(entries.join(shared_buckets(entries), "bucket"))

    links = materialize(confirmed(members.where("id > pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), docs, words, percent))
    found = connected_components(links)
    placed = members.where("n > 2").join(found, "id", "left").select("bucket", "id", "size", F.coalesce("component", "id").alias("component"))
    blocks = materialize(in_blocks(materialize(placed)))
    blocks = blocks.join(sets_of(blocks.select("id").distinct(), docs, words), "id")
    more = materialize(blocks.groupBy("bucket", "part", "block").applyInArrow(_links_in_block(percent), "a long, b long").distinct())
    if not more.isEmpty():
        found = connected_components(links.union(more))

    first = distinct.select("set_key", F.col("first.id").alias("id")).join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "size", "set_key").join(first, "set_key", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of adjacent words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
