"""Merkle manifests: one digest for a whole table, and for each row a short proof that it belongs to it.

Rows are the leaves of one tree per group (a language, a source), ordered by id; the groups' roots are the leaves of
a last tree. A tree is cut into aligned blocks. A block keeps each of its levels as one string of hex digests of equal
width, so parents are hashes of substrings, and what flanks a node's substring is its part of a proof. The roots of
all blocks are the leaves of the next, much shorter tree, until one root is left.

No task ever holds more than a block: places come from range partitions and the counts before them, so a group may
hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, saved

HEX = 64  # characters of a SHA-256 digest
BLOCK = 1024  # a block has at most so many leaves
NODE = "*"  # stands for the node itself among its neighbours in a proof
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: str | Column) -> Column:
    """The SHA-256 of a row's values in hex: each with its number of UTF-8 bytes and a colon before it, a null as a dash.

    The lengths keep rows apart whose values only join to the same text.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest leads to by its proof; the manifest's root if the row is unchanged."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda node, beside: F.sha2(F.replace(beside, F.lit(NODE), node), 256))


def siblings_digest(proof: str | Column) -> Column:
    """One digest for all digests in a proof, from the leaf's level up."""
    return F.sha2(F.translate(F.array_join(proof, ""), NODE, ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add a row's place ``at`` in its ``tree``, from 0, and the tree's size ``n``."""
    order = ["tree", *order]
    ranged = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    # The upper bits of such an id are the partition's number and the lower 33 count its rows.
    part, row = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    pieces = ranged.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min(row).alias("_first"), F.count("*").alias("_rows"))
    before = "coalesce(sum(_rows) over (partition by _tree order by _part rows between unbounded preceding and 1 preceding), 0) as _before"
    pieces = pieces.selectExpr("_tree", "_part", "_first", before, "sum(_rows) over (partition by _tree) as n")
    here = F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part"))
    return ranged.join(pieces, here).select(*rows.columns, (row - F.col("_first") + F.col("_before")).alias("at"), "n")


def _parents(level: Column, run: int) -> Column:
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(run * HEX))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run * HEX)), 256)), "").cast("binary")


def _beside(level: Column, at: Column, run: int) -> Column:
    """What flanks node ``at`` in its run of a level, with a mark for the node between the two sides."""
    first = at - at % run
    left = F.substring(level, first * HEX + 1, (at - first) * HEX)
    right = F.substring(level, (at + 1) * HEX + 1, (first + run - at - 1) * HEX)
    return F.concat(left.cast("string"), F.lit(NODE), right.cast("string"))


def _block_height(run: int) -> int:
    """How many levels of runs a full block has above its leaves."""
    return next(h for h in range(1, BLOCK) if run ** (h + 1) > BLOCK)


def _blocks(nodes: DataFrame, run: int) -> DataFrame:
    """A row per block of ``nodes``: its tree, place, the tree's number of blocks, its root, its nodes in order and its levels."""
    height = _block_height(run)
    size = run**height
    kept = [c for c in nodes.columns if c not in ("tree", "at", "n")]
    grouped = nodes.groupBy("tree", F.floor(F.col("at") / size).alias("block")).agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", *kept))).alias("nodes")
    )
    # A tree of one block ends at its root; one of many blocks takes all their levels.
    steps = reduce(Column.__add__, [(F.col("n") > run**h).cast("int") for h in range(height)])
    steps = F.slice(F.sequence(F.lit(1), F.lit(height)), F.lit(1), steps)
    leaves = F.array_join(F.transform("nodes", lambda node: node["hash"]), "").cast("binary")
    grown = F.aggregate(steps, F.array(leaves), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), run))))
    root = F.element_at("levels", -1).cast("string").alias("hash")
    return grouped.withColumn("levels", grown).select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), root, "nodes", "levels")


def _with_proofs(blocks: DataFrame, run: int) -> Column:
    """The nodes of a block, each with its proof up to the block's root."""
    height = _block_height(run)
    kept = blocks.schema["nodes"].dataType.elementType.names
    widths = F.slice(F.lit([run**h for h in range(height)]), F.lit(1), F.size("levels") - 1)

    def with_proof(node: Column) -> Column:
        at = node["at"] % run**height
        proof = F.transform(widths, lambda width, h: _beside(F.get("levels", h), F.floor(at / width).cast("int"), run))
        return F.struct(*[node[c].alias(c) for c in kept], proof.alias("proof"))

    return F.transform("nodes", with_proof)


def _grown(nodes: DataFrame, run: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, level by level, and a row per tree with its root."""
    floors = []
    while (nodes.agg(F.max("n")).first()[0] or 0) > 1:
        floors.append(saved(_blocks(nodes, run), "manifest-blocks"))
        nodes = floors[-1].select("tree", "at", "n", "hash")
    return floors, nodes


def _proven(floors: list[DataFrame], tops: DataFrame, run: int) -> DataFrame:
    """The nodes of the lowest of ``floors`` with whole proofs; ``tops`` has the proofs of the trees' roots, and roots to hand on."""
    roots = [c for c in ("subroot", "root") if c in tops.columns]
    for blocks in reversed(floors):
        above = tops.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("proof").alias("_above"), *roots)
        here = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at"))
        found = blocks.join(above, here).select("tree", "_above", *roots, F.explode(_with_proofs(blocks, run)).alias("node"))
        kept = blocks.schema["nodes"].dataType.elementType.names
        tops = found.select("tree", *[F.col(f"node.{c}").alias(c) for c in kept], F.concat("node.proof", "_above").alias("proof"), *roots)
    return tops


def manifest(rows: DataFrame, run: int = 2) -> DataFrame:
    """Proofs for ``rows``: (group, id, digest, claimed) become (group, id, digest, claimed, proof, subroot, root).

    ``digest`` is a row's digest in hex and never null. ``claimed`` is any other column to carry along, such as the
    digest of the row as found elsewhere. In each group, rows ascend by id, then by digest; nulls come first, and a
    null group is a group. While a tree has several nodes, every ``run`` consecutive ones are hashed into one, the
    last ones even if they are fewer. Repeated rows are leaves of their own. An empty table has an empty manifest.
    """
    if not 2 <= run <= BLOCK:
        raise ValueError(f"run is {run}, not 2 to {BLOCK}")
    rows = saved(rows.select(F.col("group").alias("tree"), "id", F.col("digest").alias("hash"), "claimed"), "manifest-digests")
    leaves = _placed(rows, ["id", "hash"])
    no_proof = F.array().cast("array<string>").alias("proof")
    trees, roots = _grown(leaves, run)
    forest, top = _grown(_placed(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "hash"), ["group"]), run)
    if forest:
        groups = _proven(forest, top.select("tree", "at", no_proof, F.col("hash").alias("root")), run)
        groups = groups.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", "proof")
    else:
        groups = roots.select("tree", F.col("hash").alias("subroot"), F.col("hash").alias("root"), no_proof)
    if trees:
        found = _proven(trees, groups.withColumn("at", F.lit(0)), run)
    else:
        found = leaves.join(groups.withColumnRenamed("tree", "_tree"), F.col("tree").eqNullSafe(F.col("_tree")))
    return found.select(F.col("tree").alias("group"), "id", F.col("hash").alias("digest"), "claimed", "proof", "subroot", "root")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, a tree per language."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), row_digest(*FIELDS).alias("digest"), F.lit(None).cast("string").alias("claimed"))
    return manifest(rows).select(F.col("id").alias("doc_id"), F.col("group").alias("lang"), F.col("digest").alias("leaf"), "proof", "subroot", "root")
