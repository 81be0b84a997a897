"""Manifests against trees that are built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from halfstar.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str], run: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, per leaf, what stands left and right of its path."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, i in enumerate(at):
            first = i - i % run
            proofs[leaf].append(("".join(level[first:i]), "".join(level[i + 1 : first + run])))
            at[leaf] = i // run
        level = [sha("".join(level[i : i + run])) for i in range(0, len(level), run)]
    return level[0], proofs


def expected(rows: list[tuple], run: int) -> dict:
    groups: dict = {}
    for group, id_, digest in rows:
        groups.setdefault(group, []).append((id_ is not None, id_ or 0, digest))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([r[2] for r in sorted(groups[g])], run) for g in order}
    root, above = tree([trees[g][0] for g in order], run)
    out: dict = {}
    for g, up in zip(order, above):
        for (has, id_, digest), proof in zip(sorted(groups[g]), trees[g][1]):
            steps = tuple(left + manifest.NODE + right for left, right in proof + up)
            out.setdefault((g, id_ if has else None, digest), []).append((steps, trees[g][0], root))
    return {k: sorted(v) for k, v in out.items()}


def found(spark, rows: list[tuple], run: int) -> dict:
    df = spark.createDataFrame([(*r, None) for r in rows], "group string, id long, digest string, claimed string")
    out: dict = {}
    for r in manifest.manifest(df, run).collect():
        out.setdefault((r["group"], r["id"], r["digest"]), []).append((tuple(r["proof"]), r["subroot"], r["root"]))
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("run, block", [(2, 8), (3, 9), (2, 1024)])
def test_trees_equal_brute_force(spark, monkeypatch, run, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    draw = random.Random(5)
    # One group holds most rows, some have a row each; ids are missing or repeated, and so are whole rows.
    sizes = {"de": 100, None: 17, "": 9, "fr": 1, "é": 2, "z": 8}
    rows = [(g, draw.choice([None, *range(-40, 400)]), sha(str(draw.random()))) for g, n in sizes.items() for _ in range(n)]
    rows += rows[:5]
    assert found(spark, rows, run) == expected(rows, run)


def test_tables_of_no_and_of_one_row(spark):
    assert found(spark, [], 2) == {}
    one = [("en", 3, sha("x"))]
    assert found(spark, one, 2) == expected(one, 2) == {("en", 3, sha("x")): [((), sha("x"), sha("x"))]}
    single = [("a", 1, sha("x")), ("b", 1, sha("y")), ("c", 1, sha("z"))]
    assert found(spark, single, 2) == expected(single, 2)


def test_a_changed_row_misses_the_root(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([(i, "s" if i % 3 else None, "en", i, "é" * i) for i in range(30)], schema)
    leaf, other = manifest.row_digest(*manifest.FIELDS), manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("id"), leaf.alias("digest"), F.when(F.col("doc_id") % 7 == 0, other).alias("claimed"))
    got = manifest.manifest(rows).withColumn("same", manifest.folded(F.coalesce("claimed", "digest"), "proof") == F.col("root")).collect()
    assert {r["id"]: r["same"] for r in got} == {i: i % 7 != 0 for i in range(30)}
    assert {r["id"]: r["digest"] for r in got}[3] == sha("1:3-2:en1:36:ééé")


def test_proofs_have_one_digest(spark):
    row = spark.range(1).select(manifest.siblings_digest(F.array(F.lit("ab*"), F.lit("*"), F.lit("*cd"))).alias("some"), manifest.siblings_digest(F.array().cast("array<string>")).alias("none")).first()
    assert tuple(row) == (sha("abcd"), sha(""))
