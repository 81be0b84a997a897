"""Near and exact duplicates against brute force over small tables made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm import exact_duplicates, fuse_filter, near_duplicates
from halfstar.llm.components import connected_components


def brute_components(texts: dict, words: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    up = {i: i for i in sets}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                up[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.fixture(scope="module")
def families():
    """Made-up texts: large families whose members are only partly similar to each other, copies and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(3):
        base = rng.choices(words, k=120)
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 6, 9, 12, 20])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "One ", "a b", "A  B", "x" * 50_000, "y " * 20_000, "y " * 30_000]
    rng.shuffle(texts)
    return {i * 3 + 1: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("words", [2, 5])
def test_components_equal_brute_force(spark, families, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2500)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in families.items()], "doc_id long, text string, component string")
    got = near_duplicates.near_duplicates(docs, words=words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(families, words)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_buckets_with_equal_members_count_once(spark):
    buckets = {1: [5, 7], 2: [7, 5], 3: [5, 8], 4: [5, 7, 8], 5: [9], 6: [5, 5, 7], 7: [5, 7, 7], 8: [8, 7, 5]}
    entries = spark.createDataFrame([(i, b) for b, ids in buckets.items() for i in ids], "id long, bucket long")
    got = {tuple(r) for r in near_duplicates.shared_buckets(entries).collect()}
    assert got == {(1, 5, 2), (3, 5, 2), (4, 5, 3), (6, 5, 3), (7, 5, 3)}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect())
    assert [g for g in got if g[0]] == [(7, 7), (7, 7), (9, 7)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_dropped_and_kept_on_their_own(spark):
    text, close, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 100), ("a", 98), ("b", 50)))
    rows = [(9, text), (1, close), (9, other), (5, text.upper()), (5, "five"), (None, text + " more"), (None, "none"), (9, other), (None, "none"), (1, close)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r["text"] for r in got.collect()) == sorted([close, other, "five", "none"])


def test_the_whole_pipeline_drops_copies_and_encodes_the_rest(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    copies = docs.where("n_chars > 400").withColumn("doc_id", docs.doc_id + 10_000_000)
    near = copies.selectExpr("doc_id + 10000000 as doc_id", "concat(text, ' end') as text", "lang", "source", "n_chars")
    docs.union(copies).unionByName(near).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "ids", "n_tokens"]
    # Toxicity is judged first and may tell a text from its near copy, but never do two of a family stay.
    ids = {r["doc_id"] for r in got.select("doc_id").collect()}
    assert len(ids) > 50 and len({i % 10_000_000 for i in ids}) == len(ids)


def test_connected_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (3, 2)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("n", [0, 1, 2, 5, 100, 30_000])
def test_fuse_filter_finds_all_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 2**62, n).astype(np.uint64) * np.uint64(2)
    built = fuse_filter.build(np.concatenate([keys, keys]))
    assert built[0] == n and fuse_filter.may_contain(keys, *built).all()
    others = rng.integers(0, 2**62, 20_000).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    assert fuse_filter.may_contain(others, *built).mean() < 0.01


def test_exact_copies_equal_brute_force(spark):
    texts = [None, "", " \n", "a b", "ab", "a\tb ", "a b", "b", "b", "c" * 40_000, "C", "ab"] * 4 + ["late", "la te"]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    groups = defaultdict(list)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for i, t, _ in rows:
        groups[bare(t)].append((-len(t or ""), i))
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[bare(texts[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(group)[1], len(group), r["doc_id"] == min(group)[1])
    kept = exact_duplicates.without_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_a_batch_much_larger_than_its_snapshot_is_screened_in_parts(spark, monkeypatch):
    screen = exact_duplicates._screen

    def screen_few(new, filters):
        assert len(new) < 800, "too many digests at once"
        return screen(new, filters)

    monkeypatch.setattr(exact_duplicates, "KEYS_PER_FILTER", 500)
    monkeypatch.setattr(exact_duplicates, "_screen", screen_few)
    table = lambda start, end: exact_duplicates.with_digest(spark.range(start, end).selectExpr("id", "concat('text ', id % 6000) as text"), "id", "text")
    snapshot = exact_duplicates.Snapshot.of(table(0, 20))
    got = exact_duplicates.duplicate_groups(table(6010, 11_000), snapshot).collect()
    assert len(got) == 4990
    assert sorted(r["keep"]["id"] for r in got if r["n"] == 2) == list(range(10, 20))
