"""Language identification: the forward sum against all segmentations, and predictions on texts made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from halfstar.llm import language

PIECES = ["▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "ca"]


def segmentations(word: str):
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        parts, start = [], 0
        for i, cut in enumerate(cuts, 1):
            if cut:
                parts.append(word[start:i])
                start = i
        yield [*parts, word[start:]]


def test_forward_sum_and_expected_counts_equal_all_segmentations():
    vocabulary = language.Vocabulary(PIECES)
    rng = np.random.default_rng(1)
    probs = rng.random((vocabulary.absent + 1, 2))
    probs[vocabulary.absent] = 0
    words = ["▁abcab", "▁cabca", "▁bxbca"]
    ids = {p: i for i, p in enumerate(PIECES)}
    lattice = vocabulary.lattice(words)
    got = np.exp(language.log_marginals(lattice, probs))
    counts = np.zeros(len(probs))
    for w, word in enumerate(words):
        ways = [[ids.get(p, vocabulary.unknown if len(p) == 1 else vocabulary.absent) for p in parts] for parts in segmentations(word)]
        total = np.array([probs[way].prod(0) for way in ways])
        assert np.allclose(got[w], total.sum(0))
        for way, p in zip(ways, total[:, 0]):
            np.add.at(counts, way, p / total[:, 0].sum())
    assert np.allclose(language.expected_counts(lattice, probs[:, 0], np.ones(3)), counts)


def test_long_words_do_not_underflow():
    vocabulary = language.Vocabulary(PIECES)
    probs = np.full((vocabulary.absent + 1, 1), 1e-6)
    assert np.isfinite(language.log_marginals(vocabulary.lattice(["abc" * 5000]), probs)).all()


def test_odd_texts_have_a_defined_language(spark):
    rows = [(i, "xx", "bab abba bab") for i in range(5)] + [(i + 5, "yy", "cac ccaa cac") for i in range(5)]
    known = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(known, PIECES)
    texts = [None, "", "12 ½ ...", "BABBAB abba", "cacca " * 30_000, "cac", "cac"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("lang", F.lit("zz"))
    got = {r["id"]: (r["lang_pred"], r["score"]) for r in language.predict(docs, model, "id").collect()}
    assert [got[i][0] for i in range(7)] == ["und", "und", "und", "xx", "yy", "yy", "yy"]
    assert all(0 <= s <= 1 for _, s in got.values()) and got[5] == got[6]
    assert language.predict(docs.limit(0), model, "id").count() == 0
    untaught = language.fit(known.limit(0), PIECES)
    assert {r["lang_pred"] for r in language.predict(docs, untaught, "id").collect()} == {"und"}


def test_held_out_documents_are_identified(spark, data_root):
    found = language.identify_languages(spark, f"{data_root}/sf0.01", fit_rows=60)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    right = found.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97 and found.count() == 1000
