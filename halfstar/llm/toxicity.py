"""Toxicity of texts from character n-grams, so that misspelled words share what is known of the right ones.

A word is the bag of its character n-grams, each with a vector. A passage of
``PASSAGE`` words is the average of all its n-grams' vectors, which a linear softmax turns
into a probability. A text is as toxic as its worst passage, so a few insults count in a
long text as they do in a short one. Vectors and softmax are trained together, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import RowCache, bounded_sample, in_fold, read_table

WORDS = re.compile(r"[^\W_]+")
PASSAGE, GRAMS, BUCKET_BITS, WIDTH = 8, (3, 4, 5), 18, 8
BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
POWERS = np.cumprod(np.full(64, BASE))
THRESHOLD = 0.3


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of every word, and every word as a whole, the word's index and the gram's bucket."""
    marked = [f"<{w}>" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), sizes)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - start[owner]
    owners, hashes = [np.arange(len(marked))], [np.add.reduceat(codes * POWERS[place % len(POWERS)], start)]
    for n in (n for n in GRAMS if n <= len(codes)):
        run = codes[: len(codes) - n + 1]
        for i in range(1, n):
            run = run * BASE + codes[i : len(codes) - n + 1 + i]
        inside = owner[: len(run)] == owner[n - 1 :]
        owners.append(owner[: len(run)][inside])
        hashes.append(run[inside] + np.uint64(n))
    return np.concatenate(owners), ((np.concatenate(hashes) * SPREAD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start in texts of so many words laid end to end, and the first passage of each text."""
    each = -(-lengths // PASSAGE)
    first = np.cumsum(each) - each
    text = np.repeat(np.arange(len(lengths)), each)
    starts = (np.cumsum(lengths) - lengths)[text] + (np.arange(len(text)) - first[text]) * PASSAGE
    return starts, first


@dataclass
class ToxicityModel:
    """Per bucket, the part of the log odds that its vector adds; and the log odds of an average of nothing."""

    gram_odds: np.ndarray
    bias: float

    @functools.cached_property
    def words(self) -> RowCache:
        """The sums of words met so far; a Python worker keeps them from task to task."""
        return RowCache(self.word_sums, 2)

    def word_sums(self, words: list[str]) -> np.ndarray:
        owner, bucket = word_grams(words)
        return np.stack([np.bincount(owner, weights=self.gram_odds[bucket]), np.bincount(owner)], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        worst = np.zeros(len(texts))
        for i, text in enumerate(texts):
            words = WORDS.findall(text.lower()) if text else []
            # In parts of whole passages, so that a very long text needs little memory.
            for at in range(0, len(words), PASSAGE * 10_000):
                sums = self.words.look_up(words[at : at + PASSAGE * 10_000])
                sums = np.add.reduceat(sums, np.arange(0, len(sums), PASSAGE))
                part = (sums[:, 0] / sums[:, 1]).max()
                worst[i] = max(worst[i], part) if at else part
        return 1 / (1 + np.exp(-(worst + self.bias)))


def fit(texts: list[str], toxic: np.ndarray, steps: int = 100, rate: float = 1.0, decay: float = 0.01, seed: int = 10) -> ToxicityModel:
    """Train vectors and softmax together by gradient descent over all texts. Whole texts are averaged at first, then only worst passages.

    Grams of words in fewer than a hundredth of the texts (5 at least, 30 at most) keep a zero vector, and all vectors
    shrink a little at each step, which keeps single mislabelled texts from being learned by heart.
    """
    ids: dict[str, int] = {}
    found = [np.array([ids.setdefault(w, len(ids)) for w in WORDS.findall(t.lower())], dtype=np.int32) for t in texts]
    toxic = np.array([y for y, f in zip(toxic, found) if len(f)], dtype=float)
    found = [f for f in found if len(f)]
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 10.0 if toxic.sum() else -10.0)
    tokens, lengths = np.concatenate(found), np.array([len(f) for f in found])
    in_texts = np.bincount(np.concatenate([np.unique(f) for f in found]), minlength=len(ids))
    # N-grams are kept by parts of the vocabulary: all at once they would need many times the texts' memory.
    parts = [slice(i, i + 20_000) for i in range(0, len(ids), 20_000)]
    names, sizes, uses = list(ids), np.empty(len(ids)), np.zeros(1 << BUCKET_BITS)
    for part in parts:
        owner, bucket = word_grams(names[part])
        sizes[part] = np.bincount(owner)
        uses += np.bincount(bucket, weights=in_texts[part][owner], minlength=len(uses))
    known, kept = uses >= min(30, max(5, len(found) // 100)), []
    place = (np.cumsum(known) - 1).astype(np.int32)
    for part in parts:
        owner, bucket = word_grams(names[part])
        kept.append((owner[known[bucket]].astype(np.int32), place[bucket[known[bucket]]]))
    starts, first = passages(lengths)
    text_starts = np.cumsum(lengths) - lengths
    by_passage, by_text = (np.add.reduceat(sizes[tokens], s) for s in (starts, text_starts))
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (known.sum(), WIDTH)), rng.normal(0, 0.3, (WIDTH, 2)), np.zeros(2)]
    moving = [np.zeros_like(p) for p in params]
    scale = [0.0] * 3
    for step in range(1, steps + 1):
        vectors, softmax, bias = params
        side = softmax[:, 1] - softmax[:, 0]
        gram_odds = vectors @ side
        words = np.concatenate([np.bincount(owner, weights=gram_odds[bucket], minlength=len(in_texts[part])) for part, (owner, bucket) in zip(parts, kept)])
        if step <= steps // 4:
            at, until, total = text_starts, text_starts + lengths, by_text
            odds = np.add.reduceat(words[tokens], at) / total
        else:
            odds = np.add.reduceat(words[tokens], starts) / by_passage
            top = np.flatnonzero(odds == np.repeat(np.maximum.reduceat(odds, first), np.diff(np.append(first, len(odds)))))
            worst = top[np.searchsorted(top, first)]
            at, total, odds = starts[worst], by_passage[worst], odds[worst]
            until = np.minimum(at + PASSAGE, text_starts + lengths)
        error = (1 / (1 + np.exp(-(odds + bias[1] - bias[0]))) - toxic) / len(toxic)
        span = until - at
        used = tokens[np.repeat(at - np.cumsum(span) + span, span) + np.arange(span.sum())]
        weight = np.bincount(used, weights=np.repeat(error / total, span), minlength=len(ids))
        grams = sum(np.bincount(bucket, weights=weight[part][owner], minlength=len(vectors)) for part, (owner, bucket) in zip(parts, kept))
        pull = vectors.T @ grams
        slopes = [np.outer(grams, side), np.stack([-pull, pull], axis=1), np.array([-error.sum(), error.sum()])]
        for i, (p, g, m) in enumerate(zip(params, slopes, moving)):
            scale[i] = max(scale[i], np.abs(g).max())
            m += 0.2 * (g / scale[i] - m)
            p -= rate * m + (decay * p if i == 0 else 0)
    vectors, softmax, bias = params
    odds = np.zeros(1 << BUCKET_BITS)
    odds[known] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(odds, float(bias[1] - bias[0]))


def predict(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``: the probability that its worst passage is toxic. Null, empty and wordless texts have the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(shared.value.scores(batch["text"].to_pylist()))], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at).to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, chars: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels of about ``rows`` labelled documents of at most ``chars`` characters."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").withColumn("all", F.lit(1))
    sample = bounded_sample(labels, "all", "doc_id", rows, seed=7)
    found = docs.select("doc_id", "text").where(F.char_length("text") <= chars).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return found["text"].to_pylist(), found["toxic"].to_numpy()


def trained_on(docs: DataFrame, labels: DataFrame, rows: int = 5000, chars: int = 50_000) -> ToxicityModel:
    """A model of the labels, but for those of documents held out for measuring it."""
    return fit(*labelled_sample(docs, labels.where(~in_fold("doc_id", 4, 2)), rows, chars))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` marks a quarter of them whose labels the model hasn't seen."""
    docs = read_table(spark, data_dir, "documents")
    scored = predict(docs, trained_on(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
