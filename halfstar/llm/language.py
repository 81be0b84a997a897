"""Language identification by piece unigrams, summed over all segmentations.

The vocabulary of pieces is fixed and public. For each language the model
holds one probability per piece. The probability of a word is the sum, over
every way to cut it into pieces, of the product of the pieces' probabilities;
a forward pass over the word's positions computes it. A text's likelihood is the
product over its words, and the language with the highest one is predicted.

The piece probabilities come from expectation maximisation: expected piece
counts over all segmentations are summed by Spark over a bounded sample of
labelled texts.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import RowCache, bounded_sample, in_fold, read_table, tokenizer_file
from halfstar.session import materialize

WORDS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
UNDETERMINED = "und"
# Words are learned from in parts of at most this many letters, which keeps their probabilities within a double's range.
FIT_LETTERS = 24
WORDS_AT_ONCE = 100_000
# The share of probability spread evenly over all pieces, so that no piece is impossible.
SMOOTHING = 0.01
HASH_BASE, HASH_SPREAD, FILTER_BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), 20


class Vocabulary:
    """Lower-case pieces by text; two more ids stand for a letter outside it and for no piece at all.

    Pieces are found by a 64-bit hash of their letters, for all words of one length at once.
    """

    def __init__(self, pieces: list[str]):
        texts = list(dict.fromkeys(p.lower() for p in pieces if p))
        self.longest = max(map(len, texts), default=1)
        self.unknown, self.absent = len(texts), len(texts) + 1
        hashes = np.array([piece_hash(p) for p in texts], dtype=np.uint64)
        self.ids = np.argsort(hashes)
        self.hashes = hashes[self.ids]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[filter_slot(hashes)] = True

    def lattice(self, words: list[str]) -> np.ndarray:
        """For words of one length: the id of the piece of m + 1 letters that ends at letter j, at [j, m, word]."""
        n = len(words[0])
        codes = np.array(words, dtype=f"U{n}").view(np.uint32).reshape(len(words), n).T.astype(np.uint64) + np.uint64(1)
        out = np.full((n, min(n, self.longest), len(words)), self.absent, dtype=np.int32)
        out[:, 0] = self.unknown
        spans = np.zeros((n + 1, len(words)), dtype=np.uint64)
        for m in range(out.shape[1]):
            spans = spans[:-1] * HASH_BASE + codes[m:]
            j, w = np.nonzero(self.maybe[filter_slot(spans)])
            found = spans[j, w]
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            same = self.hashes[at] == found
            out[j[same] + m, m, w[same]] = self.ids[at[same]]
        return out


def piece_hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(HASH_BASE) + ord(c) + 1) % (1 << 64)
    return h


def filter_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_SPREAD) >> np.uint64(64 - FILTER_BITS)


def read_pieces(path: str) -> list[str]:
    """The texts of a piece model's ordinary pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    kept = (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [model.id_to_piece(i) for i in kept]


def log_marginals(lattice: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations. probs: by piece and language.

    The forward sums of the last positions are kept relative to the newest, so long words do not underflow.
    """
    n, longest, words = lattice.shape
    before = np.zeros((longest, words, probs.shape[1]))
    before[0] = 1
    total = np.zeros(before.shape[1:])
    for j in range(n):
        k = min(j + 1, longest)
        here = np.einsum("kwl,kwl->wl", before[:k], probs[lattice[j, :k]])
        total += np.log(here)
        before[1:] = before[:-1] / here
        before[0] = 1
    return total


def expected_counts(lattice: np.ndarray, probs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is used, summed over all segmentations of words that occur ``times`` times."""
    n, longest, words = lattice.shape
    arcs = probs[lattice]
    forward, backward = np.zeros((n + 1, words)), np.zeros((n + 1, words))
    forward[0] = backward[n] = 1
    for j in range(n):
        for m in range(min(j + 1, longest)):
            forward[j + 1] += forward[j - m] * arcs[j, m]
    for i in range(n - 1, -1, -1):
        for m in range(min(n - i, longest)):
            backward[i] += arcs[i + m, m] * backward[i + m + 1]
    out = np.zeros(len(probs))
    for j in range(n):
        for m in range(min(j + 1, longest)):
            use = forward[j - m] * arcs[j, m] * backward[j + 1] * times / forward[n]
            out += np.bincount(lattice[j, m], weights=use, minlength=len(probs))
    return out


def by_length(words: list[str]) -> dict[int, list[int]]:
    out = defaultdict(list)
    for i, w in enumerate(words):
        out[len(w)].append(i)
    return out


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    probs: np.ndarray

    @functools.cached_property
    def words(self) -> RowCache:
        """The scores of words met so far; a Python worker keeps them from task to task."""
        return RowCache(self.word_scores, len(self.languages) + 1)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word its log probability in every language, then 1 if it has a letter."""
        out = np.zeros((len(words), len(self.languages) + 1))
        marked = [WORD_START + w for w in words]
        for places in by_length(marked).values():
            for at in range(0, len(places), 20_000):
                part = places[at : at + 20_000]
                out[part, :-1] = log_marginals(self.vocabulary.lattice([marked[i] for i in part]), self.probs)
        out[:, -1] = [any(map(str.isalpha, w)) for w in words]
        return out * out[:, -1:]

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """The sums of ``word_scores`` over each text. Many texts' words are looked up at once, a very long text's in parts."""
        total = np.zeros((len(texts), len(self.languages) + 1))
        words, owners, starts = [], [], []

        def add_up():
            if words:
                np.add.at(total, owners, np.add.reduceat(self.words.look_up(words), starts))
            for waiting in (words, owners, starts):
                waiting.clear()

        for i, text in enumerate(texts):
            found = WORDS.findall(text.lower()) if text else []
            for at in range(0, len(found), WORDS_AT_ONCE):
                owners.append(i)
                starts.append(len(words))
                words += found[at : at + WORDS_AT_ONCE]
                if len(words) >= WORDS_AT_ONCE:
                    add_up()
        add_up()
        return total


def fit(labelled: DataFrame, pieces: list[str], rounds: int = 2) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` of all rows of ``labelled``, which should be a bounded sample."""
    vocabulary = Vocabulary(pieces)
    labelled = materialize(labelled.select("lang", "text").where("lang is not null and text is not null"))
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    probs = np.full((vocabulary.absent + 1, len(languages)), 1 / (vocabulary.absent + 1))
    probs[vocabulary.absent] = 0
    for _ in range(rounds if languages else 0):
        counts = np.zeros_like(probs)
        for r in labelled.mapInArrow(_counter(vocabulary, languages, probs), "lang int, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[r.piece, r.lang] = r.n
        probs = (1 - SMOOTHING) * counts / np.maximum(counts.sum(0), 1e-9) + SMOOTHING / len(counts)
        probs[vocabulary.absent] = 0
    return LanguageModel(vocabulary, languages, probs)


def _counter(vocabulary: Vocabulary, languages: list[str], probs: np.ndarray):
    """A task that sums expected piece counts by language over its rows."""

    def count(batches):
        seen = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                seen[lang].update(WORDS.findall(text.lower()))
        for lang, words in seen.items():
            k, parts = languages.index(lang), Counter()
            for w, n in words.items():
                marked = WORD_START + w
                for at in range(0, len(marked), FIT_LETTERS):
                    parts[marked[at : at + FIT_LETTERS]] += n
            texts, times, total = list(parts), np.array(list(parts.values()), dtype=float), 0
            for places in by_length(texts).values():
                total = total + expected_counts(vocabulary.lattice([texts[i] for i in places]), probs[:, k], times[places])
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(np.full(len(used), k), pa.int32()), "piece": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    return count


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score``, the language's posterior probability.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if the model has seen no language. Texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        names = [*known.languages, UNDETERMINED]
        for batch in batches:
            best, score = [], []
            for total in known.text_scores(batch["text"].to_pylist()) if known.languages else np.zeros((len(batch), 1)):
                if total[-1]:
                    odds = np.exp(total[:-1] - total[:-1].max())
                    best.append(int(odds.argmax()))
                    score.append(float(odds.max() / odds.sum()))
                else:
                    best.append(len(names) - 1)
                    score.append(0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([names[i] for i in best], pa.string()), pa.array(score, pa.float64())], names=[id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def identify_languages(spark: SparkSession, data_dir: str, fit_rows: int = 1500, tokenizers: str | None = None) -> DataFrame:
    """The predicted language of every document.

    The model learns from about ``fit_rows`` documents of each language, drawn
    from two thirds of the labelled ones; ``held_out`` marks the other third.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    known = docs.where(~held_out & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model", tokenizers))
    model = fit(bounded_sample(known, "lang", "doc_id", fit_rows, seed=11), pieces)
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
