"""Source mixing and toxicity."""

from __future__ import annotations

import numpy as np
import pytest

from halfstar.llm import mixing, toxicity


def level_targets(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Share the total by weight, capping and sharing again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_mix_meets_its_targets(spark):
    # Source b is tiny, é sorts after z, one source is null and one has no words.
    counts = {"a": 900, "b": 4, "z": 500, "é": 700, None: 300, "empty": 3}
    rows = [(i, source, " w" * (0 if source == "empty" else 5 + i % 9), 1) for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    rows += [(99_999, "a", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    sizes = {s: sum(len((t or "").split()) for _, x, t, _ in rows if x == s) for s in counts}
    plan = {r["of"]: r for r in mixing.mix_plan(mixing.measured(docs, "doc_id", "text", "source")).df.collect()}
    want = level_targets(sizes)
    assert {s: r["target"] for s, r in plan.items()} == pytest.approx(want)
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    taken = {s: 0 for s in counts}
    times = {}
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    assert taken == pytest.approx(want, rel=0.03, abs=20) and max(times.values()) <= 3
    assert mixing.mixed_rows(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    """Trained on made-up texts in which some nonsense words stand for insults."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(400)]
    texts, toxic = [], []
    for i in range(900):
        text = list(rng.choice(words, 120))
        if i % 5 == 0:
            for _ in range(3):
                text[rng.integers(120)] = rng.choice(["grumbkopf", "zwickblex"])
        texts.append(" ".join(text))
        toxic.append(i % 5 == 0)
    return toxicity.fit(texts, np.array(toxic)), words


def test_insults_count_in_long_texts_and_misspelled(spark, model):
    known, words = model
    plain = " ".join(words)
    texts = [plain, f"{plain} grumbkopf {plain}", "grumbkopff " + plain, f"{plain * 40} zwickblex", None, "", "... 12", plain]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    score = {r["doc_id"]: r["score"] for r in toxicity.predict(docs, known).collect()}
    assert all(score[i] >= toxicity.THRESHOLD for i in (1, 2, 3))
    assert all(score[i] < toxicity.THRESHOLD for i in (0, 4, 5, 6, 7)) and score[0] == score[7]
    kept = toxicity.without_toxic(docs, known)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5, 6, 7]


def test_labels_of_one_kind_or_none_give_a_constant(spark):
    assert toxicity.fit([], np.array([])).scores(["a"])[0] < toxicity.THRESHOLD
    assert toxicity.fit(["a", "b"], np.array([1, 1])).scores(["a"])[0] > toxicity.THRESHOLD
