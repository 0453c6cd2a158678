"""Quality rules, the quality classifier and language-model scores. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clinlake.llm import lm_scoring, quality_classifier, quality_rules

SCHEMA = "doc_id long, text string"
WORDS = "the river runs past an old mill where children play and farmers rest after long days of work in summer".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(w + ("." if rng.random() < 0.1 else "") + ("\n" if rng.random() < 0.05 else "") for w in rng.choices(WORDS, k=n)) + "."


def junk(rng: random.Random, n: int) -> str:
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w + rng.choice(["$$$", "%%%", "***"]) for w in rng.choices(WORDS, k=n))
    if kind == 1:
        return " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=n))
    return " ".join([rng.choice(WORDS)] * n)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(inside),
    )


def test_counts_equal_plain_ones():
    rng = random.Random(1)
    texts = ["", " \n\n ", "a b c a b c a b", "x\nx\n x\nx y z", "é# <b> é# <b> é#", "\x1ca\x1d b\x85c"]
    texts += [" ".join(rng.choices(["a", "b", "ü", "\n", "c|d"], k=rng.randint(1, 60))) for _ in range(200)]
    for text in texts:
        assert quality_rules.measure(text.encode())[:5] == plain_counts(text), text


def test_accuracies_are_recovered():
    rng = np.random.default_rng(2)
    good = rng.random(50_000) < 0.7
    on_good, on_bad = np.array([0.05, 0.1, 0.02, 0.2]), np.array([0.5, 0.8, 0.4, 0.9])
    votes = np.where(rng.random((50_000, 4)) < np.where(good[:, None], on_good, on_bad), -1, 1)
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = quality_rules.estimate_accuracies(patterns, counts)
    assert abs(found.share - 0.7) < 0.03
    assert np.abs(found.bad_on_good - on_good).max() < 0.03 and np.abs(found.bad_on_bad - on_bad).max() < 0.04


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 120) if i % 4 else junk(rng, 120)) for i in range(200)] + [(900, None), (901, "short")]
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert {i for i, r in found.items() if r["kept"]} == {i for i in range(200) if i % 4}
    assert found[900]["base_failed"] and found[901]["base_failed"] and found[900]["n_words"] == 0


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(20, 300)) if i % 3 else junk(rng, rng.randint(20, 300))) for i in range(600)] + [(999, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = quality_classifier.classify_quality(table, labels).collect()
    held = [r for r in found if r["held_out"]]
    assert len(found) == 601 and 150 < len(held) < 250
    assert all(0 <= r["score"] <= 1 for r in found)
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in held if r["doc_id"] < 600]) > 0.97
    # Labels of held-out documents teach nothing.
    wrong = labels.withColumn("quality", quality_classifier.held_out().cast("int") * 0 + labels["quality"])
    wrong = wrong.where(~quality_classifier.held_out())
    again = {r["doc_id"]: r["score"] for r in quality_classifier.classify_quality(table, wrong).collect()}
    assert all(abs(again[r["doc_id"]] - r["score"]) < 1e-9 for r in found)


def test_density_is_the_normal_one():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)), rng.normal(2, 1, size=(300, 3))
    moments = [(len(v), v.sum(axis=0), v.T @ v) for v in (x, y)]
    model = quality_classifier.fit(*(np.array(part, float) for part in zip(*moments)), pooled=0, diagonal=0)
    logs = []
    for v in (x, y):
        cov, off = np.cov(v.T, bias=True), np.array([[0.3, -1, 0.5]]) - v.mean(axis=0)
        logs.append(np.log((len(v) + 1) / 802) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * (off @ np.linalg.inv(cov) @ off.T)[0, 0])
    assert abs(model.score(np.array([[0.3, -1, 0.5]]))[0] - 1 / (1 + np.exp(logs[0] - logs[1]))) < 1e-4


def test_one_class_of_labels_scores_everything_alike(spark):
    table = spark.createDataFrame([(i, "a few words") for i in range(9)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    assert {r["score"] for r in quality_classifier.classify_quality(table, labels).collect()} == {0.5}


def plain_losses(texts: list[str], corpus: list[str], model: list[str], size: int, prior: float) -> list[float]:
    split = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    counts = Counter(w for text in corpus for w in split(text))
    counts.update(w for text in TARGET for w in split(text))
    least = np.percentile([*counts.values()], 100 * (1 - size / len(counts))) if len(counts) > size else 0
    known = [w for w in counts if counts[w] > least]
    read = lambda text: [w if w in known else "?" for w in split(text)]
    pairs = lambda text: list(zip(["^", *read(text)], read(text)))
    seen = Counter(p for text in corpus for p in pairs(text))
    own, before, words = (Counter(x for text in model for x in f(text)) for f in (pairs, lambda t: (["^"] + read(t)) * bool(read(t)), read))
    found = []
    for text in texts:
        losses = []
        for a, b in pairs(text):
            alone = (words[b] + 1) / (words.total() + len(known) + 1)
            losses.append(-math.log(((own[a, b] if seen[a, b] > 1 else 0) + prior * alone) / (before[a] + prior)))
        found.append(sum(losses) / max(len(losses), 1))
    return found


TARGET = ["a b c a b", "", None, "B a c c", "x a b"]


@pytest.mark.parametrize("size, frequent", [(1000, 1000), (1000, 3), (4, 0)])
def test_losses_equal_counting_pairs(spark, size, frequent):
    rng = random.Random(6)
    corpus = [" ".join(rng.choices(["a", "B", "b", "c", "é", "dd", "x\ty"], k=rng.randint(0, 12))) for _ in range(40)] + TARGET
    table = spark.createDataFrame(list(enumerate(corpus)), SCHEMA).repartition(4)
    target = spark.createDataFrame(list(enumerate(TARGET)), SCHEMA)
    rows = sorted(lm_scoring.score_documents(table, target, size, 2.5, frequent).collect())
    assert [r["n_tokens"] for r in rows] == [len((t or "").split()) for t in corpus]
    assert [r["target_loss"] for r in rows] == pytest.approx(plain_losses(corpus, corpus, TARGET, size, 2.5))
    assert [r["corpus_loss"] for r in rows] == pytest.approx(plain_losses(corpus, corpus, corpus, size, 2.5))
    assert all(r["score"] == r["target_loss"] - r["corpus_loss"] for r in rows)


def test_scores_prefer_what_reads_like_the_target(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 80) if i % 2 else junk(rng, 80)) for i in range(100)] + [(500, None), (501, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    target = spark.createDataFrame([(i, prose(rng, 80)) for i in range(30)], SCHEMA)
    found = {r["doc_id"]: r["score"] for r in lm_scoring.score_documents(table, target).collect()}
    assert max(found[i] for i in range(1, 100, 2)) < 0 < min(found[i] for i in range(0, 100, 2)) or (
        np.mean([found[i] for i in range(1, 100, 2)]) < np.mean([found[i] for i in range(0, 100, 2)]) - 0.1
    )
    assert found[500] == found[501] == 0
