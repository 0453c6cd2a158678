"""Weakly supervised quality filtering.

Each rule looks at one property of a text and votes good, bad, or abstains.
No rule has the last word: expectation-maximisation estimates how accurate each
rule's votes are from how the rules agree over the whole corpus, and a document is
judged by the posterior probability that it is good. Since only the number of
documents per pattern of votes matters, the estimate needs one small table, of
at most three to the power of the number of rules, however large the corpus is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import checkpointed, map_batches, texts

LONG = T.LongType()
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_letters", "n_marks", "n_echoes", "n_ended_lines",
    "n_other_chars", "n_odd_ends",
)
# By byte value: white space, and what a word of running text ends in.
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_USUAL_END = np.array([c >= 0x80 or chr(c).isalnum() or chr(c) in ".,;:!?'\")]" for c in range(256)])


def measure(text: bytes) -> tuple[int, ...]:
    """Count what the rules look at, in the order of ``MEASURES``.

    Words and lines first: words, their code points, characters of
    ``[#*$%&|<>]``, lines equal to an earlier one, words in three-word runs that
    the text holds twice or more. Then lines with words, capitals and letters
    (A-Z, a-z), exclamation and question marks, words equal to the one before,
    lines that end a sentence, other ASCII characters in words, and words that end in
    something other than a letter, digit or punctuation mark.
    """
    words = text.split()
    data = np.frombuffer(text, np.uint8)
    counts = np.bincount(data, minlength=256)
    odd_ends = np.flatnonzero(~(_SPACE | _USUAL_END)[data])
    after = np.append(data, 32)[odd_ends + 1]
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    runs = list(zip(words, words[1:], words[2:]))
    seen = Counter(runs)
    repeated, covered = 0, 0
    if len(seen) < len(runs):
        for at, run in enumerate(runs):
            if seen[run] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    capitals = int(counts[65:91].sum())
    return (
        len(words),
        # Code points start at any byte but 0x80 to 0xBF.
        int(counts.sum() - counts[0x80:0xC0].sum() - counts[9:14].sum() - counts[32]),
        int(counts[list(b"#*$%&|<>")].sum()),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        capitals,
        capitals + int(counts[97:123].sum()),
        int(counts[33] + counts[63]),
        sum(map(eq, words, words[1:])),
        sum(line.rstrip().endswith((b".", b"!", b"?", b":", b'"')) for line in lines),
        int(counts[:128].sum() - counts[9:14].sum() - counts[32] - counts[65:91].sum() - counts[97:123].sum()),
        int(_SPACE[after].sum()),
    )


def measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``MEASURES`` for every whole text."""

    def work(batch: pa.RecordBatch) -> dict:
        counted = np.array([measure(t) for t in texts(batch)], np.int64)
        return {"doc_id": batch.column("doc_id")} | {name: counted[:, i] for i, name in enumerate(MEASURES)}

    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(name, LONG) for name in MEASURES)])
    return map_batches(documents.select("doc_id", "text"), work, schema)


def _share(part: str, whole: str, good: float, bad: float) -> Column:
    """Vote good up to one share, bad from another, and abstain between them or without data."""
    share = F.col(part) / F.when(F.col(whole) > 0, F.col(whole))
    return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes from the measures: 1 good, -1 bad, 0 no opinion."""
    length = F.col("word_chars") / F.when(F.col("n_words") > 0, F.col("n_words"))
    ended = F.col("n_ended_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines"))
    return {
        "words_end_in_text": _share("n_odd_ends", "n_words", 0.05, 0.2),
        "few_other_characters": _share("n_other_chars", "word_chars", 0.1, 0.2),
        "few_symbols": _share("n_symbols", "n_words", 0.02, 0.1),
        "little_repetition": _share("n_repeat_words", "n_words", 0.1, 0.3),
        "few_repeated_lines": _share("n_dup_lines", "n_lines", 0.1, 0.3),
        "few_capitals": _share("n_capitals", "n_letters", 0.12, 0.3),
        "few_marks": _share("n_marks", "n_words", 0.05, 0.25),
        "few_echoes": _share("n_echoes", "n_words", 0.02, 0.1),
        "usual_word_length": F.when(length.between(3.5, 9), 1).when(length.between(2.5, 12), 0).when(length.isNotNull(), -1).otherwise(0),
        "lines_end_sentences": F.when(ended >= 0.7, 1).when(ended <= 0.3, -1).otherwise(0),
    }


@dataclass
class Accuracies:
    """The share of good documents, and how often each rule votes bad on good and on bad ones, when it votes."""

    share: float
    bad_on_good: np.ndarray
    bad_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Log odds of a good document: at first, and what each rule's good and bad vote add."""
        good_vote = np.log((1 - self.bad_on_good) / (1 - self.bad_on_bad))
        return float(np.log(self.share / (1 - self.share))), good_vote, np.log(self.bad_on_good / self.bad_on_bad)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        first, good_vote, bad_vote = self.weights()
        return 1 / (1 + np.exp(-(first + (votes > 0) @ good_vote + (votes < 0) @ bad_vote)))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, steps: int = 500) -> Accuracies:
    """Estimate by expectation-maximisation, without any labels.

    ``votes`` has one row per pattern of votes and ``counts`` its documents. A
    rule is judged apart on good and on bad documents, because most rules know
    one kind of bad text only: they miss the other kinds, yet are seldom wrong
    when they vote bad. No rule may vote bad more often on good documents than
    on bad ones, so that "good" can't trade places with "bad".
    """
    rules = votes.shape[1]
    found = Accuracies(0.8, np.full(rules, 0.05), np.full(rules, 0.4))
    for _ in range(steps):
        good = found.posterior(votes)
        rates = []
        # One vote in twenty is added to each rate as bad, so few votes prove little.
        for weight in (good * counts, (1 - good) * counts):
            cast = (votes != 0).T @ weight
            rates.append(((votes < 0).T @ weight + 0.05) / (cast + 1))
        share = float(np.clip((good @ counts) / counts.sum(), 0.001, 0.999))
        on_bad = np.clip(np.maximum(rates[1], rates[0]), 1e-6, 1 - 1e-6)
        new = Accuracies(share, np.clip(rates[0], 1e-6, 1 - 1e-6), on_bad)
        moved = max(abs(new.share - found.share), np.abs(new.bad_on_good - found.bad_on_good).max(), np.abs(on_bad - found.bad_on_bad).max())
        found = new
        if moved < 1e-9:
            break
    return found


def judge_quality(
    documents: DataFrame, rules: dict[str, Column] | None = None, min_words: int = 50, max_repeated: float = 50
) -> DataFrame:
    """Judge every document by the posterior probability that it is good.

    Returns one row per row of ``documents``: ``doc_id``, the counts of
    ``MEASURES``, ``base_failed`` (fewer than ``min_words`` words, or over
    ``max_repeated`` percent of them in repeated runs), ``quality`` (the
    posterior) and ``kept``: base passed and a posterior of a half or more.

    A null text is empty: it has no words, so it fails the base. Other columns
    are ignored; an empty table gives no rows.
    """
    rules = rules or default_rules()
    names = list(rules)
    judged = checkpointed(measures(documents).withColumn("votes", F.array(*[rules[n].cast("int") for n in names])))
    # At most 3 ** len(rules) patterns.
    patterns = judged.groupBy("votes").count().collect()
    votes = np.array([p["votes"] for p in patterns], int).reshape(-1, len(names))
    counts = np.array([p["count"] for p in patterns], float)
    first, good_vote, bad_vote = estimate_accuracies(votes, counts).weights() if patterns else (0.0, *np.zeros((2, len(names))))
    odds = F.lit(first)
    for i in range(len(names)):
        vote = F.get("votes", F.lit(i))
        odds = odds + F.when(vote > 0, float(good_vote[i])).when(vote < 0, float(bad_vote[i])).otherwise(0.0)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop("votes")
    )
