"""Document scores by cross-entropy difference.

Two models of word pairs, with the same order, smoothing and vocabulary, are
counted: one on target texts that are like what is wanted, one on the whole
corpus. A document's score is the mean difference of its words' losses under the
two; the lower it is, the more the document reads like the target.

Pairs are counted in a table that grows with the corpus. The documents' pairs
meet their counts in a join, except for the most frequent ones, a bounded
number: these make up much of all text, and are looked up in memory.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import checkpointed, map_batches, texts, with_columns

LONG, DOUBLE = T.LongType(), T.DoubleType()
MODELS = ("target", "corpus")
# Texts that are split into words together, and texts whose pairs are in memory together.
PART = 500
AT_ONCE = 1000


def _number(word: bytes) -> int:
    """63 bits of a word's hash; 0 stands before the first word of a text."""
    return xxhash.xxh3_64_intdigest(word) >> 1 or 1


@dataclass
class Vocabulary:
    """The words that both models know, by number, and what the models need of each.

    Words have indexes in the order of ``numbers``; the last index is for all
    other words. ``context`` and ``alone`` have a row per model.
    """

    numbers: np.ndarray
    context: np.ndarray
    alone: np.ndarray


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def count_words(documents: DataFrame) -> DataFrame:
    """How often all texts hold each word: ``word``, its number, and ``n``."""

    def work(batch: pa.RecordBatch) -> dict:
        total: Counter[bytes] = Counter()
        for words in map(_words, texts(batch)):
            total.update(words)
            total[b""] += bool(words)
        return {"word": [_number(w) if w else 0 for w in total], "n": list(total.values())}

    schema = T.StructType([T.StructField("word", LONG), T.StructField("n", LONG)])
    return map_batches(documents.select("text"), work, schema)


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """The rows seen more often than the others, ``size`` at most; equally frequent ones are all in or all out."""
    rows = counts.count()
    if rows <= size:
        return counts
    seen = F.col("target") + F.col("corpus")
    return counts.where(seen > counts.agg(F.percentile(seen, 1 - size / rows)).first()[0])


def make_vocabulary(documents: DataFrame, target: DataFrame, size: int, prior: float) -> Vocabulary:
    """The most frequent words and their counts under both models."""
    counts = checkpointed(_both(count_words(documents), count_words(target), "word"))
    totals = counts.where("word <> 0").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MODELS]).first()
    top = most_frequent(counts.where("word <> 0"), size).unionByName(counts.where("word = 0")).toArrow().sort_by("word")
    numbers, rows = top["word"].to_numpy(), []
    for model in MODELS:
        own = top[model].to_numpy().astype(float)
        others = totals[model] - own[numbers != 0].sum()
        own = np.append(own, others)
        # Every word of the vocabulary, and all others together, count once more than they were seen.
        followers = len(own) - int((numbers == 0).sum())
        rows.append((np.log(own + prior), prior * (own + 1) / (totals[model] + followers)))
    context, alone = (np.stack(part) for part in zip(*rows))
    return Vocabulary(numbers, context, alone)


def _both(corpus: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The counts ``n`` of two tables side by side."""
    none = F.lit(0).cast("long")
    usual = corpus.select(key, none.alias("target"), F.col("n").alias("corpus"))
    wanted = target.select(key, F.col("n").alias("target"), none.alias("corpus"))
    return usual.unionByName(wanted).groupBy(key).agg(*[F.sum(m).alias(m) for m in MODELS])


def _indexes(words: list[list[bytes]], vocabulary: Vocabulary) -> np.ndarray:
    """The index of every word; each distinct word is looked up once."""
    places = {word: place for place, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    numbers = np.fromiter((_number(w) if w else 0 for w in places), np.int64, len(places))
    indexes = np.searchsorted(vocabulary.numbers, numbers)
    indexes[np.append(vocabulary.numbers, -1)[indexes] != numbers] = len(vocabulary.numbers)
    return indexes[np.fromiter(map(places.__getitem__, chain.from_iterable(words)), np.int64)]


def _pairs(data: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in a row, each with the one before it, and how many every text has."""
    sizes, after = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # Word objects take many times their text's memory, so few texts are split at once.
    for at in range(0, len(data), PART):
        words = [_words(text) for text in data[at : at + PART]]
        sizes.append(np.array([len(w) for w in words], np.int64))
        after.append(_indexes(words, vocabulary))
    sizes, after = np.concatenate(sizes), np.concatenate(after)
    before = np.roll(after, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = _indexes([[b""]], vocabulary)[0]
    return before, after, sizes


def count_pairs(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """How often all texts hold each pair of words: ``pair``, their indexes in one number, and ``n``."""

    def work(batch: pa.RecordBatch) -> dict:
        before, after, _ = _pairs(texts(batch), vocabulary.value)
        pairs, counts = np.unique(before << 32 | after, return_counts=True)
        return {"pair": pa.array(pairs), "n": pa.array(counts)}

    schema = T.StructType([T.StructField("pair", LONG), T.StructField("n", LONG)])
    return map_batches(documents.select("text"), work, schema, AT_ONCE)


def pair_gains(documents: DataFrame, target: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """How much less is lost on a pair's second word, in nats, for having seen the pair: ``pair``, the counts, and the gain per model.

    A pair that was seen once counts as unseen: any text has seen its own. Most
    pairs are such, and they are never stored.
    """
    counts = _both(count_pairs(documents, vocabulary), count_pairs(target, vocabulary), "pair").where("corpus > 1")

    def work(batch: pa.RecordBatch) -> dict:
        pair, alone = batch.column("pair").to_numpy(), vocabulary.value.alone
        gains = {f"{m}_gain": np.log1p(batch.column(m).to_numpy() / alone[i, pair & 0xFFFFFFFF]) for i, m in enumerate(MODELS)}
        return {name: batch.column(name) for name in batch.schema.names} | gains

    schema = with_columns(counts, **{f"{m}_gain": DOUBLE for m in MODELS})
    return checkpointed(map_batches(counts, work, schema))


def score_documents(
    documents: DataFrame, target: DataFrame, vocabulary: int = 500_000, prior: float = 10.0, frequent: int = 500_000
) -> DataFrame:
    """Score every document by its cross-entropy difference to the texts of ``target``.

    Words are runs of anything but white space, A-Z in lower case. Both models
    know the most frequent words, ``vocabulary`` at most; all others count as one
    more word. What followed a word is trusted as if its followers' own frequencies
    had been seen ``prior`` times after it. ``target`` is part of the corpus.

    Returns one row per row of ``documents``: ``doc_id``, ``n_tokens`` (words),
    ``target_loss`` and ``corpus_loss`` (nats per word under either model) and
    ``score``, their difference: negative for texts that are more like the
    target than the corpus is.

    Null and empty texts have no words and score 0. An empty target gives every
    word the same target loss; an empty table gives an empty result. Repeated
    rows count each time. Other columns are ignored. The gains of the
    ``frequent`` most frequent pairs are held in memory.
    """
    context = documents.sparkSession.sparkContext
    words = context.broadcast(make_vocabulary(documents, target, vocabulary, prior))
    counts, gain = pair_gains(documents, target, words), [f"{m}_gain" for m in MODELS]
    gains = counts.select("pair", *gain)
    top = most_frequent(counts, frequent).select("pair", *gain).toArrow().sort_by("pair")
    known = context.broadcast((top["pair"].to_numpy(), np.stack([top[name].to_numpy() for name in gain])))

    def work(batch: pa.RecordBatch) -> dict:
        """One row per document with its losses as far as known here, and one per other pair, whose gain is to be joined."""
        (pairs, gained), known_words = known.value, words.value
        before, after, sizes = _pairs(texts(batch), known_words)
        pair, at = before << 32 | after, np.repeat(np.arange(len(sizes)), sizes)
        place = np.searchsorted(pairs, pair)
        hit = np.append(pairs, -1)[place] == pair
        losses = []
        for i in range(len(MODELS)):
            loss = known_words.context[i, before] - np.log(known_words.alone[i, after])
            loss[hit] -= gained[i, place[hit]]
            losses.append(np.bincount(at, loss, len(sizes)))
        rows, rest = batch.column("row").to_numpy(), np.flatnonzero(~hit)
        none = pa.nulls(len(rest))
        with_none = lambda values: pa.concat_arrays([values, none.cast(values.type)])
        return {
            "row": np.concatenate([rows, rows[at[rest]]]),
            # No pair has a negative number, so the documents' own rows meet nothing, and they spread over the join.
            "pair": np.concatenate([~rows, pair[rest]]),
            "doc_id": with_none(batch.column("doc_id")), "n_tokens": with_none(pa.array(sizes)),
        } | {f"{m}_loss": with_none(pa.array(loss)) for m, loss in zip(MODELS, losses)}

    names = [f"{m}_loss" for m in MODELS]
    schema = T.StructType([
        T.StructField("row", LONG), T.StructField("pair", LONG), documents.schema["doc_id"], T.StructField("n_tokens", LONG),
        *[T.StructField(name, DOUBLE) for name in names],
    ])
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = map_batches(rows, work, schema, AT_ONCE).join(gains, "pair", "left")
    sums = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), *[
        (F.sum(f"{m}_loss") - F.coalesce(F.sum(f"{m}_gain"), F.lit(0.0))).alias(f"{m}_loss") for m in MODELS
    ])
    mean = {name: F.col(name) / F.greatest("n_tokens", F.lit(1)) for name in names}
    return sums.withColumns(mean).select("doc_id", "n_tokens", *names, (F.col("target_loss") - F.col("corpus_loss")).alias("score"))
