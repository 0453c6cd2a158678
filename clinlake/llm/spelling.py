"""Spelling variants of words, found through the nodes of two tries.

All words form a trie of their beginnings and one of their endings, whose nodes
are numbered. A word with one position left out is then a pair of integers: the
node before the gap and the node after it. Two words of one length that share
such a pair differ in that position alone. A word that lacks the position
altogether has the same pair without a gap. So neighbours at one inserted,
deleted or replaced character meet by integers, exactly and without comparing
texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import checkpointed, map_batches, texts

LONG, TEXT = T.LongType(), T.StringType()
LETTERS = r"[A-Za-zÀ-ÿ]"
# Nodes up to this depth are numbered by their characters, three of 21 bits, deeper ones by counting.
SHALLOW = 3


def count_words(documents: DataFrame, min_length: int = 7, min_count: int = 2, typo_rate: int = 31) -> DataFrame:
    """The distinct words of at least ``min_length`` letters and how often all texts hold them: ``word`` and ``n``.

    Words are runs of letters with A-Z in lower case. To test spelling repair on
    clean text, one word in ``typo_rate`` loses a character, chosen by a hash of
    ``doc_id`` and the word; 0 leaves all words as they are.
    """
    run = re.compile(f"{LETTERS}{{{min_length},}}")

    def work(batch: pa.RecordBatch) -> dict:
        total: Counter[str] = Counter()
        for name, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
            # Lower-casing bytes changes A-Z only.
            words = Counter(run.findall(text.lower().decode()))
            if typo_rate:
                start = crc32(f"{'' if name is None else name}:".encode())
                for word in [w for w in words if crc32(w.encode(), start) % typo_rate == 0]:
                    at = crc32(word.encode(), start) % len(word)
                    n, short = words.pop(word), word[:at] + word[at + 1 :]
                    if len(short) >= min_length:
                        total[short] += n
            total.update(words)
        return {"word": list(total), "n": list(total.values())}

    schema = T.StructType([T.StructField("word", TEXT), T.StructField("n", LONG)])
    counts = map_batches(documents.select("doc_id", "text"), work, schema)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Trie:
    """Numbers the nodes of a trie while its words pass by in sorted order.

    A node starts where a word leaves the path of the word before it, so only
    that path is held. Numbers of deep nodes are unique among tasks as long as
    words that share their first ``SHALLOW`` characters are in one task.
    """

    def __init__(self, task: int) -> None:
        self.next = -(task << 40) - 1
        self.path, self.word = [0], ""

    def nodes(self, word: str) -> list[int]:
        """The node of every beginning of ``word``, from the empty one on."""
        shared = len(commonprefix([word, self.word]))
        path = self.path[: shared + 1]
        for depth in range(shared, len(word)):
            if depth < SHALLOW:
                path.append(path[-1] << 21 | ord(word[depth]))
            else:
                path.append(self.next)
                self.next -= 1
        self.path, self.word = path, word
        return path


def with_nodes(words: DataFrame, column: str, backwards: bool = False) -> DataFrame:
    """Add ``column``, the trie nodes on each word's path, read from its end if ``backwards``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(TaskContext.get().partitionId())
        for batch in batches:
            turned = (w[::-1] if backwards else w for w in batch.column("word").to_pylist())
            yield batch.append_column(column, pa.array([trie.nodes(w) for w in turned], pa.list_(pa.int64())))

    turned = F.reverse("word") if backwards else F.col("word")
    placed = words.repartition(F.left(turned, F.lit(SHALLOW))).sortWithinPartitions(turned)
    return placed.mapInArrow(work, T.StructType([*words.schema.fields, T.StructField(column, T.ArrayType(LONG))]))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with neighbours: ``n_near`` and the best one, ``near`` with its count ``near_n``.

    The best neighbour is the most frequent, of equals the first in code-point
    order. Words that meet in one pair of nodes differ in one position, so a
    pair holds no more words than there are letters.
    """
    numbered = with_nodes(with_nodes(words, "starts"), "ends", backwards=True)
    # A gap at i lies between the nodes of the first i characters and of those after i + 1. Of a run
    # of equal letters, leaving out any gives the same word; only the first one counts ("once").
    keys = F.expr("""
        concat(
            transform(sequence(0, length(word) - 1), i -> named_struct(
                'start', starts[i], 'end', ends[length(word) - 1 - i], 'gap', true,
                'once', i = 0 or substr(word, i, 1) <> substr(word, i + 1, 1))),
            transform(sequence(0, length(word)), i -> named_struct(
                'start', starts[i], 'end', ends[length(word) - i], 'gap', false, 'once', true)))
    """)
    emitted = numbered.select("word", "n", F.explode(keys).alias("key")).select("key.*", "word", "n")
    groups = emitted.groupBy("start", "end").agg(F.collect_list(F.struct("word", "n", "gap", "once")).alias("met"))
    # Words with a gap differ from each other by a replaced character, and from the one without by an inserted one.
    near = F.expr("filter(met, o -> o.word <> me.word and ((me.gap and o.gap) or (me.gap and me.once and not o.gap) or (not me.gap and o.gap and o.once)))")
    pairs = groups.where(F.size("met") > 1).select("met", F.explode("met").alias("me")).select("me.word", near.alias("near"))
    best = F.expr("array_min(transform(near, o -> named_struct('less', -o.n, 'word', o.word)))")
    found = pairs.where(F.size("near") > 0).groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))
    return found.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: where a word's ``form``, that word's form and so on end; the word itself without a form.

    Every step doubles the distance covered. Frequencies rise along a chain, so
    there is no way back to an earlier word.
    """
    ahead = checkpointed(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        next_ones = ahead.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        ahead = checkpointed(ahead.join(next_ones, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")
        ))
        moved = not ahead.where("_moved").isEmpty()
        ahead = ahead.drop("_moved")
        if not moved:
            return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(documents: DataFrame, min_ratio: int = 10, **words: int) -> DataFrame:
    """Point every rare spelling at the frequent word it most likely stands for.

    Takes the words of all texts (see :func:`count_words`). A word's ``form`` is
    its most frequent neighbour at one inserted, deleted or replaced character,
    if that is at least ``min_ratio`` times as frequent.

    Returns one row per word: ``word``, ``n``, ``n_near`` (its neighbours),
    ``form`` with its count ``form_n`` (or null) and ``root``, the last word that
    forms lead to. Null and empty texts have no words; repeated rows count each
    time; a null ``doc_id`` reads as empty. Other columns are ignored, and a
    table without words gives an empty result.
    """
    counts = checkpointed(count_words(documents, **words))
    near = counts.join(near_words(counts), "word", "left")
    known = F.col("near_n") >= min_ratio * F.col("n")
    return follow_forms(checkpointed(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n"),
    )))
