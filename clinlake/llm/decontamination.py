"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its documents into word numbers and sorts the suffixes of
those texts, a shard at a time. Every benchmark window, which is the start of
one suffix of a benchmark item, is then found by binary search: the suffixes
that begin with it are neighbours in the sorted array and tell where in the
training texts it stands. Consecutive windows that occur side by side give the
longest verbatim matches, so the words they cover are exactly the copied ones.

A suffix that leaves the benchmark's vocabulary before a window can end holds
no window, and is left out of the array. The benchmark is read in blocks of
bounded size. Each block is sent to the executors by itself and compared with
all documents, and what the blocks found is put together per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import map_batches, texts, with_columns

# Words are runs of 0-9, a-z and bytes from 0x80; A-Z is lower-cased, all else separates words.
_PLAIN = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)
SHARD = 1_000_000


def plain_words(text: bytes) -> list[bytes]:
    """The words that matches are made of."""
    return text.translate(_PLAIN).split()


@dataclass
class Windows:
    """The windows of a block of benchmark items, as numbers of words in a vocabulary."""

    vocabulary: dict[bytes, int]
    items: list[str]
    length: np.ndarray
    item: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _keys(numbers: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` word numbers from each start, as byte strings that sort like them."""
    words = numbers.astype(">u4")[starts[:, None] + np.arange(size)]
    return np.ascontiguousarray(words).view(f"S{4 * size}").ravel()


def make_windows(items: list[tuple[str, bytes]], size: int) -> Windows:
    """All windows of ``size`` words; a shorter item is one window."""
    vocabulary: dict[bytes, int] = {}
    rows, lengths, owner = [], [], []
    for i, (_, text) in enumerate(items):
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_words(text)]
        for at in range(max(1, len(numbers) - size + 1) if numbers else 0):
            window = numbers[at : at + size]
            rows.append(window + [0] * (size - len(window)))
            lengths.append(len(window))
            owner.append(i)
    numbers, length = np.array(rows, np.uint32).reshape(-1, size), np.array(lengths, np.int64)
    # Suffixes that start with a short window lie between it followed by nothing and by the largest numbers.
    high = np.where(np.arange(size) < length[:, None], numbers, np.uint32(0xFFFFFFFF))
    flat = np.arange(len(rows)) * size
    return Windows(
        vocabulary, [name for name, _ in items], length, np.array(owner, np.int64),
        _keys(numbers.ravel(), flat, size), _keys(high.astype(np.uint32).ravel(), flat, size),
    )


def find_windows(numbers: np.ndarray, windows: Windows, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows stand in a text of word numbers: positions, and the window found at each.

    Zero stands for a word outside the vocabulary or the end of a document.
    """
    if not len(windows.length):
        return
    padded = np.concatenate([numbers, np.zeros(size, numbers.dtype)])
    unknown = np.flatnonzero(padded[: len(numbers) + 1] == 0)
    known = np.repeat(unknown, np.diff(unknown, prepend=-1))[: len(numbers)] - np.arange(len(numbers))
    starts = np.flatnonzero(known >= windows.length.min())
    for at in range(0, len(starts), SHARD):
        shard = starts[at : at + SHARD]
        suffixes = _keys(padded, shard, size)
        order = np.argsort(suffixes, kind="stable")
        suffixes, shard = suffixes[order], shard[order]
        first = np.searchsorted(suffixes, windows.low, "left")
        counts = np.searchsorted(suffixes, windows.high, "right") - first
        found = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield shard[np.repeat(first, counts) + within], found


def longest_matches(place: np.ndarray, found: np.ndarray, begins: np.ndarray, windows: Windows) -> list[np.ndarray]:
    """Per document and item, the longest stretch that both hold word for word: document, item, start and end.

    ``found`` are windows at each ``place`` of the documents' words. Windows in
    a row at places in a row continue a match. Of equally long matches the first
    one counts.
    """
    if not len(place):
        return [place] * 4
    order = np.lexsort([place, place - found])
    place, found = place[order], found[order]
    item = windows.item[found]
    begin = np.ones(len(place), bool)
    begin[1:] = (np.diff(place) != 1) | (np.diff(found) != 1) | (np.diff(item) != 0)
    first = np.flatnonzero(begin)
    last = np.append(first[1:], len(place)) - 1
    start, end, item = place[first], place[last] + windows.length[found[last]], item[first]
    document = np.searchsorted(begins, start, "right") - 1
    order = np.lexsort([start, start - end, item, document])
    best = order[np.flatnonzero(np.diff(document[order] * (item.max(initial=0) + 1) + item[order], prepend=-1))]
    return [document[best], item[best], start[best] - begins[document[best]], end[best] - begins[document[best]]]


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """Items in blocks of at most ``block_bytes`` of text, or of one item; one block at least."""
    block, held = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for name, text in rows.where("text is not null").toLocalIterator():
        if block and held + len(text) > block_bytes:
            yield block
            block, held = [], 0
        block.append((name, bytes(text)))
        held += len(text)
    yield block


def _matches(documents: DataFrame, windows: Broadcast, size: int) -> DataFrame:
    """Per document: its words, the runs of words that a block of items shares with it, and each item's longest match."""

    def work(batch: pa.RecordBatch) -> dict:
        block = windows.value
        number = block.vocabulary.get
        words = [plain_words(t) for t in texts(batch)]
        sizes = np.array([len(w) for w in words], np.int64)
        # A gap after each document keeps windows from running into the next one.
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        text = np.zeros(begins[-1], np.uint32)
        for at, own in zip(begins.tolist(), words):
            text[at : at + len(own)] = np.fromiter(map(number, own, repeat(0)), np.uint32, len(own))
        edges = np.zeros(len(text) + 1, np.int64)
        places, windows_found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for place, found in find_windows(text, block, size):
            np.add.at(edges, place, 1)
            np.add.at(edges, place + block.length[found], -1)
            places.append(place)
            windows_found.append(found)
        matches: list[list[dict]] = [[] for _ in words]
        for row, item, start, end in zip(*longest_matches(np.concatenate(places), np.concatenate(windows_found), begins, block)):
            matches[row].append({"item_id": block.items[item], "start": start, "end": end})
        bounds = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
        runs: list[list[dict]] = [[] for _ in words]
        for row, a, b in zip(np.searchsorted(begins, bounds[::2], "right") - 1, bounds[::2], bounds[1::2]):
            runs[row].append({"start": a - begins[row], "end": b - begins[row]})
        found = {"n_words": sizes, "runs": runs, "matches": matches}
        return {name: batch.column(name) for name in ("doc_id", "mark")} | found

    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    match = T.StructType([T.StructField("item_id", T.StringType()), *run.fields])
    schema = with_columns(
        documents.drop("text"), n_words=T.LongType(), runs=T.ArrayType(run), matches=T.ArrayType(match)
    )
    return map_batches(documents, work, schema)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, per_hit: int = 20, block_bytes: int = 8 << 20
) -> DataFrame:
    """Find the words of every document that also stand in a benchmark item.

    A word is hit if it lies in a run of ``window`` words that some item holds
    too; an item with fewer words must occur whole. Case of A-Z and everything
    but letters and digits are ignored.

    Returns one row per row of ``documents``: ``doc_id``, ``mark`` (a hash that
    tells texts with the same ``doc_id`` apart), ``n_words``, ``n_hit``,
    ``matches`` (for each item found, its ``item_id`` and the ``start`` and ``end``
    of the longest passage that stands in it word for word, counted in the
    document's words), ``longest_match`` (the words of the longest of them),
    ``item_ids`` (sorted as text) and ``contaminated``: some word is hit, and so
    is at least one in ``per_hit``.

    Null texts have no words. Items without words are never found; a null
    ``item_id`` reads as empty text. Other columns are ignored. An empty table
    gives an empty result, and with an empty benchmark nothing is contaminated.
    """
    context = documents.sparkSession.sparkContext
    marked = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), "text")
    parts = [
        _matches(marked, context.broadcast(make_windows(block, window)), window)
        for block in _benchmark_blocks(benchmark, block_bytes)
    ]
    found = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "mark").agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("matches")))).alias("matches"),
        (F.count(F.lit(1)) / len(parts)).cast("int").alias("rows"),
    )
    # Runs that different blocks found may overlap.
    joined = F.expr("""
        aggregate(runs, named_struct('end', 0L, 'hit', 0L), (s, r) -> named_struct(
            'end', greatest(s.end, r.end), 'hit', s.hit + greatest(0L, r.end - greatest(s.end, r.start))))
    """)
    hits = found.withColumn("joined", joined)
    return hits.select(
        "doc_id", "mark", "n_words", F.col("joined.hit").alias("n_hit"), "matches",
        F.expr("coalesce(array_max(transform(matches, m -> m.end - m.start)), 0L)").alias("longest_match"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"), F.expr(f"joined.hit > 0 and {per_hit} * joined.hit >= n_words").alias("contaminated"),
        F.explode(F.sequence(F.lit(1), "rows")).alias("row"),
    ).drop("row")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **rule: int) -> DataFrame:
    """The documents, all columns kept, that :func:`find_contamination` doesn't call contaminated."""
    bad = find_contamination(documents, benchmark, **rule).where("contaminated").select(
        F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")
    )
    same = documents["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(documents["doc_id"], documents["text"]) == bad["_mark"])
    return documents.join(bad, same, "left_anti")
