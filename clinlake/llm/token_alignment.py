"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes, and wherever both cut at the same byte, a
group of tokens ends. The two lists of cuts are merged like two sorted lists:
binary searches along diagonals of the merge divide it into pieces of equal
work that don't depend on each other, however long a document is. A piece finds
the cuts that both lists have in its part; a group that spans pieces is put
together from the cuts around it.

Tokens of one group are linked. How many documents link two token ids tells
how well the ids correspond.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import map_batches, texts
from clinlake.sources.sinks import scratch_root

LONG, TEXT, INTS = T.LongType(), T.StringType(), T.ArrayType(T.IntegerType())
# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16
# Texts are worked on in parts of about this many bytes; a longer text is a part of its own.
PART_BYTES = 1 << 20
# Groups with more links than this count each pair of ids once, with how often it occurs.
WIDE = 256


class ByteTokenizer:
    """A byte-level vocabulary file (``.json``); texts are read with a space before them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        decoded = {i: bytes(map(byte.__getitem__, piece)) for piece, i in model["vocab"].items() if all(c in byte for c in piece)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        ranks = {decoded[i]: i for i in {*merged} | {i for i, piece in decoded.items() if len(piece) == 1}}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [decoded.get(i, b"") for i in range(max(decoded) + 1)]

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(f" {text}")


class PieceTokenizer:
    """A sentence-piece model file, which itself reads texts with a space before them."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(a: str, b: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(a), PieceTokenizer(b)


def split_merge(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> list[tuple[int, int]]:
    """Divide the merge of two sorted lists into pieces of about ``piece`` elements.

    Returns how many elements of either list lie before each piece, and the
    lengths last. On the diagonal of all splits with as many elements, the right
    one is found by binary search. Equal elements stay in one piece.
    """
    splits = []
    for total in range(0, len(a) + len(b), piece):
        low, high = max(0, total - len(b)), min(total, len(a))
        while low < high:
            i = (low + high) // 2
            if a[i] <= b[total - i - 1]:
                low = i + 1
            else:
                high = i
        j = total - low
        splits.append((low, j + (0 < low and j < len(b) and a[low - 1] == b[j])))
    return [*splits, (len(a), len(b))]


def common_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of either sorted list lie before and at each element that both have."""
    splits = split_merge(a, b, piece)
    cuts_a, cuts_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (i, j), (next_i, next_j) in zip(splits, splits[1:]):
        part_a, part_b = a[i:next_i], b[j:next_j]
        at = np.searchsorted(part_b, part_a)
        both = np.flatnonzero(at < len(part_b))
        both = both[part_b[at[both]] == part_a[both]]
        cuts_a.append(i + both + 1)
        cuts_b.append(j + at[both] + 1)
    return np.concatenate(cuts_a), np.concatenate(cuts_b)


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of groups of these sizes: its group, and its place there."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_ids(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """All links in groups of tokens: group, id of ``a``, id of ``b`` and how often."""
    from_a, from_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    links = sizes_a * sizes_b
    wide = np.flatnonzero(links > WIDE)
    group, at = _spread(np.where(links > WIDE, 0, links))
    found = [(group, a[from_a[group] + at // sizes_b[group]], b[from_b[group] + at % sizes_b[group]], np.ones(len(group), np.int64))]
    for g in wide.tolist():
        ids_a, n_a = np.unique(a[from_a[g] : from_a[g] + sizes_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[from_b[g] : from_b[g] + sizes_b[g]], return_counts=True)
        found.append((
            np.full(len(ids_a) * len(ids_b), g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), np.outer(n_a, n_b).ravel(),
        ))
    return tuple(map(np.concatenate, zip(*found)))


class _Side:
    """One tokenizer's tokens of several texts in a row, and what is written for each id."""

    def __init__(self, tokenizer, ends_group: str) -> None:
        self.tokenizer = tokenizer
        self.sizes = np.array([len(p) for p in tokenizer.pieces], np.int64)
        self.inside = np.array([f"{i}," for i in range(len(tokenizer.pieces))], object)
        self.last = np.array([f"{i}{ends_group}" for i in range(len(tokenizer.pieces))], object)

    def encode(self, data: bytes) -> list[int] | None:
        """The ids, or None if they don't stand for exactly these bytes, the first of which is a space."""
        ids = self.tokenizer.encode(data[1:].decode())
        return ids if b"".join(map(self.tokenizer.pieces.__getitem__, ids)) == data else None

    def written(self, ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        names = self.inside[ids]
        names[cuts - 1] = self.last[ids[cuts - 1]]
        return names


@lru_cache(maxsize=2)
def _sides(a: str, b: str) -> tuple[_Side, _Side]:
    one, other = _tokenizers(a, b)
    return _Side(one, "|"), _Side(other, ";")


def align_texts(data: list[bytes], a: _Side, b: _Side) -> dict[str, pa.Array]:
    """Align the tokens of several texts; a text without tokens has zeros and empty lists."""
    both = [(a.encode(b" " + t), b.encode(b" " + t)) if t else (None, None) for t in data]
    both = [(x, y) if x is not None and y is not None else ([], []) for x, y in both]
    n_a, n_b = (np.array([len(pair[side]) for pair in both], np.int64) for side in (0, 1))
    ids_a, ids_b = (np.fromiter((i for pair in both for i in pair[side]), np.int64) for side in (0, 1))
    # Texts follow one another on one line of bytes. Both tokenizers cut at the end of each, so no group spans two.
    cuts_a, cuts_b = common_cuts(np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b]))
    sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    last_group = np.searchsorted(cuts_a, np.cumsum(n_a), "right")
    n_groups = np.diff(last_group, prepend=0)
    # Written out group by group: the ids of a, then those of b.
    names = np.empty(len(ids_a) + len(ids_b), object)
    names[np.arange(len(ids_a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = a.written(ids_a, cuts_a)
    names[np.arange(len(ids_b)) + np.repeat(cuts_a, sizes_b)] = b.written(ids_b, cuts_b)
    ends = np.cumsum(n_a + n_b).tolist()
    digests = [sha256("".join(names[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)]

    group, link_a, link_b, times = linked_ids(ids_a, ids_b, sizes_a, sizes_b)
    text = np.repeat(np.arange(len(data)), n_groups)[group]
    width = len(b.sizes)
    keys, at = np.unique((text * len(a.sizes) + link_a) * width + link_b, return_inverse=True)
    times = np.bincount(at, times, len(keys)).astype(np.int64)
    text, pair = np.divmod(keys, len(a.sizes) * width)
    starts = pa.array(np.searchsorted(text, np.arange(len(data) + 1)), pa.int32())
    lists = lambda values: pa.ListArray.from_arrays(starts, pa.array(values, pa.int32()))
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
        "n_links": pa.array(np.bincount(text, times, len(data)).astype(np.int64)), "groups_sha256": pa.array(digests, pa.string()),
        "a": lists(pair // width), "b": lists(pair % width), "times": lists(times),
    }


def _parts(data: list[bytes]) -> Iterator[list[bytes]]:
    start, held = 0, 0
    for at, text in enumerate(data):
        if held and held + len(text) > PART_BYTES:
            yield data[start:at]
            start, held = at, 0
        held += len(text)
    yield data[start:]


def link_documents(documents: DataFrame, a: str, b: str) -> DataFrame:
    """Per document: its numbers of tokens, groups and links, and the linked ids ``a`` and ``b`` with their ``times``."""

    def work(batch: pa.RecordBatch) -> dict:
        found = [align_texts(part, *_sides(a, b)) for part in _parts(texts(batch))]
        new = {name: pa.concat_arrays([part[name] for part in found]) for name in found[0]}
        return {name: batch.column(name) for name in ("row", "doc_id")} | new

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    counts = [T.StructField(name, LONG) for name in ("n_a", "n_b", "n_groups", "n_links")]
    lists = [T.StructField(name, INTS) for name in ("a", "b", "times")]
    schema = T.StructType([*rows.drop("text").schema.fields, *counts, T.StructField("groups_sha256", TEXT), *lists])
    return map_batches(rows, work, schema)


def count_pairs(linked: DataFrame) -> DataFrame:
    """Per linked pair of ids ``a`` and ``b``: ``docs``, the documents that link them, and whether that is ``best`` for ``a``."""
    pairs = linked.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).groupBy("pair.a", "pair.b")
    counts = pairs.agg(F.count(F.lit(1)).alias("docs"))
    # A window holds at most the other vocabulary.
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def align_tokenizers(
    documents: DataFrame, byte_vocabulary: str, piece_model: str, frequent: int = 500_000
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) and a sentence-piece model (b) over all texts.

    The two files must lie at the given paths on every machine. Returns one row
    per row of ``documents``: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (pairs of tokens in one group), ``n_best`` (links
    whose two ids are linked in as many documents as any other pair with the
    same id of a), ``count_sum`` (over the links, in how many documents their
    ids are linked) and ``groups_sha256``, of the ids written as
    ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that a tokenizer can't give back byte by byte,
    has no tokens: zeros and an empty text. Repeated rows and ids count each
    time. Other columns are ignored; an empty table gives an empty result.

    The ``frequent`` most frequent pairs, which make up most links, are looked
    up in memory. The others meet their counts in a join that no frequent pair
    can burden.
    """
    spark, folder = documents.sparkSession, f"{scratch_root(documents.sparkSession)}/alignment/{uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    linked = stored(link_documents(documents, byte_vocabulary, piece_model), "linked")
    counts = stored(count_pairs(linked), "pairs")
    top = counts.orderBy(F.desc("docs"), "a", "b").limit(frequent).toPandas().sort_values(["a", "b"])
    known = spark.sparkContext.broadcast((
        top["a"].to_numpy(np.int64) << 32 | top["b"].to_numpy(np.int64), top["docs"].to_numpy(np.int64), top["best"].to_numpy(bool),
    ))

    def look_up(batch: pa.RecordBatch) -> dict:
        keys, docs, best = known.value
        a, b, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b", "times"))
        sizes = np.diff(batch.column("a").offsets.to_numpy())
        row, pair = np.repeat(np.arange(len(sizes)), sizes), a << 32 | b
        at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
        hit = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
        add = lambda values, rows: pa.array(np.bincount(rows, values, len(sizes)).astype(np.int64))
        starts = pa.array(np.searchsorted(row[~hit], np.arange(len(sizes) + 1)), pa.int32())
        rest = [pa.ListArray.from_arrays(starts, pa.array(values[~hit], pa.int32())) for values in (a, b, times)]
        return {"row": batch.column("row")} | dict(zip(("a", "b", "times"), rest)) | {
            "n_best": add(times[hit] * best[at[hit]], row[hit]), "count_sum": add(times[hit] * docs[at[hit]], row[hit]),
        }

    schema = T.StructType([linked.schema[c] for c in ("row", "a", "b", "times")] + [T.StructField(c, LONG) for c in ("n_best", "count_sum")])
    looked_up = stored(map_batches(linked.select("row", "a", "b", "times"), look_up, schema), "frequent")
    rare = looked_up.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    rest = rare.join(counts, ["a", "b"]).select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum")
    )
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return linked.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def tokenizer_folder() -> str:
    """The folder of public tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]
