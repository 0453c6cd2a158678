"""SimHash near-duplicate detection with BK-trees.

Every text becomes a 64-bit fingerprint; texts are linked when their
fingerprints differ in a few bits, and linked texts form groups.

Fingerprints within ``max_bits`` of each other agree in at least two of
``max_bits + 2`` blocks of bits. Each fingerprint is therefore sent to one
bucket per pair of blocks, and every linked pair meets in some bucket. A bucket
is searched with BK-trees: a node's children are keyed by their Hamming
distance to it, and a search follows only edges within the radius. Buckets
above ``shard_size`` are cut into shards, and every pair of shards is searched
on its own, so no task ever holds more than two shards and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import checkpointed, map_batches, texts, with_columns
from clinlake.llm.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash over the XXH64 hashes of word shingles, repeats included.

    A-Z is lower-cased. A bit is set when it is set in over half the hashes.
    Fewer words than a shingle count as one shingle; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])),
        np.uint64,
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += part.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """All columns but ``text``, and the fingerprint (a signed long) of every whole text."""
    kept = documents.drop("text")
    names = kept.columns

    def work(batch: pa.RecordBatch) -> dict:
        marks = np.array([fingerprint(t, shingle) for t in texts(batch)], np.uint64)
        return {name: batch.column(name) for name in names} | {"fingerprint": marks.view(np.int64)}

    return map_batches(documents, work, with_columns(kept, fingerprint=T.LongType()))


class BKTree:
    """Fingerprints; each node's children are keyed by their Hamming distance to it."""

    def __init__(self) -> None:
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        """Hang ``value``, which the tree doesn't hold yet, below its place."""
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        node = self.root
        while (below := self.children[node].setdefault((node ^ value).bit_count(), value)) != value:
            node = below

    def near(self, value: int, radius: int) -> Iterator[int]:
        """The fingerprints within ``radius`` bits of ``value``."""
        open_nodes = [] if self.root is None else [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            if len(edges) <= 2 * radius:
                open_nodes += [child for edge, child in edges.items() if abs(edge - distance) <= radius]
            else:
                open_nodes += [edges[e] for e in range(distance - radius, distance + radius + 1) if e in edges]


def shard_links(own: list[int], other: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``max_bits``: in ``own``, or, if given, from ``other`` to ``own``.

    Links that would join fingerprints already connected by earlier ones are
    left out, so there are fewer links than fingerprints.
    """
    parent = {value: value for value in own + other}

    def root(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    tree, links = BKTree(), []
    if other:
        for value in own:
            tree.add(value)
    for value in other or own:
        for match in tree.near(value, max_bits):
            a, b = root(value), root(match)
            if a != b:
                parent[a] = b
                links.append((value, match))
        if not other:
            tree.add(value)
    return links


def block_masks(max_bits: int) -> list[int]:
    """Masks over each pair of ``max_bits + 2`` blocks of the 64 bits, as signed longs."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, shard_size: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    places = F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket"))
        for i, m in enumerate(block_masks(max_bits))
    ])
    placed = distinct.select("fingerprint", F.explode(places).alias("place")).select("fingerprint", "place.*")
    shared = placed.groupBy("table", "bucket").count().where("count > 1")
    shards = F.ceil(F.col("count") / shard_size)
    mine = F.pmod(F.xxhash64("fingerprint"), shards)
    dealt = (
        placed.join(shared, ["table", "bucket"])
        .select("table", "bucket", "fingerprint", mine.alias("mine"), F.explode(F.sequence(F.lit(0), shards - 1)).alias("other"))
        .select(
            "table", "bucket", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
            (F.col("mine") > F.col("other")).alias("second"), "fingerprint",
        )
    )
    group = ["table", "bucket", "low", "high"]
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, len(group)):
            keys, second, marks = part[:4], part[4].astype(bool), part[5].view(np.uint64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            links: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(marks)]):
                side = second[a:b]
                links += shard_links(marks[a:b][~side].tolist(), marks[a:b][side].tolist(), max_bits)
            if links:
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], schema=arrow)

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(search, schema)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """The columns of sorted batches as rows of long arrays, cut only between groups of equal keys."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = np.stack([c.cast(pa.int64()).to_numpy(zero_copy_only=False) for c in batch.columns])
        held = part if held is None else np.concatenate([held, part], axis=1)
        changes = np.flatnonzero((held[:keys] != held[:keys, -1:]).any(axis=0))
        if len(changes):
            yield held[:, : changes[-1] + 1]
            held = held[:, changes[-1] + 1 :]
    if held is not None:
        yield held


def _groups(marked: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """Every fingerprint once, with the smallest ``first`` of its rows and the ``component`` it is linked to."""
    distinct = marked.groupBy("fingerprint").agg(F.min(first).alias("first"))
    members = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group all documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``documents``: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` of its group.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows get equal results. A null ``doc_id`` names a group only if
    the group has no other id. Other columns are ignored; an empty table gives
    no rows.
    """
    marked = checkpointed(fingerprints(documents.select("doc_id", "text"), shingle))
    grouped = checkpointed(_groups(marked, F.col("doc_id"), max_bits))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = grouped.join(named, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group, the text with the smallest ``doc_id``.

    A null ``doc_id`` comes last. Texts of different groups all stay, even if
    they share an id or have none. Of rows that repeat id and text, one stays.
    """
    mark = F.xxhash64("doc_id", "text")
    marked = checkpointed(fingerprints(documents.select("doc_id", "text", mark.alias("mark")), shingle))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark")
    first = _groups(marked, place, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    first = first.select(F.col("first.doc_id").alias("_kept"), F.col("first.mark").alias("_kept_mark"))
    named = documents.withColumn("_mark", mark)
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_mark") == F.col("_kept_mark"))
    return named.join(first, same, "left_semi").dropDuplicates(["doc_id", "_mark"]).select(*documents.columns)
