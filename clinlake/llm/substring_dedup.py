"""Substring deduplication with content-defined chunks.

A gear hash rolls over the bytes of every text, and a chunk ends wherever the
hash of the last 16 bytes falls below a limit. Chunks depend on nothing but the
text around their ends, so a passage is cut the same way wherever it stands,
whatever was inserted before it. A single chunk may repeat by chance, so chunks
are deduplicated in runs: as many in a row as make up a passage worth cutting. A
run whose digest an earlier document has is cut out of the text, and the first
document that holds it keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import attach, checkpointed, map_batches, texts, unnamed_mark, with_columns

LONG = T.LongType()
# One random 16-bit number per byte value, from a fixed seed: texts cut in different runs must match.
GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)
# Short chunks, so that little of a passage is left at its ends.
CHUNK = 16


def chunk_ends(text: bytes, mean: int = CHUNK) -> list[int]:
    """Where the text's chunks end, about every ``mean`` bytes, never inside a character."""
    if not text:
        return []
    data = np.frombuffer(text, np.uint8)
    rolled = GEAR[data]
    # hash[i] = sum of gear[i - j] << j over the last 16 bytes, by doubling the span.
    for span in (1, 2, 4, 8):
        earlier = rolled[:-span] << np.uint16(span)
        rolled[span:] += earlier
    ends = np.flatnonzero(rolled < (1 << 16) // mean) + 1
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80]
    return [*ends.tolist(), len(data)]


def chunk_runs(text: bytes, least: int) -> list[tuple[int, int]]:
    """From every chunk on, the byte range of the fewest whole chunks that reach ``least`` bytes.

    The last range ends with the text, so that nothing is left of an exact copy.
    """
    ends = np.array(chunk_ends(text), np.int64)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    starts = starts[starts + least <= len(text)]
    if not len(starts):
        return []
    reached = ends[np.searchsorted(ends, starts + least)]
    return [*zip(starts.tolist(), reached.tolist())] + [(int(starts[-1]), len(text))] * int(reached[-1] < len(text))


def _digests(text: bytes, runs: list[tuple[int, int]]) -> list[bytes]:
    digest = xxhash.xxh3_128_digest
    return [digest(text[a:b]) for a, b in runs]


def _tail(digest: bytes) -> int:
    return int.from_bytes(digest[8:], "little", signed=True)


def repeated_runs(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Per document: ``kept``, the runs it is the first to hold, and ``shared``, those of them that repeat."""

    def work(batch: pa.RecordBatch) -> dict:
        found, counts, repeats = [], [], []
        for text in texts(batch):
            runs = chunk_runs(text, min_bytes)
            first: dict[bytes, int] = {}
            again = set()
            for (start, end), digest in zip(runs, _digests(text, runs)):
                if first.setdefault(digest, end) <= start:
                    again.add(digest)
            found += first
            repeats += [digest in again for digest in first] if again else [False] * len(first)
            counts.append(len(first))
        halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        at = pa.array(np.repeat(np.arange(len(counts)), counts))
        return {
            "high": pa.array(np.ascontiguousarray(halves[:, 0])), "low": pa.array(np.ascontiguousarray(halves[:, 1])),
            "doc_id": batch.column("doc_id").take(at), "unnamed": batch.column("unnamed").take(at), "repeats": repeats,
        }

    schema = T.StructType([
        T.StructField("high", LONG), T.StructField("low", LONG), documents.schema["doc_id"],
        T.StructField("unnamed", LONG), T.StructField("repeats", T.BooleanType()),
    ])
    runs = map_batches(documents.select("doc_id", "text", unnamed_mark().alias("unnamed")), work, schema)
    # Plain minima and sums are combined before the shuffle, so a run that
    # most documents hold costs one row per task.
    first = runs.groupBy("high", "low").agg(
        F.min("doc_id").alias("doc_id"), F.when(F.min("doc_id").isNull(), F.min("unnamed")).alias("unnamed"),
        F.sum(F.lit(1) + F.col("repeats").cast("int")).alias("n")
    )
    return first.groupBy("doc_id", "unnamed").agg(
        F.collect_list("low").alias("kept"), F.collect_list(F.when(F.col("n") > 1, F.col("low"))).alias("shared")
    )


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that sorted runs cover together."""
    stretches: list[tuple[int, int]] = []
    for start, end in runs:
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
        else:
            stretches.append((start, end))
    return stretches


def deduplicate_substrings(documents: DataFrame, min_bytes: int = 96) -> DataFrame:
    """Cut out of every text the passages that an earlier document holds already.

    Every byte that is cut lies in a passage of ``min_bytes`` or more that stands
    word for word in an earlier text, or further up in the same one; a common
    phrase or short line stays. A few bytes at either end of a passage, less than
    a chunk of about 16, stay as well. The document with the smallest ``doc_id``
    keeps a passage, and within a document its first occurrence.

    Returns all rows and columns of ``documents`` with the shortened ``text``
    and adds ``n_removed_chars`` and ``n_shared_chars``, which also counts the
    passages that this document keeps and others repeat; columns of these names
    are replaced. A null text stays null; an empty table gives an empty result.
    Rows that share a ``doc_id`` count as one document. Without an id, every
    different text is a document of its own; these come last.
    """

    def work(batch: pa.RecordBatch) -> dict:
        out, removed, shared_chars = [], [], []
        nulls = batch.column("text").is_null().to_pylist()
        columns = [batch.column(name).to_pylist() for name in ("_kept", "_shared")]
        size = lambda text, stretches: sum(len(text[a:b].decode("utf-8", "replace")) for a, b in stretches)
        for text, null, kept, shared in zip(texts(batch), nulls, *columns):
            runs, own, shared = chunk_runs(text, min_bytes), set(kept or ()), set(shared or ())
            first: dict[int, int] = {}
            again, known = [], []
            for run, digest in zip(runs, map(_tail, _digests(text, runs))):
                # A run may overlap its own repetition, as in a line of dashes; that is no second copy.
                repeated = digest not in own or first.setdefault(digest, run[1]) <= run[0]
                if repeated:
                    again.append(run)
                if repeated or digest in shared:
                    known.append(run)
            rest, at, cuts = [], 0, _joined(again)
            for a, b in cuts:
                rest.append(text[at:a])
                at = b
            rest.append(text[at:])
            out.append(None if null else b"".join(rest))
            removed.append(size(text, cuts))
            shared_chars.append(size(text, _joined(known)))
        cut = pa.array(out, pa.binary()).cast(batch.schema.field("text").type)
        new = {"text": cut, "n_removed_chars": removed, "n_shared_chars": shared_chars}
        return {name: batch.column(name) for name in batch.schema.names} | new

    documents = documents.drop("n_removed_chars", "n_shared_chars", "_kept", "_shared")
    # Stored first, so that the shuffles of runs and of texts don't fill the disks together.
    runs = checkpointed(repeated_runs(documents, min_bytes)).withColumnsRenamed({"kept": "_kept", "shared": "_shared"})
    schema = with_columns(documents, n_removed_chars=LONG, n_shared_chars=LONG)
    return map_batches(attach(documents, runs), work, schema)
