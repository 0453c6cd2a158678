"""Line deduplication with a deletion-neighbourhood join.

A line that repeats an earlier line of the corpus, exactly or with one word
added, dropped or replaced, is removed; the earliest one stays.

Exact repeats meet by digest. For the others, every variant of a line with one
word deleted is emitted as a hashed key, and lines with equal variants are
joined: two lines that differ by one replaced word share the variant without
it, and a line with an added word has a variant equal to the shorter line.
Within a key, each line is compared with the earliest line only, so the work
follows the number of variants and never the number of pairs.

An edit leaves either the first or the second half of a line as it was. Lines
that share no half with another line can't have a partner, and words are only
deleted from the half across from a shared one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import attach, checkpointed, map_batches, texts, unnamed_mark, with_columns

LONG = T.LongType()
REPLACED, CUT, WHOLE = 0, 1, 2


def line_digest(words: list[bytes]) -> tuple[int, int]:
    """128 bits that identify a line's words, as two signed longs."""
    value = xxhash.xxh3_128_digest(b" ".join(words))
    return int.from_bytes(value[:8], "little", signed=True), int.from_bytes(value[8:], "little", signed=True)


def half_keys(words: list[bytes]) -> list[int]:
    """Keys of a line's halves; lines one edit apart share at least one.

    Halves are measured by the length of the shorter line, so each line is cut
    once as the shorter (or equal) one and once as the longer one. The last bit
    of a key tells the first half (0) from the second (1).
    """
    n = len(words)
    keys = []
    for base, skip in ((n, 0), (n - 1, 1)):
        half = base // 2
        for side, part in enumerate((words[:half], words[half + skip :])):
            keys.append(xxhash.xxh64_intdigest(b" ".join(part), base) & ~1 | side)
    return np.array(keys, np.uint64).view(np.int64).tolist()


# Odd multipliers of the two polynomial hashes over a line's words.
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def variant_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the whole line, shape (2,), and of the line without each word, shape (2, n).

    Both follow from running sums over the words' hashes, so a line costs time
    in proportion to its length.
    """
    n = len(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, n)
    powers = np.ones((2, n + 1), np.uint64)
    powers[:, 1:] = BASES[:, None]
    powers = np.multiply.accumulate(powers, axis=1)
    kept = np.cumsum(hashes * powers[:, 1:], axis=1, dtype=np.uint64)
    moved = np.cumsum(hashes * powers[:, :-1], axis=1, dtype=np.uint64)
    before = np.concatenate([np.zeros((2, 1), np.uint64), kept[:, :-1]], axis=1)
    return kept[:, -1], before + moved[:, -1:] - moved


def one_edit_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word must be added, dropped or replaced to turn ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[start + 1 :] == b[start + 1 :]
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return longer[start + 1 :] == shorter[start:]


def _place() -> Column:
    """Where a line stands, in the order of the corpus: documents without an id come last, by their mark."""
    return F.struct("unnamed", "doc_id", "line")


def _distinct_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Each different line once: digest, half keys and its first place."""

    def work(batch: pa.RecordBatch) -> dict:
        rows, high, low, numbers, halves = [], [], [], [], []
        for row, text in enumerate(texts(batch)):
            for number, line in enumerate(text.split(b"\n")):
                if words := line.split():
                    digest = line_digest(words)
                    rows.append(row)
                    high.append(digest[0])
                    low.append(digest[1])
                    numbers.append(number)
                    halves.append(half_keys(words) if len(words) >= min_words else [])
        at = pa.array(rows, pa.int64())
        owner = {name: batch.column(name).take(at) for name in ("doc_id", "unnamed")}
        return owner | {"high": high, "low": low, "line": numbers, "halves": halves}

    schema = T.StructType([
        T.StructField("high", LONG), T.StructField("low", LONG), documents.schema["doc_id"], T.StructField("unnamed", LONG),
        T.StructField("line", LONG), T.StructField("halves", T.ArrayType(LONG)),
    ])
    lines = map_batches(documents.select("doc_id", "text", unnamed_mark().alias("unnamed")), work, schema)
    place = _place()
    return lines.groupBy("high", "low").agg(F.min(F.struct(place.alias("place"), "halves")).alias("first")).select(
        "high", "low", "first.place", "first.halves"
    )


def _candidates(documents: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """The lines that share a half with another line, with their text."""
    halves = lines.select("high", "low", "place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    side = F.col("half").bitwiseAND(F.lit(1)).cast("int")
    chosen = halves.join(shared, "half").groupBy("high", "low", "place").agg(F.min(side).alias("least"), F.max(side).alias("most"))
    wanted = chosen.groupBy("place.doc_id", "place.unnamed").agg(
        F.collect_list(F.struct("high", "low", "place.line", "least", "most")).alias("_wanted")
    )
    holders = attach(documents.select("doc_id", "text", unnamed_mark().alias("unnamed")), wanted, how="inner")

    def work(batch: pa.RecordBatch) -> dict:
        rows, high, low, numbers, found, least, most = [], [], [], [], [], [], []
        for row, (text, wanted) in enumerate(zip(texts(batch), batch.column("_wanted").to_pylist())):
            lines = text.split(b"\n")
            for want in wanted:
                words = lines[want["line"]].split() if want["line"] < len(lines) else []
                if len(words) >= min_words and line_digest(words) == (want["high"], want["low"]):
                    rows.append(row)
                    high.append(want["high"])
                    low.append(want["low"])
                    numbers.append(want["line"])
                    found.append(b" ".join(words))
                    least.append(want["least"])
                    most.append(want["most"])
        at = pa.array(rows, pa.int64())
        owner = {name: batch.column(name).take(at) for name in ("doc_id", "unnamed")}
        return owner | {"high": high, "low": low, "line": numbers, "words": found, "least": least, "most": most}

    schema = T.StructType([
        T.StructField("high", LONG), T.StructField("low", LONG), documents.schema["doc_id"], T.StructField("unnamed", LONG),
        T.StructField("line", LONG), T.StructField("words", T.BinaryType()),
        T.StructField("least", T.IntegerType()), T.StructField("most", T.IntegerType()),
    ])
    place = _place().alias("place")
    # Rows that repeat a document would give its lines twice.
    return map_batches(holders, work, schema).select("high", "low", place, "words", "least", "most").dropDuplicates(["high", "low"])


def _near_repeats(candidates: DataFrame) -> DataFrame:
    """Digests of the candidate lines that are one edit away from an earlier line."""

    def work(batch: pa.RecordBatch) -> dict:
        counts, keys, kinds = [], [], []
        shared = zip(batch.column("least").to_pylist(), batch.column("most").to_pylist())
        for line, (least, most) in zip(texts(batch, "words"), shared):
            whole, cut = variant_keys(line.split())
            # With only the first half shared, the edit is in the second, and the other way round.
            middle = (cut.shape[1] - 1) // 2
            first, last = 0 if most else middle, middle + 1 if least else cut.shape[1]
            # A replaced word must stand at the same place in both lines.
            replaced = cut * BASES[::-1, None] + np.arange(1, cut.shape[1] + 1, dtype=np.uint64)
            cut, replaced = cut[:, first:last], replaced[:, first:last]
            n = last - first
            keys.append(np.concatenate([replaced, cut, whole[:, None]], axis=1))
            kinds.append(np.repeat([REPLACED, CUT, WHOLE], [n, n, 1]))
            counts.append(2 * n + 1)
        at = pa.array(np.repeat(np.arange(len(counts)), counts))
        both = np.concatenate(keys, axis=1).view(np.int64)
        return {name: batch.column(name).take(at) for name in ("high", "low", "place")} | {
            "key": pa.array(both[0]), "more": pa.array(both[1]), "kind": pa.array(np.concatenate(kinds)),
        }

    schema = T.StructType(
        [candidates.schema[name] for name in ("high", "low", "place")]
        + [T.StructField(name, LONG) for name in ("key", "more", "kind")]
    )
    variants = map_batches(candidates, work, schema)
    # Most variants are met once. Counting bare keys first leaves few to compare.
    shared = variants.groupBy("key").count().where("count > 1").select("key")
    variants = checkpointed(variants.join(shared, "key"))
    owner = F.struct("place", "high", "low")
    first = [F.min(F.when(F.col("kind") == kind, owner)).alias(f"first_{kind}") for kind in (REPLACED, CUT, WHOLE)]
    heads = variants.groupBy("key", "more").agg(*first)
    rival = (
        F.when(F.col("kind") == REPLACED, F.col(f"first_{REPLACED}"))
        .when(F.col("kind") == CUT, F.col(f"first_{WHOLE}"))
        .otherwise(F.col(f"first_{CUT}"))
    )
    pairs = (
        variants.join(heads, ["key", "more"]).withColumn("rival", rival)
        .where(F.col("rival.place") < F.col("place"))
        .select("high", "low", F.col("rival.high").alias("rival_high"), F.col("rival.low").alias("rival_low")).distinct()
    )
    own = candidates.select("high", "low", "words")
    other = candidates.select(
        F.col("high").alias("rival_high"), F.col("low").alias("rival_low"), F.col("words").alias("rival_words")
    )

    def verify(batch: pa.RecordBatch) -> dict:
        near = [
            one_edit_apart(a.split(), b.split()) for a, b in zip(texts(batch, "words"), texts(batch, "rival_words"))
        ]
        mask = pa.array(near, pa.bool_())
        return {name: batch.column(name).filter(mask) for name in ("high", "low")}

    checked = pairs.join(own, ["high", "low"]).join(other, ["rival_high", "rival_low"])
    return map_batches(checked, verify, T.StructType([T.StructField("high", LONG), T.StructField("low", LONG)])).distinct()


def deduplicate_lines(documents: DataFrame, min_words: int = 10) -> DataFrame:
    """Remove from every text the lines that repeat an earlier line of the corpus.

    Lines are compared as sequences of words (white space apart), case kept.
    Earlier means a smaller ``doc_id``, then a smaller line number; null ids
    come last. A line is also removed when an earlier line is one word edit away
    and both have ``min_words`` words or more; with fewer words one word is too
    much of the line. A line is compared with all earlier lines, removed ones
    included. Lines without words stay.

    Returns all rows and columns of ``documents`` with the shortened ``text``,
    and adds ``n_lines`` (lines with words) and ``n_removed_lines`` (of those);
    columns of these names are replaced. A null text stays null. Rows that
    share a ``doc_id`` count as one document: repeated rows keep the same lines.
    Without an id, every different text is a document of its own.
    """
    lines = checkpointed(_distinct_lines(documents, min_words))
    candidates = checkpointed(_candidates(documents, lines, min_words))
    repeats = checkpointed(_near_repeats(candidates))
    kept = lines.join(repeats, ["high", "low"], "left_anti")
    kept = kept.groupBy("place.doc_id", "place.unnamed").agg(F.collect_list("low").alias("_kept_lines"))

    def work(batch: pa.RecordBatch) -> dict:
        out, totals, removed = [], [], []
        nulls = batch.column("text").is_null().to_pylist()
        for text, null, kept in zip(texts(batch), nulls, batch.column("_kept_lines").to_pylist()):
            left, stay, total, gone = set(kept or ()), [], 0, 0
            for line in text.split(b"\n"):
                if words := line.split():
                    total += 1
                    digest = line_digest(words)[1]
                    if digest not in left:
                        gone += 1
                        continue
                    left.remove(digest)
                stay.append(line)
            out.append(None if null else b"\n".join(stay))
            totals.append(total)
            removed.append(gone)
        new = {"text": pa.array(out, pa.binary()).cast(batch.schema.field("text").type), "n_lines": totals, "n_removed_lines": removed}
        return {name: batch.column(name) for name in batch.schema.names} | new

    documents = documents.drop("n_lines", "n_removed_lines")
    schema = with_columns(documents, n_lines=LONG, n_removed_lines=LONG)
    return map_batches(attach(documents, kept), work, schema)
