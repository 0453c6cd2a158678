"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source gets a share of all words by its weight, at most a fixed multiple
of its own size. Its documents are put in a random order and cut into blocks,
many even for a small source; the mix takes whole passes over the blocks, then
as much of a last pass as the target needs. A binary tree then splits the exact number of blocks per source
among the output shards: at each node, the left half gets as many blocks of
each source as a draw without replacement would give it. The shards draw their
blocks in order, so none is drawn twice, and each shard is shuffled by itself.

Everything is built from DataFrame and SQL functions, and every random choice
is a hash of the seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clinlake.llm.common import WORD, checkpointed

# Every source is cut into this many blocks at least, so that all shards can share it.
LEAST_BLOCKS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """Target words per source.

    ``sizes`` has ``source`` and ``source_size``. Sources sorted by code point,
    null last, get the weights in turn, repeating. They share the sum of all
    sizes by weight; a target stops at ``max_repeat`` times the source's size,
    and the excess goes to the others by weight until none is above. Adds
    ``source_no`` (from 1) and ``target``.
    """
    numbered = sizes.withColumn("source_no", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    shares = F.array(*[F.lit(float(w)) for w in weights])
    numbered = numbered.withColumn("weight", F.get(shares, F.pmod(F.col("source_no") - 1, F.lit(len(weights)))))
    # The sources with the least room per weight reach their limits first. The
    # fill level is the words per weight at which the others use up the rest.
    numbered = numbered.withColumn("limit", F.lit(float(max_repeat)) * F.col("source_size"))
    order = W.orderBy(F.col("limit") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("source_size").over(W.partitionBy())
    level = (total - full) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    levels = numbered.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    levels = levels.withColumn("level", F.max(fits).over(W.partitionBy()))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", "source_no", target.alias("target"))


def _uniform(*parts: str) -> str:
    """SQL for a number from 0 to 1 that hashes the given expressions."""
    return f"(shiftrightunsigned(xxhash64({', '.join(parts)}), 11) * {2.0 ** -53!r}D)"


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split exact block counts per source among ``shards`` shards.

    ``quotas`` is one row with the array ``left`` of block counts by source.
    Returns one row per shard: ``shard`` and its array ``left``. A node's
    children share its shards as evenly as possible, and its blocks in
    proportion; block by block, one goes left with the chance that a draw
    without replacement gives it, so the counts add up exactly.
    """
    nodes = quotas.select(F.lit(0).alias("shard"), F.lit(shards).alias("width"), "left")
    none = "cast(array() as array<bigint>)"
    for level in range(ceil(log2(shards)) if shards > 1 else 0):
        chance = _uniform(str(seed), str(level), "shard", "k", "i")
        draw = f"""
            aggregate(
                sequence(1, size(left)),
                named_struct('pool', total, 'room', room, 'taken', {none}),
                (s, k) -> aggregate(
                    if(left[k - 1] > 0, sequence(1L, left[k - 1]), {none}),
                    named_struct('pool', s.pool, 'room', s.room, 'n', 0L),
                    (t, i) -> if(
                        {chance} * t.pool < t.room,
                        named_struct('pool', t.pool - 1L, 'room', t.room - 1L, 'n', t.n + 1L),
                        named_struct('pool', t.pool - 1L, 'room', t.room, 'n', t.n)
                    ),
                    t -> named_struct('pool', t.pool, 'room', t.room, 'taken', array_append(s.taken, t.n))
                )
            ).taken
        """
        counted = nodes.withColumn("half", F.expr("cast(ceil(width / 2) as int)")).withColumn(
            "total", F.expr("aggregate(left, 0L, (a, b) -> a + b)")
        ).withColumn("room", F.expr("cast(round(total * half / width) as bigint)"))
        children = F.expr("""
            filter(array(
                named_struct('shard', shard, 'width', half, 'left', drawn),
                named_struct('shard', shard + half, 'width', width - half, 'left', zip_with(left, drawn, (a, b) -> a - b))
            ), c -> c.width > 0)
        """)
        nodes = counted.withColumn("drawn", F.expr(draw)).select(F.explode(children).alias("child")).select("child.*")
    return nodes.select("shard", "left")


def _deal_blocks(passes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give every block of every pass to one shard: adds ``shard`` to ``source_no, pass, block``."""
    order = W.partitionBy("source_no").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "block"))
    numbered = passes.withColumn("turn", F.row_number().over(order).cast("long"))
    counts = numbered.groupBy("source_no").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.agg(F.sort_array(F.collect_list(F.struct("source_no", "n"))).alias("by_source")).where("size(by_source) > 0")
    leaves = split_quotas(counts.select(F.col("by_source.n").alias("left"), "by_source.source_no"), shards, seed)
    # Quotas keep the order of the sources, so a position in the array names one.
    sources = counts.select(F.posexplode("by_source.source_no").alias("position", "source_no"))
    quotas = leaves.select("shard", F.posexplode("left").alias("position", "n")).join(sources, "position").where("n > 0")
    last = F.sum("n").over(W.partitionBy("source_no").orderBy("shard"))
    turns = quotas.withColumn("last", last).select(
        "source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("n") + 1, F.col("last"))).alias("turn")
    )
    return numbered.join(turns, ["source_no", "turn"]).drop("turn")


def plan_mix(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3,
    block_words: int = 1_000_000, shard_words: int = 16_000_000, seed: int = 0,
) -> DataFrame:
    """Decide how often and where the mix takes each document.

    Returns one row per row of ``documents``: ``doc_id``, ``source``, ``size``
    (its words), ``source_size``, ``target`` (of its source), ``copies`` (the
    shards that get it, one entry per copy) and ``mark``, a hash that tells
    texts with the same ``doc_id`` apart. ``block_words`` is the most that a
    block holds on average; small sources have smaller blocks.

    A null text has no words; a null source is a source of its own, the last
    one. Documents without words never count towards a target. Repeated rows
    are taken together. An empty table gives no rows.
    """
    sized = checkpointed(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark"),
    ))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(source_targets(sizes, weights, max_repeat))
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = max(1, ceil(total / shard_words))

    # Whole passes over a source, and the words that the last one takes.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(F.lit(0))
    targets = targets.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    ).withColumn("blocks", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / block_words))).withColumnRenamed("source", "_source")
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).drop("_source").withColumn(
        "block", F.pmod("mark", "blocks")
    )
    ahead = W.partitionBy("source_no").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = checkpointed(
        placed.groupBy("source_no", "block", "whole", "rest").agg(F.sum("size").alias("words"))
        .withColumn("rest", F.col("rest") - F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    )
    # The last pass takes whole blocks while they fit, and of the first that
    # doesn't, the documents that come first by hash, whatever their size.
    blocks = blocks.withColumn("split", F.expr("rest > 0 and rest < words"))
    room = F.max(F.when(F.col("split"), F.col("rest"))).over(W.partitionBy("source_no"))
    near = blocks.withColumn("room", room).where(F.col("split") | (F.col("room").isNotNull() & F.col("rest").between(-block_words, 0)))
    members = placed.where("size > 0").select("source_no", "block", "mark", "size").join(
        near.select("source_no", "block", "room"), ["source_no", "block"]
    ).groupBy("source_no", "room", "block", "mark").agg(F.sum("size").cast("double").alias("size"))
    members = members.withColumn("through", F.sum("size").over(W.partitionBy("source_no").orderBy("block", "mark")))
    fits, place = F.col("through") <= F.col("room"), F.struct("block", "mark")
    # Sizes only close the gap that is left, which is less than one document:
    # with the largest that fit, from up to ``block_words`` further on, and with
    # the smallest of the others if that comes nearer.
    close = """
        aggregate(reverse(sort_array(others)),
            named_struct('gap', gap, 'taken', first, 'over', cast(null as struct<size: double, place: struct<block: bigint, mark: bigint>>)),
            (s, m) -> if(m.size <= s.gap,
                named_struct('gap', s.gap - m.size, 'taken', array_append(s.taken, m.place), 'over', s.over),
                named_struct('gap', s.gap, 'taken', s.taken, 'over', m)),
            s -> if(s.over.size < 2 * s.gap, array_append(s.taken, s.over.place), s.taken))
    """
    partial = members.groupBy("source_no", "room").agg(
        F.collect_list(F.when(fits, place)).alias("first"),
        F.collect_list(F.when(~fits, F.struct("size", place.alias("place")))).alias("others"),
        (F.col("room") - F.coalesce(F.max(F.when(fits, F.col("through"))), F.lit(0.0))).alias("gap"),
    ).select("source_no", F.explode(F.expr(close)).alias("place")).groupBy("source_no", "place.block").agg(
        F.collect_list("place.mark").alias("marks")
    )
    last = F.when(F.col("rest") > 0, F.array("whole")).otherwise(F.array().cast("array<int>"))
    passes = blocks.select("source_no", "block", "whole", "split", F.explode(F.concat(
        F.when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1)).otherwise(F.array().cast("array<int>")), last
    )).alias("pass"))
    dealt = checkpointed(_deal_blocks(passes, shards, seed))
    # What the last pass takes in part goes to the shard of the block that it splits.
    in_part = F.expr("split and pass = whole")
    ends = dealt.where(in_part).select("source_no", F.col("shard").alias("end"))
    places = dealt.where(~in_part).groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("places"))
    dealt = places.join(partial.join(ends, "source_no"), ["source_no", "block"], "full")
    taken = F.expr("""
        concat(coalesce(places.shard, cast(array() as array<int>)),
            if(array_contains(marks, mark), array(end), cast(array() as array<int>)))
    """)
    return placed.join(dealt, ["source_no", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.coalesce(taken, F.array().cast("array<int>")).alias("copies"), "mark",
    )


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3, seed: int = 0, **sizes: int) -> DataFrame:
    """The mix itself: a row for every copy of a document that :func:`plan_mix` takes.

    Keeps all columns of ``documents`` and adds ``shard``; a column of that
    name is replaced. The rows of a shard lie together in random order, ready
    to be written. ``sizes`` are ``block_words`` and ``shard_words``.
    """
    plan = plan_mix(documents, weights, max_repeat, seed=seed, **sizes).where("size > 0")
    plan = plan.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "copies").dropDuplicates(["_id", "_mark"])
    marked = documents.drop("shard").withColumn("_mark_of", F.xxhash64(F.lit(seed), "doc_id", "text"))
    joined = marked.join(plan, marked["doc_id"].eqNullSafe(plan["_id"]) & (marked["_mark_of"] == plan["_mark"]))
    copies = joined.select(*[marked[c] for c in documents.drop("shard").columns], "_mark", F.posexplode("copies").alias("_copy", "shard"))
    order = F.xxhash64(F.lit(seed), "_mark", "_copy")
    return copies.repartition("shard").sortWithinPartitions("shard", order).drop("_mark", "_copy")
