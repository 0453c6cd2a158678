"""The corpus pipeline: from raw documents to a deduplicated, clean and mixed training corpus.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of the other tables. ``run`` applies
them to the documents of a folder and stores the result of every stage on
shared storage, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import decontamination, line_dedup, mixing, quality_classifier, simhash
from clinlake.llm.common import read_table
from clinlake.sources.sinks import scratch_root


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; a text scored as bad goes."""
    return quality_classifier.remove_bad(docs, read_table(spark, sf_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; ``n_chars`` follows the shortened text."""
    shortened = line_dedup.deduplicate_lines(docs).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return shortened
    return shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, dealt out to shuffled shards."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the mixed corpus."""
    folder = f"{scratch_root(spark)}/corpus/{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
