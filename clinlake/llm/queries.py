"""Jobs over the corpus tables, one per operator: each takes a session and the folder of the tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import (
    chat_format, decontamination, line_dedup, lm_scoring, mixing, quality_classifier, quality_rules, simhash, spelling,
    substring_dedup, token_alignment, url_filter, warc,
)
from clinlake.llm.common import read_table
from clinlake.llm.url_filter import PatternRule, SiteRule
from clinlake.sources.sinks import scratch_root

# Which sites and languages the crawl takes.
SITE_RULES = [
    SiteRule("com/", "allow"), SiteRule("example.com/en/", "block"), SiteRule("www.example.com/en/", "allow"),
    SiteRule("net/es/", "block"), SiteRule("net/fr/", "block"),
]
# Words in an address that mark advertising, gambling, adult and spam sites.
UNWANTED = [PatternRule(f"^{word}^", "block") for word in (
    "ads", "adult", "bets", "betting", "casino", "escort", "lottery", "pills", "poker", "porn", "spam", "viagra", "xxx",
)]


def substring_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds already."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.deduplicate_substrings(documents)


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the weakly supervised rules keep, with the counts behind it."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated archives and list the records found there."""
    path = f"{scratch_root(spark)}/archives/{uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), path, min_bytes=0)
    records = warc.join_originals(warc.read_archives(spark, path))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def classified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_classifier.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "longest_match",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the output."""
    talks = chat_format.format_conversations(conversations)
    turns, trained = chat_format.read_back(F.col("formatted")), chat_format.trained_text(F.col("segments"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return talks.select("conv_id", "in_order", "formatted", turns.alias("turns"), trained.alias("trained")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document to the documents labelled as good."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    # Labels grow with the documents, so they aren't sent to every executor.
    return lm_scoring.score_documents(documents, documents.join(good.hint("merge"), "doc_id", "left_semi"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, an earlier line."""
    return line_dedup.deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word of all texts, with the frequent word it is most likely a misspelling of."""
    found = spelling.group_spellings(read_table(spark, folder, "documents"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and a sentence-piece model correspond in every document."""
    files = token_alignment.tokenizer_folder()
    return token_alignment.align_tokenizers(
        read_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl takes each page, by its address."""
    judged = url_filter.filter_urls(read_table(spark, folder, "pages"), [*SITE_RULES, *UNWANTED])
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")
