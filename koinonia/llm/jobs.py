"""One job per corpus operator.

Jobs on documents and vectors take (spark, folder), read whole tables and
return a DataFrame; those on conversations take the conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from koinonia.llm import (
    byte_bpe,
    chat_format,
    hard_negatives,
    jaccard_join,
    labelled,
    license_scan,
    mixing,
    passage_quality,
    prefix_trie,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    vector_near_copies,
)
from koinonia.llm.common import table, written


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document by weighted votes of simple rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    measured = written(quality_rules.measured(docs).drop("text"), "quality-measures")
    return quality_rules.judged(measured).select("doc_id", "judgement.*")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document, and the score of the best way to cut it."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.count(F.col("text"), token_counts.load(spark)).alias("found")).select("doc_id", "found.*")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with the share of each notice that was found and its place."""
    found = license_scan.scan(table(spark, folder, "documents"), license_scan.templates(spark))
    return found.withColumnRenamed("id", "doc_id")


def _classified(spark: SparkSession, folder: str, model, label: str, limit: float) -> DataFrame:
    docs = table(spark, folder, "documents").select("doc_id", "text")
    network = model.train(*labelled.sample(docs, table(spark, folder, "labels"), label))
    scored = docs.select("doc_id", labelled.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text"), network, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, by attention over its passages."""
    return _classified(spark, folder, passage_quality, "quality", 0.7)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, by its most toxic window of words."""
    return _classified(spark, folder, toxicity, "toxic", 0.3)


def join_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by shared four-word shingles, at 85 percent or more."""
    found = jaccard_join.similar_classes(table(spark, folder, "documents"), length=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among the embeddings of each label, at a cosine of 0.98 or more."""
    found = vector_near_copies.near_copies(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def find_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages of fifty words or more with others, with the spans of words."""
    found = repeated_passages.repeated_passages(table(spark, folder, "documents"))
    length = lambda spans: F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["first"])
    return found.select(F.col("id").alias("doc_id"), length(F.col("shared")).alias("n_shared_words"), length(F.col("later")).alias("n_later_words"),
                        F.col("shared").alias("shared_spans"), F.col("later").alias("later_spans"))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the bytes they decode to."""
    model = byte_bpe.load(spark)
    docs = table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), model).alias("token_ids"))
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), model), 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in shuffled order."""
    return mixing.mix(table(spark, folder, "documents"), key=["doc_id"], copy="copy")


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of what can be read back from the result."""
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("conv_id", "text", chat_format.read_back("text", "spans").alias("read"))
    whole = F.array_join(F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("read.turns").cast("bigint").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("read.learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("read.learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("text").cast("bigint").alias("formatted_chars"))


def count_shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, with its members and the text that they need not repeat."""
    return prefix_trie.prefix_trie(conversations).withColumnsRenamed({"saved": "saved_tokens", "ends": "ends_sha256"})


def mine_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector."""
    return hard_negatives.mine(vectors)
