"""The operators applied to stored tables.

Each job takes (spark, root), where ``root`` is a folder of Parquet tables:
``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import (byte_bpe, decontaminate, lexical_search, licences, line_dedup, passages, personal_data, quality_rules,
                            sharding, similarity_join, token_counts, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    encoded = byte_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), tokens)
    return byte_bpe.decode(encoded, tokens).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word runs overlap by nine tenths."""
    return similarity_join.jaccard_join(_table(spark, root, "documents"), n=3, num=90, den=100)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards by document id, with each document's shard if there were nine."""
    return sharding.shard_documents(_table(spark, root, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words in the documents."""
    found = decontaminate.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"), n=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, by a model fitted on two thirds of the labels.

    A hash of doc_id holds out the other third, so that the scores can be
    measured on labels the model hasn't seen.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and spans by kind."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.FORMATS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("base"), F.col("learned")).alias("spans"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of forty words or more that a document shares with an earlier one."""
    return passages.shared_passages(_table(spark, root, "documents"), least=40)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether it is kept.

    Short and repetitive documents fail at once; learned rules judge the rest.
    """
    judged = quality_rules.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("rule") == 0)).alias("kept"), "rule")


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens in each document and in each of its lines."""
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    return token_counts.count_section_tokens(_table(spark, root, "documents"), tokens, border="\n", rule="most")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, with coverage and place."""
    return licences.find_licences(_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted common terms."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines in each document, how many go because five documents repeat them, and a digest of the rest."""
    found = line_dedup.drop_repeated_lines(_table(spark, root, "documents"), min_chars=40, min_docs=5)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
