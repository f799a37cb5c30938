"""One `(spark, folder)` function per job on the text tables (documents, labels, benchmark, pages) of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    collocations, decontaminate, language_id, line_rules, mixing, near_dups, repeated_passages, secrets, token_counts,
    token_files, toxicity, url_filter)
from fleetlens.session import work_dir


#: Target share of tokens per domain of the mixed collection.
MIX = {"good": 0.9, "low_quality": 0.08, "toxic": 0.02}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in its text."""
    return secrets.secret_spans(_table(spark, folder, "documents"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word and line counts and whether enough good text is left to keep it."""
    return line_rules.line_quality(_table(spark, folder, "documents")).drop("clean_text")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each whole document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones; `held_out` marks the rest."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language_id.is_held_out())
    filters = language_id.learn_filters(docs.where(~F.col("held_out")))
    return language_id.predict_languages(docs, filters).select(
        "doc_id", language_id.is_held_out().alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into sorted ORC files and index them from what the files hold."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    return token_files.token_index(spark, path)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of low quality and, knowing that, of toxicity; `toxic` at one half or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    chain = toxicity.learn_chain(docs.join(labels, "doc_id"), ["low_quality", "toxicity"])
    return toxicity.score_chain(docs, chain).withColumn("toxic", F.col("p_toxicity") >= 0.5)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, the address rule that fits it, and whether to allow or block it."""
    return url_filter.judge_pages(_table(spark, folder, "pages"))


def mixing_rates_for(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that bring `docs` to the target mix of good, low-quality and toxic text, learned from `labels`."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, "good")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "quality", "toxic"), "doc_id")
    return mixing.mixing_rates(docs, mixing.learn_domains(labelled, domain, list(MIX)), MIX)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain probabilities and the rate at which to draw it for the target mix."""
    return mixing_rates_for(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it stands there."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with how many words an earlier document already has, and a digest of the text without them."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two to four words that occur together far more often than apart."""
    return collocations.collocations(_table(spark, folder, "documents"))
