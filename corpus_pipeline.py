"""Turn the documents of a folder into token files for training: clean, de-duplicated, decontaminated and mixed.

`STAGES` lists the stages in order. Each takes the session, the documents that the stage before it kept and the folder
of input tables; all but the last return documents with the same columns. `run` writes every stage's result as Parquet
below the session's shared checkpoint folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, jobs, language_id, mixing, near_dups, token_files
from fleetlens.session import work_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in a language that no document is labelled with."""
    predicted = language_id.predict_languages(docs, language_id.learn_filters(docs))
    return _without(docs, predicted.where(
        (F.col("lang_pred") == language_id.UNKNOWN) | (F.col("share") < language_id.MIN_SHARE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and repeated rows once.

    Rows are repeated if both id and text are equal. Rows without an id belong to no group; one of each text stays.
    """
    kept = _without(docs, near_dups.near_duplicates(docs).where(~F.col("kept")))
    return kept.withColumn("_digest", F.sha2("text", 256)).dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mixed_to_target(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents at their mixing rate; good text has a rate above one, so none of it is lost."""
    rates = jobs.mixing_rates_for(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    copies = rates.select("doc_id", mixing.drawn_copies().alias("_copies")).dropDuplicates(["doc_id"])
    return docs.join(copies, "doc_id", "left").withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))).select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids as ORC files and return the files' index."""
    path = work_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path)
    return token_files.token_index(spark, path)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed_to_target),
    ("token_files", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    root = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
