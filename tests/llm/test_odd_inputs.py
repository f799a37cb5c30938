"""Signs that are no letters, and tables with columns named like results."""

from pyspark.sql import functions as F

from fleetlens.llm import jobs, language_id
from tests.helpers import data_root


def test_numbers_and_signs_have_no_language(spark):
    known = spark.createDataFrame([(k, "the cat and the dog", "en") for k in range(5)], "doc_id long, text string, lang string")
    signs = spark.createDataFrame([(9, "10 ²", None), (10, "½ 3", None)], known.schema)
    found = language_id.predict_languages(signs, language_id.learn_filters(known)).collect()
    assert {r.lang_pred for r in found} == {"und"}


def test_toxic_documents_with_clashing_columns(spark, scratch):
    source = str(data_root() / "sf0.001")
    spark.read.parquet(f"{source}/documents.parquet").withColumns(
        {"toxicity": F.lit("x"), "low_quality": F.lit("y")}).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet").count()
    assert jobs.toxic_documents(spark, scratch).count() == docs
