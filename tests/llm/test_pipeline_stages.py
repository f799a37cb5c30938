"""What single stages of the corpus pipeline keep."""

import os

import corpus_pipeline


def test_unlabelled_languages_are_dropped(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    short = docs.where("doc_id % 4 = 1").selectExpr(
        "doc_id + 1000000", "CAST(NULL AS string)", "array_join(slice(split(text, ' '), 6, 3), ' ')").toDF(
        *docs.columns).where("text RLIKE '[a-z]{3}'")
    # Made-up texts in languages that no document is labelled with.
    foreign = spark.createDataFrame([
        (-1, None, "Это предложение на русском языке, которого никто не размечал."), (-2, None, "Привет"),
        (-3, None, "Tämä on suomenkielinen lause, jota kukaan ei ole merkinnyt.")], docs.schema)
    kept = corpus_pipeline.known_languages(spark, docs.union(short).union(foreign), folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {-1, -2, -3}
    given = {r.doc_id for r in docs.union(short).collect()}
    assert len(given - ids) <= 0.002 * len(given)


def test_repeated_rows_stay_once(spark):
    # Made-up rows: a document delivered twice, and two texts without an id, one of them twice.
    rows = [(1, "a document that was delivered twice"), (2, "another document with its own words")]
    rows += [rows[0], (None, "a text without an id"), (None, "a text without an id"), (None, "one more"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted({str(r) for r in docs.collect()})
