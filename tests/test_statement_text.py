"""Normal forms of statements."""

from pyspark.sql import functions as F

from fleetlens.functions.text import fingerprint


def test_lower_case_maps_each_letter_alone(spark):
    rows = spark.createDataFrame([("SELECT ΣΑΣ,  İD FROM T WHERE A = 'ΣΑΣ' AND B = 12.5",)], "text string")
    assert rows.select(fingerprint(F.col("text"))).first()[0] == "select σασ, id from t where a = ? and b = ?"
