"""Ranks inside large groups: buckets fill evenly whatever the values, and positions stay exact."""

import pytest
from pyspark.sql import functions as F

from riskfold.operators.encoders import fit_ordinal_dictionary
from riskfold.operators.metrics import exact_auc
from riskfold.operators.ranking import even_bucket, exclusive_running_sum


@pytest.mark.parametrize("value, kind", [
    ("if(id = 7, 1e300, id / 1e6)", "double"),
    ("concat('the same beginning ', lpad(id, 5, '0'))", "string"),
])
def test_outliers_and_common_beginnings_spread_over_buckets(spark, value, kind):
    rows = spark.range(5000).select(F.lit("large").alias("g"), F.expr(value).cast(kind).alias("v"))
    small = spark.createDataFrame([("small", None), ("small", "1")], "g string, v string").select("g", F.col("v").cast(kind))
    found = exclusive_running_sum(even_bucket(rows.union(small), ["g"], "v", "b"), ["g"], "b", [F.col("v").asc_nulls_first()], F.lit(1), "place").toPandas()
    large = found[found["g"] == "large"].sort_values("v")
    assert large["place"].tolist() == list(range(5000))
    assert large["b"].is_monotonic_increasing and large["b"].value_counts().max() < 600
    assert found[found["g"] == "small"].sort_values("v", na_position="first")["place"].tolist() == [0, 1]


def test_auc_and_dictionary_with_such_values(spark):
    scores = spark.range(2000).select(F.lit(1).alias("g"), F.when(F.col("id") == 1999, 1e12).otherwise(F.col("id") * 1.0).alias("s"), (F.col("id") >= 500).cast("int").alias("y"))
    assert exact_auc(scores, ["g"], "s", "y").first()["auc"] == 1.0
    words = [None, "", *(f"a{i:04}" for i in range(900)), "ab", "é", "\U0001f600"]
    found = {r["value"]: r["code"] for r in fit_ordinal_dictionary(spark.createDataFrame([(w,) for w in words], "w string"), ["w"]).collect()}
    assert found == {w: i for i, w in enumerate(words)}
