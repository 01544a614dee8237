"""Late and broken landing files, strict staging of dates, and equal values."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rateloom.functions.dates import parse_dmy_day, parse_instant, parse_iso_day
from rateloom.operators.analytics import sigma_outliers


def land(root, name, content, age_days=0):
    folder = f"{root}/desk/dolarapi"
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "wb") as out:
        out.write(content)
    moment = 1_780_000_000 - age_days * 86_400
    os.utime(path, (moment, moment))


@pytest.mark.parametrize("parse", [parse_iso_day, parse_dmy_day, parse_instant])
def test_strict_parsing_fails_on_a_bad_text(spark, parse):
    df = spark.createDataFrame([("bad",), (None,)], "t string")
    assert [r[0] for r in df.select(parse("t")).collect()] == [None, None]
    assert df.where("t is null").select(parse("t", strict=True)).collect()[0][0] is None
    with pytest.raises(PySparkException):
        df.select(parse("t", strict=True)).collect()


@pytest.mark.parametrize("value", [17.1, 0.1])
def test_equal_values_have_no_outliers(spark, value):
    df = spark.range(10).select(F.lit("m").alias("market"), F.lit(value).alias("v"))
    assert sigma_outliers(df, "v", ["market"]).count() == 0
