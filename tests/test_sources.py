"""File sources: tables written as files and read back give the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablelearn.sources.delimited import read_delimited
from tests.conftest import data_root


def test_delimited_round_trip(spark):
    tracts = spark.read.parquet(os.path.join(data_root(), "sf0.001", "housing_tracts.parquet")).select("row_id", "f0", "lstat", "medv")
    folder = tempfile.mkdtemp(prefix="csv-")
    tracts.write.mode("overwrite").option("sep", "|").option("header", "false").csv(folder)
    schema = StructType([StructField("row_id", StringType()), StructField("f0", DoubleType()), StructField("lstat", DoubleType()), StructField("medv", DoubleType())])
    back = read_delimited(spark, folder, "|", schema)
    assert sorted(back.collect()) == sorted(tracts.collect())
