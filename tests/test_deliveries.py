"""Tables delivered as text: exact values, and errors before anything is written."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from factloom.operators.activity_map import explode_activity_json

SPARK_ERRORS = (PySparkException, Py4JJavaError)  # as raised while planning, or in a task
SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("pts", T.IntegerType()), T.StructField("share", T.FloatType()),
])


def deliver(folder: str, *records: str, header: str = "id,name,pts,share") -> str:
    path = os.path.join(folder, "delivery.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([header, *records]) + "\n")
    return path


def test_browser_maps_come_back_from_json(spark):
    stored = [(1, '{ "Chrome ": ["2023-01-05","2023-01-02"],\n "say \\"é\\"": [] }'), (2, "{}"), (3, None)]
    rows = explode_activity_json(spark.createDataFrame(stored, "user_id long, activity string")).collect()
    assert sorted(map(tuple, rows)) == [
        (1, "Chrome ", [dt.date(2023, 1, 2), dt.date(2023, 1, 5)], [20230102, 20230105]), (1, 'say "é"', [], [])
    ]


@pytest.mark.parametrize("text", [
    "", "null", "[]", '["2023-01-05"]', '{"a": null}', '{"a": "2023-01-05"}', '{"a": ["2023-02-30"]}',
    '{"a": ["2023-1-5"]}', '{"a": [null]}', '{"a": [20230105]}', '{"a": ["2023-01-05"]',
])
def test_other_json_is_an_error(spark, text):
    with pytest.raises(SPARK_ERRORS):
        explode_activity_json(spark.createDataFrame([(1, text)], "user_id long, activity string")).collect()
