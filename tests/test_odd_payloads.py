"""Payloads and times with unusual keys, nesting and ranges never stop a job."""

import json

import pytest

from eventlake.functions.payload import parse_object, top_level_types


def deep(levels: int):
    return {"a": deep(levels - 1), "b": [1]} if levels else 1


@pytest.mark.parametrize("value, name", [
    ([], "ARRAY<VOID>"), ([{}], "ARRAY<OBJECT>"), ([{"x": 1}, {"y": [2]}], "ARRAY<OBJECT>"),
    ([{"x": 1}, None], "ARRAY"), ([1, 2], "ARRAY"), (deep(10), "OBJECT"), (None, "VOID"),
    ("text", "STRING"), (True, "BOOLEAN"), (5, "BIGINT")])
def test_types_of_odd_values(spark, value, name):
    keys = ["plain", "a, b", "a: b", "with space", "with-hyphen", "quo'te"]
    row = spark.createDataFrame([(json.dumps({k: value for k in keys}),)], "p string")
    found = row.select(top_level_types(parse_object("p")).alias("t")).first().t
    assert found == dict.fromkeys(keys, name)
