"""Reading landed JSON: whole arrays only, and typed fields. The texts are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapcast.functions.json import count_field, json_array, json_elements, timestamp_field, timestamp_text_ok
from snapcast.session import configure


@pytest.mark.parametrize("text, records", [
    ("[]", 0), ('[{"a":1},null]', 2), (' [1, 2]\n', 2), ('[{"a":1,"a":2}]', 1),
    ('[{"a":1}]xyz', None), ("[1][2]", None), ("[1]]", None), ("[1]}", None), ('{"a":[1]}', None), ("[1,", None), ("", None), (None, None),
    ('[1],"x":1', None), ('[1],"file":[2,3,4]', None), ("[1],[2]", None), ("['a']", None), ("[NaN]", None),
])
def test_only_whole_arrays_are_read(spark, text, records):
    df = configure(spark).createDataFrame([(text,)], "t string")
    assert df.select(F.size(json_array("t")), json_array("t").isNull()).first()[:] == (records, records is None)


def test_elements_keep_their_text(spark):
    df = configure(spark).createDataFrame([('[{"b":1.0,"a":"é"}, 2.5, "x\\ty", null, [1.0], true, "null"]',)], "t string")
    texts = df.select(json_elements("t").alias("e")).select("e.text").first()["text"]
    assert texts == ['{"b":1.0,"a":"é"}', "2.5", '"x\\ty"', "null", "[1.0]", "true", '"null"']


def test_files_may_be_larger_than_a_variant(spark):
    record = F.concat(F.lit('{"id":"'), F.repeat(F.lit("x"), (F.col("id") % 1 + 1000).cast("int")), F.lit('"}'))
    text = F.concat(F.lit("["), F.array_join(F.collect_list(record), ","), F.lit("]"))
    df = configure(spark).range(0, 135_000, 1, 1).agg(text.alias("t")).select(F.length("t"), F.size(json_array("t")))
    assert df.first()[:] == (136_350_001, 135_000)


def _field(spark, value, fn):
    df = configure(spark).createDataFrame([(f'{{"v":{value}}}',)], "t string")
    return df.select(fn(F.try_parse_json("t"), "v")).first()[0]


@pytest.mark.parametrize("value, count", [
    ("12.4999999", 12), ("12.5", 13), ('"-0.5"', -1), ("12.0", 12), ('"n/a"', None), ("9223372036854775807", 2**63 - 1)])
def test_counts_are_rounded_once(spark, value, count):
    assert _field(spark, value, count_field) == count


@pytest.mark.parametrize("value, time", [
    ('"2026-02-01T10:00:00Z"', dt.datetime(2026, 2, 1, 10)), ('"2026-02-01T10:00:00+02:00"', dt.datetime(2026, 2, 1, 8)),
    ('"20260201T100000Z"', dt.datetime(2026, 2, 1, 10)), ('"2026-02-01T10:00Z"', dt.datetime(2026, 2, 1, 10)),
    ('"12:30:00"', None), ('"2026-02-01"', None), ('"2026"', None), ("2026", None)])
def test_only_full_date_times_are_read(spark, value, time):
    assert _field(spark, value, timestamp_field) == time
    assert bool(_field(spark, value, timestamp_text_ok)) == (time is not None)
