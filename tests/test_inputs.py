"""Inputs that look right but are not; the rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchyard.functions.text import spell_digits
from switchyard.functions.timefn import iso_date_prefix
from switchyard.plans.sheets import parse_sheet_date
from switchyard.sources.chat import chat_update_scan

RESPONSE = '{"ok": true, "result": [{"update_id": 1, "message": {"message_id": 2, "text": "hi", "date": 5}}]}'


@pytest.mark.parametrize("tail, rows", [("", 1), (" ", 1), (" junk", 0), (", {}", 0), ("]", 0)])
def test_only_whole_json_responses_count(spark, tail, rows):
    polls = spark.createDataFrame([(1, RESPONSE + tail)], "poll_id long, response string")
    assert chat_update_scan(polls).count() == rows


def test_dates_must_be_complete(spark):
    text = spark.createDataFrame([("2026",), ("2026-01",), ("2026-01-05T10:00:00+03:00",)], "t string")
    assert [r[0] for r in text.select(iso_date_prefix(F.col("t"))).collect()] == [None, None, dt.date(2026, 1, 5)]
    text = spark.createDataFrame([("2026-01-01 23:59:60",), ("2026-01-01 23:59:59",)], "t string")
    assert [r[0] for r in text.select(parse_sheet_date(F.col("t"))).collect()] == [None, dt.datetime(2026, 1, 1, 23, 59, 59)]


def test_spelled_key_keeps_its_letters(spark):
    words = [str(i) * 2 for i in range(10)]
    assert spark.range(1).select(spell_digits(F.lit("SD-12"), words)).first()[0] == "SD-11 22 "
