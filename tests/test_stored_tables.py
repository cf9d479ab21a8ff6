"""Loads into stored tables add up and never erase each other.  All records are made up for the tests."""

import datetime as dt

import pytest

from builders import Raw
from eventloom.functions.quantiles import exact_percentiles
from eventloom.operators import decode
from eventloom.sources import landing
from pyspark.sql import functions as F


def test_landing_again_under_a_file_root_adds_nothing(spark, scratch):
    raw = Raw().add("mongodb_cdc", "{}", "2026-03-02T10:00:00").add("mongodb_cdc", None, "2026-03-02T10:00:01").df(spark)
    now = F.lit(dt.datetime(2026, 3, 2, 12))
    for _ in range(2):
        assert landing.land_raw(spark, raw, f"file:{scratch}/raw", now).count() == 2


def test_percentiles_of_very_large_values(spark):
    sixteen_years = 16 * 365 * 86400 * 10**6
    rows = [("a", sixteen_years, 3), ("a", 5, 2), ("b", 2**62 + 7, 1)]
    got = exact_percentiles(spark.createDataFrame(rows, "k string, lag_ms long, c long"), ["k"], {"p50": 0.5}).collect()
    assert {r.k: r.p50 for r in got} == {"a": sixteen_years, "b": 2**62 + 7}
