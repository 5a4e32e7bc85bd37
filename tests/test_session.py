"""Times without a zone are UTC, and intermediates survive and go as asked."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from netledger.plans import jobs
from netledger.session import Scratch


def test_literal_times_do_not_depend_on_the_machines_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        value = spark.range(1).select(F.unix_micros(jobs._lit_ts(dt.datetime(1970, 1, 2))).alias("t")).first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert value == 86_400_000_000


def test_scratch_tables_can_be_read_until_dropped(spark):
    scratch = Scratch(spark)
    stored = scratch.write("numbers", spark.range(5).withColumn("r", F.rand()))
    assert stored.collect() == stored.collect()
    with pytest.raises(ValueError, match="exists"):
        scratch.write("numbers", stored)
    folder = scratch.root.removeprefix("file:") + "/numbers"
    assert os.path.isdir(folder)
    scratch.drop("numbers")
    assert not os.path.exists(folder)
