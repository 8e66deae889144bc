"""Incidents of a sensor, and ordered processing in small chunks. Readings are made up for the tests."""

import os
import random
import subprocess
import sys

import pyspark
import pytest
from pyspark.sql import functions as F

from telemetra.operators import alerts
from telemetra.streaming import stateful
from tests.test_stream_restarts import SCHEMA, _readings, _replayed, _same

COLUMNS = ["id", "first_seq", "baseline", "readings", "min_temperature", "max_temperature", "closed_seq"]


def _by_steps(rows):
    """Incidents of ``(seq, id, temperature)`` in order, one reading at a time."""
    last, held, found = {}, {}, []
    for seq, key, value in sorted(rows):
        if key in held:
            incident = held[key]
            if abs(value - incident["baseline"]) <= 10:
                found.append((key, *_summary(held.pop(key)), seq))
            else:
                incident["values"].append(value)
        elif key in last and abs(value - last[key]) > 10:
            held[key] = {"first": seq, "baseline": last[key], "values": [value]}
        last[key] = value
    return found + [(key, *_summary(incident), None) for key, incident in held.items()]


def _summary(incident):
    values = incident["values"]
    return incident["first"], incident["baseline"], len(values), min(values), max(values)


def _ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: r[1])


@pytest.fixture
def small_chunks(spark):
    """Spark hands rows over in chunks of seven."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


def test_rows_come_in_order_whatever_their_chunks(spark, small_chunks):
    # Within a batch, rows are shuffled: neither chunks nor blocks of 16 positions hold neighbours only.
    rows = _readings(400)
    shuffled = [r for i in range(0, 400, 100) for r in random.Random(5).sample(rows[i:i + 100], 100)]

    def build(stream):
        return stream.select("id", "seq", "temperature").groupBy("id").transformWithStateInPandas(
            statefulProcessor=stateful.JumpAlertProcessor(width=16), outputStructType=stateful.JUMP_OUTPUT,
            outputMode="Append", timeMode="None")

    want = alerts.jump_alerts(spark.createDataFrame(rows, SCHEMA))
    assert want.filter(F.col("id") == "hot").count() > 50
    assert _same(_replayed(spark, shuffled, build), want, "seq", "id", "temperature", "previous_temperature")
