"""Exact results on small inputs: the bundled sensor file, literal rows, and
worked traces for lateness and timers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.operators import alerts, lateness, rolling, routing, windows, wordcount
from telemetra.operators.dedupe import first_arrival

READING = "seq bigint, id string, ts bigint, temperature double"

#: The bundled seven-row sensor file, with arrival positions 1-7.
SENSOR_FILE = [
    (1, "1", 1547718199, 35.8), (2, "6", 1547718201, 15.4), (3, "7", 1547718202, 6.7),
    (4, "10", 1547718205, 38.1), (5, "1", 1547718205, 38.1), (6, "1", 1547718290, 24.0),
    (7, "1", 1547718285, 24.0),
]
BASE = 1547718000
MIXED = [(1, "1", 1, 100.0), (2, "2", 2, 100.0), (3, "3", 3, 100.0), (4, "1", 4, 101.0), (5, "1", 2, 99.0)]
EQUAL = [(1, "1", 1, 100.0), (2, "2", 2, 100.0), (3, "3", 3, 100.0), (4, "1", 4, 100.0)]


@pytest.fixture(scope="module")
def sensor(spark):
    return spark.createDataFrame(SENSOR_FILE, READING)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()] if "seq" in df.columns \
        else sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("width", [1, 2, 1 << 20])
def test_rolling_on_sensor_file(spark, sensor, width):
    one = lambda df: df.filter(F.col("id") == "1")
    by = rolling.rolling_min_by(sensor, width=width)
    assert [(ts - BASE, t) for ts, t in rows(one(by), "ts", "temperature")] == \
        [(199, 35.8), (199, 35.8), (290, 24.0), (290, 24.0)]
    red = rolling.rolling_reduce(sensor, width=width)
    assert [(ts - BASE, t) for t, ts in rows(one(red), "min_temperature", "max_ts")] == \
        [(199, 35.8), (205, 35.8), (290, 24.0), (290, 24.0)]
    mixed = rolling.rolling_reduce(spark.createDataFrame(MIXED, READING), width=width)
    assert rows(one(mixed), "max_ts", "min_temperature") == [(1, 100.0), (4, 100.0), (4, 99.0)]
    mx = rolling.rolling_extreme(spark.createDataFrame(EQUAL, READING), how="max", width=width)
    assert rows(one(mx), "ts", "temperature") == [(1, 100.0), (1, 100.0)]
    counted = rolling.running_count(sensor, width=width)
    assert rows(one(counted), "running_count")[-1] == (4,)
    first = rolling.first_value_and_current(sensor, width=width)
    last = one(first).orderBy(F.desc("seq")).first()
    assert (last["ts"] - BASE, last["first_temperature"]) == (285, 35.8)


def test_routing(spark, sensor):
    mixed = spark.createDataFrame(MIXED, READING)
    tagged = routing.split_by_threshold(mixed, 100.0)
    assert rows(tagged.filter(F.col("tag") == "high"), "id", "ts", "temperature") == [("1", 4, 101.0)]
    tags = routing.tag_readings(sensor, 30.0, "sensor_1")
    assert [r[0] for r in rows(routing.select_tags(tags, ["high"]), "seq")] == [1, 4, 5]
    assert [r[0] for r in rows(routing.select_tags(tags, ["low"]), "seq")] == [2, 3, 6, 7]
    assert routing.select_tags(tags, ["first"]).count() == 0
    edge = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 2, 30.1)], READING)
    assert rows(routing.route_side_output(edge), "output") == [("low",), ("main",)]


def test_union_and_connect(spark):
    mixed = spark.createDataFrame(MIXED, READING)
    united = routing.union_streams(mixed.filter("seq <= 3"), mixed.filter("seq > 3"))
    kept = united.filter((F.col("id") == "1") & (F.col("temperature") == 100.0))
    assert rows(kept, "id", "ts", "temperature") == [("1", 1, 100.0)]
    strings = spark.createDataFrame([("2",), ("3",)], "s string")
    merged = routing.connect_values(mixed.filter("seq <= 3"), "id", strings, "s")
    assert sorted(r.value for r in merged.collect()) == ["1", "2", "2", "3", "3"]


def test_jump_alert(spark, sensor):
    out = alerts.jump_alerts(sensor, 10.0, width=2)
    assert rows(out, "seq") == [(6,)]
    edge = spark.createDataFrame([(1, "a", 1, 10.0), (2, "a", 2, 20.0), (3, "a", 3, 30.5)], READING)
    assert rows(alerts.jump_alerts(edge, 10.0), "seq") == [(3,)]


def test_windows_on_sensor_file(spark, sensor):
    one = lambda df: df.filter(F.col("id") == "1")
    w1 = windows.tumbling_min_last(sensor, 15)
    got = sorted((int(r.window_start.timestamp()) - BASE, r.min_temperature, r.last_ts - BASE)
                 for r in one(w1).collect())
    assert got == [(195, 35.8, 205), (285, 24.0, 285)]
    w2 = windows.tumbling_min_max_ts(sensor, 15)
    got = sorted((int(r.window_start.timestamp()) - BASE, r.max_ts - BASE) for r in one(w2).collect())
    assert got == [(195, 205), (285, 290)]
    w6 = windows.window_min_count(sensor, 15, 15, 5)
    got = sorted((int(r.window_start.timestamp()) - BASE, r.readings) for r in one(w6).collect())
    assert got == [(185, 1), (200, 1), (275, 1), (290, 1)]
    w7 = windows.window_min_count(sensor, 15, 10, 3)
    got = sorted((int(r.window_start.timestamp()) - BASE, r.readings) for r in one(w7).collect())
    assert got == [(193, 2), (203, 1), (273, 1), (283, 2)]
    w8 = windows.sessions(sensor, 10)
    got = sorted((int(r.session_start.timestamp()) - BASE, int(r.session_end.timestamp()) - BASE, r.readings)
                 for r in one(w8).collect())
    assert got == [(199, 215, 2), (285, 300, 2)]
    gap = spark.createDataFrame([(1, "a", 0, 1.0), (2, "a", 10, 1.0), (3, "a", 21, 1.0)], READING)
    assert sorted(r.readings for r in windows.sessions(gap, 10).collect()) == [1, 2]


def test_count_window(spark):
    seven = spark.createDataFrame([(i, "a", i, float(i)) for i in range(1, 8)], READING)
    out = rolling.count_groups(seven, 3, width=2)
    assert rows(out, "first_seq", "last_seq", "min_temperature") == [(1, 3, 1.0), (4, 6, 4.0)]


def test_no_late_rows_in_sensor_file(spark, sensor):
    classified = lateness.classify_lateness(sensor, 15, 3, 60)
    assert lateness.late_output(classified).count() == 0
    seven = classified.filter("seq = 7").first()
    assert seven["watermark"] == 1547718287


#: (seq, event time, value) of the lateness trace, one key.
TRACE = [(1, 1, 30.0), (2, 18, 25.0), (3, 5, 20.0), (4, 77, 26.0), (5, 6, 10.0), (6, 78, 27.0),
         (7, 7, 5.0), (8, 79, 28.0), (9, 8, 1.0)]


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_lateness_trace(spark, width):
    df = spark.createDataFrame([(s, "k", t, v) for s, t, v in TRACE], READING)
    classified = lateness.classify_lateness(df, 15, 3, 60, width=width)
    assert [r["class"] for r in classified.orderBy("seq").collect()] == \
        ["on_time", "on_time", "late_ok", "on_time", "late_ok", "on_time", "too_late", "on_time", "too_late"]
    assert [r["watermark"] for r in classified.orderBy("seq").collect()] == [None, -2, 15, 15, 74, 74, 75, 75, 76]
    log = lateness.firing_log(classified)
    got = sorted((int(r.window_start.timestamp()), r.through_seq, r.kind, r.min_temperature, r.last_ts)
                 for r in log.collect())
    assert got == [(0, 1, "on_time", 30.0, 1), (0, 3, "late", 20.0, 5), (0, 5, "late", 10.0, 6),
                   (15, 2, "on_time", 25.0, 18), (75, 8, "on_time", 26.0, 79)]
    final = lateness.final_windows(classified, 15)
    got = sorted((int(r.window_start.timestamp()), r.min_temperature, r.last_ts, r.accepted)
                 for r in final.collect())
    assert got == [(0, 10.0, 6, 3), (15, 25.0, 18, 1), (75, 26.0, 79, 3)]
    assert rows(lateness.late_output(classified), "seq") == [(7,), (9,)]


RISING = [
    ([(0, 1.0), (4, 2.0), (8, 3.0)], [(0, 3, 10, 30)]),
    ([(0, 1.0), (4, 1.0)], [(4, 2, 14, 24)]),
    ([(0, 5.0), (12, 4.0)], [(0, 1, 10, 10), (12, 1, 22, 22)]),
    ([(0, 5.0), (10, 4.0)], [(0, 1, 10, 10), (10, 2, 20, 30)]),
    ([(0, 5.0)], [(0, 3, 10, 30)]),
]


@pytest.mark.parametrize("case", range(len(RISING)))
def test_rising_alert(spark, case):
    readings, want = RISING[case]
    epoch = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(i + 1, "k", v, epoch + dt.timedelta(seconds=t)) for i, (t, v) in enumerate(readings)]
    data.append((100, "horizon", 0.0, epoch + dt.timedelta(seconds=30)))
    df = spark.createDataFrame(data, "seq bigint, id string, temperature double, arrived_at timestamp")
    out = alerts.rising_chains(df, 10, width=1).filter(F.col("id") == "k")
    sec = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - epoch).total_seconds()) if t.tzinfo is None \
        else int((t - epoch).total_seconds())
    got = sorted((sec(r.armed_at), r.alert_count, sec(r.first_alert), sec(r.last_alert)) for r in out.collect())
    assert got == want


def test_word_counts(spark):
    hello = spark.createDataFrame([(1, "hello world"), (2, "hello spark"), (3, "how are you")],
                                  "line_id bigint, value string")
    counts = {r.word: r["count"] for r in wordcount.word_counts(hello).collect()}
    assert counts == {"hello": 2, "world": 1, "spark": 1, "how": 1, "are": 1, "you": 1}
    sentences = spark.createDataFrame([(1, "this a book"), (2, "i love china"), (3, "i am chinese")],
                                      "line_id bigint, value string")
    counts = {r.word: r["count"] for r in wordcount.word_counts(sentences).collect()}
    assert counts["i"] == 2 and len(counts) == 8
    running = wordcount.running_word_counts(hello, width=1)
    got = sorted((r.line_id, r.position, r.word, r.running_count) for r in running.collect())
    assert got[:3] == [(1, 1, "hello", 1), (1, 2, "world", 1), (2, 1, "hello", 2)]


def test_side_output_and_sources(spark, tmp_path):
    from telemetra.sources import as_topic_frame, literal_rows, read_text_lines
    from telemetra.operators.parsing import relay_values

    readings = literal_rows(spark, [(1, "a", 1, 30.0), (2, "b", 2, 31.0)], READING)
    routed = routing.route_side_output(readings, 30.0)
    low = routing.side_output(routed, "low", as_tuple=True).collect()
    assert [(r.seq, tuple(r.reading)) for r in low] == [(1, ("a", 1, 30.0))]
    assert [r.seq for r in routing.side_output(routed, "main").collect()] == [2]

    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "part.txt").write_text("a,1,2\n\nb,2\n")
    text = read_text_lines(spark, str(folder))
    assert [r.value for r in text.collect()] == ["a,1,2", "", "b,2"]

    captured = spark.createDataFrame(
        [(1, "telemetry.raw", 0, 7, "a", "a,1,2.5", None)],
        "arrival_seq bigint, topic string, kafka_partition int, msg_offset bigint, msg_key string, "
        "value string, arrived_at timestamp")
    frame = as_topic_frame(captured)
    assert frame.columns == ["arrival_seq", "topic", "partition", "offset", "key", "value", "timestamp"]
    assert [r.value for r in relay_values(frame).collect()] == ["(a,1,2.5)"]


def test_first_arrival_keeps_the_sign_of_zero(spark):
    copies = spark.createDataFrame([(1, "a", 1, -0.0), (2, "a", 1, 0.0)], READING)
    kept = first_arrival(copies, ["id", "ts", "temperature"], "seq").collect()
    assert [(r.seq, str(r.temperature)) for r in kept] == [(1, "-0.0")]


def test_no_jump_between_equal_infinities(spark):
    inf = float("inf")
    rows = spark.createDataFrame([(1, "a", 1, inf), (2, "a", 2, inf), (3, "a", 3, -inf)], READING)
    assert [r.seq for r in alerts.jump_alerts(rows).collect()] == [3]


def test_relay_records_what_it_rejects(spark, tmp_path):
    from telemetra.plans.messages import kafka_relay
    from telemetra.sources.tables import READING_LINES

    rows = [(1, "telemetry.raw", 0, 1, None, "a,1,2.5", None), (2, "telemetry.raw", 0, 2, None, "a,1", None)]
    spark.createDataFrame(rows, READING_LINES).write.parquet(f"{tmp_path}/reading_lines.parquet")
    assert [r.value for r in kafka_relay(spark, str(tmp_path), f"{tmp_path}/rejects").collect()] == ["(a,1,2.5)"]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [(2, "a,1", "too_few_fields")]
