"""Jobs over time windows, watermarks and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import health, holding, lateness, windows
from telemetra.plans.common import VALID_READINGS_CTE, keyed_numbers, readings, valid_readings
from telemetra.session import new_output_dir
from telemetra.sources.tables import read_table, read_table_stream
from telemetra.streaming.lateness import window_firings, windows_with_lateness

#: The windowed job's settings: 15 s windows, 3 s delay, 60 s allowed lateness.
WINDOW_S = 15
DELAY_S = 3
LATENESS_S = 60


def tumbling_min_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 15 s window: minimum temperature, ts of the last arrival."""
    return windows.tumbling_min_last(valid_readings(spark, data_dir), WINDOW_S)


def tumbling_min_max_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 15 s window: minimum temperature and largest ts."""
    return windows.tumbling_min_max_ts(valid_readings(spark, data_dir), WINDOW_S)


def tumbling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s window: minimum temperature."""
    return windows.window_min_count(valid_readings(spark, data_dir), 10, with_count=False)


def tumbling_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, 15 s windows shifted 5 s: minimum temperature and count."""
    return windows.window_min_count(valid_readings(spark, data_dir), 15, 15, 5)


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, 15 s windows every 10 s, offset 3 s: minimum temperature and count."""
    return windows.window_min_count(valid_readings(spark, data_dir), 15, 10, 3)


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, sessions closed by a gap of more than 10 s."""
    return windows.sessions(valid_readings(spark, data_dir), 10)


def processing_time_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s window of the arrival clock: minimum and count."""
    return windows.processing_time_windows(keyed_numbers(spark, data_dir), 10)


def sensor_hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour: count, min, max and last-arrived temperature."""
    return windows.hourly_extremes(valid_readings(spark, data_dir))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid reading, the watermark in force when it arrives."""
    df = valid_readings(spark, data_dir).select("seq", "ts")
    return lateness.with_watermark_trace(df, DELAY_S).select("seq", "watermark")


#: Inactivity timeout of the event-time timer job.
TIMER_TIMEOUT_S = 10


def event_time_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time inactivity timers per sensor: set on each reading, deleted by the next,
    fired by the watermark."""
    df = valid_readings(spark, data_dir).select("seq", "id", "ts")
    return lateness.inactivity_timers(df, TIMER_TIMEOUT_S, DELAY_S)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    df = valid_readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    return lateness.classify_lateness(df, WINDOW_S, DELAY_S, LATENESS_S)


def late_data_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading as on_time, late_ok or too_late for its window."""
    return _classified(spark, data_dir).select(
        "seq", "id", F.timestamp_seconds("_start").alias("window_start"), "class")


def window_firing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing, including refirings for late readings."""
    return lateness.firing_log(_classified(spark, data_dir))


def window_firing_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The firing log as a streaming query writes it, the same however its input is cut into batches.

    Late and invalid readings, open windows and the checkpoint go to the folder
    ``base``, by default a new one under the checkpoint root.
    """
    base = base or new_output_dir(spark, "window_firings")
    query = windows_with_lateness(read_table_stream(spark, data_dir, "sensor_readings"), f"{base}/tables",
                                  f"{base}/checkpoint", WINDOW_S, DELAY_S, LATENESS_S, available_now=True)
    query.awaitTermination()
    return window_firings(spark, f"{base}/tables")


def restated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sensor figures that late readings changed after publication."""
    return windows.restated_windows(valid_readings(spark, data_dir)).withColumnRenamed("window_start", "hour_start")


def sensor_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, invalid, re-sent and too late ones, jumps and the longest silence."""
    return health.daily_health(readings(spark, data_dir), size_s=WINDOW_S, delay_s=DELAY_S, lateness_s=LATENESS_S)


def lateness_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings each watermark delay would make late or lose."""
    return lateness.lateness_by_delay(_classified(spark, data_dir), WINDOW_S, DELAY_S, LATENESS_S)


def hourly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per sensor in which each temperature counts for as long as it held."""
    finite = valid_readings(spark, data_dir).filter(F.abs("temperature") < float("inf"))
    return holding.time_weighted_means(finite).withColumnRenamed("window_start", "hour_start")


def silent_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times when an input partition fell silent while others went on delivering."""
    return holding.silences(read_table(spark, data_dir, "partition_readings"), "source_partition").withColumnRenamed(
        "other_rows", "other_readings")


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings too late for their window."""
    return lateness.late_output(_classified(spark, data_dir))


def event_time_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final state of every window with accepted readings."""
    return lateness.final_windows(_classified(spark, data_dir), WINDOW_S)


def late_rows_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and window: on time, late accepted and dropped readings."""
    return lateness.lateness_counts(_classified(spark, data_dir))


def _start_sql(size: int, offset: int = 0) -> str:
    return f"(ts - (((ts - {offset}) % {size}) + {size}) % {size})"


_TS = "make_timestamp({} * 1000000)"

TUMBLING_MIN_LAST_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT id, {_TS.format(_start_sql(15))} AS window_start, {_TS.format('(' + _start_sql(15) + ' + 15)')} AS window_end,
  min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts
FROM valid GROUP BY id, {_start_sql(15)}"""

TUMBLING_MIN_MAX_TS_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT id, {_TS.format(_start_sql(15))} AS window_start, {_TS.format('(' + _start_sql(15) + ' + 15)')} AS window_end,
  min(temperature) AS min_temperature, max(ts) AS max_ts
FROM valid GROUP BY id, {_start_sql(15)}"""

TUMBLING_MIN_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT id, {_TS.format(_start_sql(10))} AS window_start, min(temperature) AS min_temperature
FROM valid GROUP BY id, {_start_sql(10)}"""

TUMBLING_OFFSET_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT id, {_TS.format(_start_sql(15, 5))} AS window_start, min(temperature) AS min_temperature,
  count(*)::BIGINT AS readings
FROM valid GROUP BY id, {_start_sql(15, 5)}"""

SLIDING_WINDOW_SQL = f"""WITH {VALID_READINGS_CTE},
starts AS (SELECT *, unnest([{_start_sql(10, 3)}, {_start_sql(10, 3)} - 10]) AS s FROM valid)
SELECT id, make_timestamp(s * 1000000) AS window_start, min(temperature) AS min_temperature,
  count(*)::BIGINT AS readings
FROM starts WHERE ts < s + 15 GROUP BY id, s"""

SESSION_WINDOW_SQL = f"""WITH {VALID_READINGS_CTE},
marked AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL
    OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) > 10 THEN 1 ELSE 0 END AS new_session FROM valid),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 10) * 1000000) AS session_end,
  count(*)::BIGINT AS readings, min(temperature) AS min_temperature
FROM numbered GROUP BY id, sid"""

PROCESSING_TIME_WINDOW_REPORT_SQL = """SELECT id,
  make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS window_start,
  min(temperature) AS min_temperature, count(*)::BIGINT AS readings
FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY ALL"""

SENSOR_HOURLY_EXTREMES_SQL = f"""WITH {VALID_READINGS_CTE}
SELECT id, {_TS.format(_start_sql(3600))} AS hour_start, count(*)::BIGINT AS readings,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  arg_max(temperature, seq) AS last_temperature
FROM valid GROUP BY id, {_start_sql(3600)}"""

_CLASSES = f"""{VALID_READINGS_CTE},
wm AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark,
  {_start_sql(15)} AS ws FROM valid),
classes AS (SELECT *, CASE WHEN watermark IS NULL OR watermark < ws + 15 THEN 'on_time'
  WHEN watermark < ws + 75 THEN 'late_ok' ELSE 'too_late' END AS class FROM wm)"""

WATERMARK_TRACE_SQL = f"WITH {_CLASSES} SELECT seq, watermark FROM classes"

LATE_DATA_CLASSIFY_SQL = f"WITH {_CLASSES} SELECT seq, id, make_timestamp(ws * 1000000) AS window_start, class FROM classes"

LATE_SIDE_OUTPUT_SQL = f"WITH {_CLASSES} SELECT seq, id, ts, temperature FROM classes WHERE class = 'too_late'"

LATE_ROWS_PER_WINDOW_SQL = f"""WITH {_CLASSES}
SELECT id, make_timestamp(ws * 1000000) AS window_start,
  count(*) FILTER (WHERE class = 'on_time')::BIGINT AS on_time,
  count(*) FILTER (WHERE class = 'late_ok')::BIGINT AS late_ok,
  count(*) FILTER (WHERE class = 'too_late')::BIGINT AS too_late
FROM classes GROUP BY id, ws"""

EVENT_TIME_WINDOW_JOB_SQL = f"""WITH {_CLASSES}
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
  min(temperature) AS min_temperature, arg_max(ts, seq) AS last_ts, count(*)::BIGINT AS accepted
FROM classes WHERE class IN ('on_time', 'late_ok') GROUP BY id, ws"""

WINDOW_FIRING_LOG_SQL = f"""WITH {_CLASSES},
acc AS (SELECT *, min(temperature) OVER (PARTITION BY id, ws ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_min,
  max(CASE WHEN class = 'on_time' THEN seq END) OVER (PARTITION BY id, ws) AS last_on_time
  FROM classes WHERE class IN ('on_time', 'late_ok'))
SELECT id, make_timestamp(ws * 1000000) AS window_start, seq AS through_seq,
  CASE WHEN class = 'on_time' THEN 'on_time' ELSE 'late' END AS kind,
  run_min AS min_temperature, ts AS last_ts
FROM acc WHERE class = 'late_ok' OR seq = last_on_time"""

#: The stream writes what the batch job computes.
WINDOW_FIRING_STREAM_SQL = WINDOW_FIRING_LOG_SQL

RESTATED_HOURS_SQL = f"""WITH {VALID_READINGS_CTE},
placed AS (SELECT *, ts - ((ts % 3600) + 3600) % 3600 AS h FROM valid),
timed AS (SELECT *, epoch_us(arrived_at) < (h + 3660) * 1000000 AS in_time FROM placed)
SELECT id, make_timestamp(h * 1000000) AS hour_start,
  count(*) FILTER (WHERE in_time)::BIGINT AS published_readings, min(temperature) FILTER (WHERE in_time) AS published_min,
  max(temperature) FILTER (WHERE in_time) AS published_max, count(*)::BIGINT AS readings,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(arrived_at) AS restated_at
FROM timed GROUP BY id, h HAVING NOT bool_and(in_time)"""

SENSOR_HEALTH_DAILY_SQL = f"""WITH {_CLASSES},
late AS (SELECT seq FROM classes WHERE class = 'too_late'),
numbers AS (SELECT seq, abs(temperature - lag(temperature) OVER (PARTITION BY id ORDER BY seq)) AS change
  FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
copies AS (SELECT seq FROM valid QUALIFY row_number() OVER (PARTITION BY id, ts, temperature ORDER BY seq) > 1),
gaps AS (SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY id ORDER BY seq)) AS gap
  FROM sensor_readings WHERE id IS NOT NULL)
SELECT id, CAST(arrived_at AS DATE) AS day, count(*)::BIGINT AS readings,
  count(*) FILTER (WHERE seq NOT IN (SELECT seq FROM valid))::BIGINT AS invalid,
  count(*) FILTER (WHERE seq IN (SELECT seq FROM copies))::BIGINT AS resent,
  count(*) FILTER (WHERE seq IN (SELECT seq FROM late))::BIGINT AS too_late,
  count(*) FILTER (WHERE seq IN (SELECT seq FROM numbers WHERE change > 10 AND NOT isnan(change)))::BIGINT AS jumps,
  (max(gap) // 1000000)::BIGINT AS longest_silence
FROM gaps GROUP BY id, CAST(arrived_at AS DATE)"""

#: Each delay from 0 to the first that makes all readings on time.
LATENESS_BY_DELAY_SQL = f"""WITH {VALID_READINGS_CTE},
seen AS (SELECT max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
  {_start_sql(15)} + 15 AS e FROM valid),
late AS (SELECT coalesce(reach - e, -1) AS behind, count(*) AS n FROM seen GROUP BY ALL),
delays AS (SELECT unnest(range(0, (SELECT greatest(max(behind) + 1, 0) + 1 FROM late)::BIGINT)) AS d)
SELECT d AS delay_seconds, sum(CASE WHEN behind < d THEN n ELSE 0 END)::BIGINT AS on_time,
  sum(CASE WHEN behind >= d AND behind - 60 < d THEN n ELSE 0 END)::BIGINT AS late_ok,
  sum(CASE WHEN behind - 60 >= d THEN n ELSE 0 END)::BIGINT AS too_late
FROM delays, late GROUP BY d"""

HOURLY_MEAN_TEMPERATURE_SQL = f"""WITH {VALID_READINGS_CTE},
single AS (SELECT id, ts, arg_max(temperature, seq) AS t FROM valid WHERE isfinite(temperature) GROUP BY id, ts),
held AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM single),
parts AS (SELECT *, unnest(range(ts - ts % 3600, until, 3600)) AS h FROM held WHERE until IS NOT NULL),
timed AS (SELECT *, least(until, h + 3600) - greatest(ts, h) AS s FROM parts)
SELECT id, make_timestamp(h * 1000000) AS hour_start, sum(s)::BIGINT AS covered_seconds, sum(t * s) / sum(s) AS mean_temperature
FROM timed GROUP BY id, h"""

SILENT_PARTITIONS_SQL = """WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY arrived_at, seq) AS n, count(*) OVER () AS total, max(arrived_at) OVER () AS latest
  FROM partition_readings),
followed AS (SELECT *, lead(arrived_at) OVER w AS until, lead(n) OVER w AS next_n FROM numbered
  WINDOW w AS (PARTITION BY source_partition ORDER BY arrived_at, seq))
SELECT source_partition, arrived_at AS silent_from, until AS silent_until,
  (coalesce(next_n, total + 1) - n - 1)::BIGINT AS other_readings
FROM followed WHERE epoch_us(coalesce(until, latest)) - epoch_us(arrived_at) > 1000000
  AND coalesce(next_n, total + 1) - n > 1"""
