"""Jobs over raw topic messages and typed readings: parse, validate, relay, de-duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.readings import rejection_reason
from telemetra.operators import parsing, recovery
from telemetra.operators.dedupe import first_arrival
from telemetra.operators.offsets import missing_runs
from telemetra.operators.routing import connect_values
from telemetra.plans.common import lines, readings
from telemetra.session import new_output_dir
from telemetra.sources.tables import read_table_stream
from telemetra.streaming import curation

RELAY_INPUT_TOPIC = "telemetry.raw"
RELAY_OUTPUT_TOPIC = "sinktest"


def parse_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages as typed readings; bad ones go to the quarantine (see parsing)."""
    return parsing.parsed_readings(parsing.classify_messages(lines(spark, data_dir)))


def parse_reading_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of :func:`parse_reading_lines`: raw value and reason."""
    return parsing.quarantined_messages(parsing.classify_messages(lines(spark, data_dir)))


def parse_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three comma-separated fields of every message, unconverted."""
    return parsing.raw_fields(lines(spark, data_dir))


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and parse outcome."""
    return parsing.message_outcomes(parsing.classify_messages(lines(spark, data_dir)))


def _relayed(messages: DataFrame, rejects: str) -> DataFrame:
    """Messages as tuple text; those that can't be relayed are written to the folder ``rejects``."""
    parsing.relay_rejects(messages).write.parquet(rejects)
    return parsing.relay_values(messages)


def kafka_relay(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Messages of the input topic rewritten as tuple text for the output topic.

    Rejected messages are recorded with their reason in ``rejects``, by
    default a new folder under the checkpoint root.
    """
    raw = lines(spark, data_dir).filter(F.col("topic") == RELAY_INPUT_TOPIC)
    return _relayed(raw, rejects or new_output_dir(spark, "relay_rejects"))


def file_to_topic(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Every message line, as from a text file, rewritten as tuple text; rejects as above."""
    return _relayed(lines(spark, data_dir), rejects or new_output_dir(spark, "file_rejects"))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the first failing check, or ``ok``."""
    df = readings(spark, data_dir)
    reason = rejection_reason(F.col("id"), F.col("ts"), F.col("temperature"), F.col("arrived_at"))
    return df.select("seq", "id", "ts", "temperature", reason.alias("reason"))


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each (topic, partition, offset)."""
    return first_arrival(lines(spark, data_dir), ["topic", "kafka_partition", "msg_offset"],
                         "arrival_seq")


def dedupe_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each (id, ts, temperature) among readings with id and ts."""
    df = readings(spark, data_dir).filter(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return first_arrival(df, ["id", "ts", "temperature"], "seq")


def curate_topic_readings(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The feed end to end, as a stream: a table of clean readings by day that holds each reading once.

    Tables, quarantine and checkpoint go to the folder ``base``, by default a
    new one under the checkpoint root; a run with the same folder goes on
    where the last one ended.
    """
    base = base or new_output_dir(spark, "curated_readings")
    query = curation.curate_readings(read_table_stream(spark, data_dir, "reading_lines"), f"{base}/tables",
                                     f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return curation.curated_readings(spark, f"{base}/tables")


def missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets that never arrived in a topic's partition, to be fetched again."""
    return missing_runs(lines(spark, data_dir), ["topic", "kafka_partition"], "msg_offset").select(
        "topic", "kafka_partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"))


def recover_rejected_messages(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Readings recovered from messages that the parser rejects.

    Messages that stay rejected are written with raw value and reason to the
    folder ``rejects``, by default a new one under the checkpoint root.
    """
    tried = recovery.recovered_readings(parsing.quarantined_messages(parsing.classify_messages(lines(spark, data_dir))))
    recovery.still_rejected(tried).write.parquet(rejects or new_output_dir(spark, "still_rejected"))
    return tried.filter("recovered").select("arrival_seq", "id", "ts", "temperature")


def connect_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids and message keys merged into one string stream, duplicates kept."""
    return connect_values(readings(spark, data_dir), "id", lines(spark, data_dir), "msg_key")


MESSAGE_OUTCOMES_CTE = """split AS (
  SELECT *,
    CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM reading_lines),
checked AS (
  SELECT *, f[1] AS f1, f[2] AS f2, f[3] AS f3,
    regexp_replace(f[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t3
  FROM split),
outcome AS (
  SELECT *, CASE
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'bad_timestamp'
    WHEN NOT regexp_full_match(t3, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
      THEN 'bad_temperature'
    ELSE 'ok' END AS outcome
  FROM checked)"""

#: Typed readings from the well-formed messages.
PARSE_READING_LINES_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE}
SELECT arrival_seq, f1 AS id, CAST(f2 AS BIGINT) AS ts, CAST(t3 AS DOUBLE) AS temperature
FROM outcome WHERE outcome = 'ok'"""

#: Raw first three fields of messages with at least three fields.
PARSE_RAW_FIELDS_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE}
SELECT arrival_seq, f1 AS id_text, f2 AS ts_text, f3 AS temperature_text
FROM checked WHERE len(f) >= 3"""

#: Message counts per topic and parse outcome.
MESSAGE_QUALITY_REPORT_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE}
SELECT topic, outcome, count(*)::BIGINT AS messages FROM outcome GROUP BY topic, outcome"""

#: Relay of the input topic's messages as tuple text.
KAFKA_RELAY_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE}
SELECT arrival_seq, '(' || f1 || ',' || f2 || ',' || f3 || ')' AS value
FROM checked WHERE len(f) >= 3 AND topic = 'telemetry.raw'"""

#: Every message line as tuple text.
FILE_TO_TOPIC_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE}
SELECT arrival_seq, '(' || f1 || ',' || f2 || ',' || f3 || ')' AS value
FROM checked WHERE len(f) >= 3"""

#: Each reading with its first failing check.
VALIDATE_READINGS_SQL = """SELECT seq, id, ts, temperature, CASE
  WHEN id IS NULL THEN 'null_id' WHEN ts IS NULL THEN 'null_ts'
  WHEN temperature IS NULL THEN 'null_temperature' WHEN isnan(temperature) THEN 'nan_temperature'
  WHEN NOT (ts::HUGEINT * 1000000 BETWEEN epoch_us(arrived_at)::HUGEINT - 86400000000
                                      AND epoch_us(arrived_at)::HUGEINT + 3600000000)
    THEN 'ts_out_of_range'
  ELSE 'ok' END AS reason
FROM sensor_readings"""

#: First arrival of each topic, partition and offset.
DEDUPE_REDELIVERED_MESSAGES_SQL = """SELECT arrival_seq, topic, kafka_partition, msg_offset, msg_key, value, arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, msg_offset ORDER BY arrival_seq) AS rn
      FROM reading_lines) WHERE rn = 1"""

#: First arrival of each id, ts and temperature (NaN equals NaN, null equals null).
DEDUPE_RESENT_READINGS_SQL = """SELECT seq, id, ts, temperature, arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY id, ts, temperature ORDER BY seq) AS rn
      FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1"""

#: Multiset union of reading ids and message keys.
CONNECT_IDS_SQL = """SELECT id AS value FROM sensor_readings WHERE id IS NOT NULL
UNION ALL SELECT msg_key AS value FROM reading_lines WHERE msg_key IS NOT NULL"""


#: Rejected messages with raw value and the first failing check.
PARSE_READING_LINES_QUARANTINE_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE}
SELECT arrival_seq, value, outcome AS reason FROM outcome WHERE outcome <> 'ok'"""

#: Each reading of the topic once: first delivery of each message, then first of equal readings.
CURATE_TOPIC_READINGS_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE},
delivered AS (SELECT * FROM outcome
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, msg_offset ORDER BY arrival_seq) = 1),
typed AS (SELECT arrival_seq, f1 AS id, CAST(f2 AS BIGINT) AS raw_ts, CAST(t3 AS DOUBLE) AS temperature,
  epoch_us(arrived_at)::HUGEINT - 86400000000 AS low, epoch_us(arrived_at)::HUGEINT + 3600000000 AS high
  FROM delivered WHERE outcome = 'ok' AND f1 <> '' AND lower(t3) <> 'nan'),
near AS (SELECT arrival_seq, id, temperature, CASE
    WHEN raw_ts::HUGEINT * 1000000 BETWEEN low AND high THEN raw_ts
    WHEN (raw_ts // 1000)::HUGEINT * 1000000 BETWEEN low AND high THEN raw_ts // 1000 END AS ts FROM typed)
SELECT arrival_seq, id, ts, temperature, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS dt
FROM near WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, ts, temperature ORDER BY arrival_seq) = 1"""

#: Gaps between the offsets that a topic's partition received.
MISSING_OFFSETS_SQL = """SELECT topic, kafka_partition, before + 1 AS first_offset, msg_offset - 1 AS last_offset
FROM (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS before
      FROM (SELECT DISTINCT topic, kafka_partition, msg_offset FROM reading_lines))
WHERE msg_offset - before > 1"""

#: Readings in messages with spaces, another delimiter, a date as time, or JSON.
RECOVER_REJECTED_MESSAGES_SQL = f"""WITH {MESSAGE_OUTCOMES_CTE},
trimmed AS (SELECT arrival_seq, regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS v
  FROM outcome WHERE outcome <> 'ok'),
object AS (SELECT *, CASE WHEN v LIKE '{{%' AND json_valid(v) THEN v::JSON END AS j FROM trimmed),
fields AS (SELECT *, coalesce(list_sort(json_keys(j)) = ['id', 'temperature', 'ts'] AND json_type(j, '$.id') = 'VARCHAR'
    AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
    false) AS is_json, string_split(v, CASE WHEN contains(v, ',') THEN ',' ELSE ';' END) AS f FROM object),
texts AS (SELECT arrival_seq, [regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') FOR x IN
    CASE WHEN is_json THEN [j->>'$.id', j->>'$.ts', j->>'$.temperature'] ELSE f END] AS t
  FROM fields WHERE is_json OR len(f) >= 3),
typed AS (SELECT arrival_seq, t[1] AS id, CASE
    WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT)
    WHEN regexp_full_match(t[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN epoch(TRY_CAST(t[2] AS TIMESTAMP))::BIGINT END AS ts,
    CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
      THEN CAST(t[3] AS DOUBLE) END AS temperature FROM texts)
SELECT * FROM typed WHERE ts IS NOT NULL AND temperature IS NOT NULL"""
