"""Raw messages to readings: split, check, convert, and quarantine the rest.

A message is ``id,timestamp,temperature`` split at every comma without
quoting; trailing empty fields are dropped and fields past the third are
ignored. Outcomes, checked in order:

* ``too_few_fields`` - fewer than three fields remain;
* ``bad_timestamp`` - field 2 is not an optional sign and digits within 64 bits;
* ``bad_temperature`` - field 3, trimmed of characters up to U+0020, is not a
  decimal number (optional exponent) or ``NaN``;
* ``ok`` - parsed: id exactly as written, integer ts, double temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.fields import field, is_decimal_text, is_long_text, java_split, java_trim
from telemetra.functions.text import tuple_text

OK = "ok"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"

_FIELDS = "_fields"


def with_fields(df: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Add the split fields of ``value`` and the first three as raw text."""
    parts = java_split(F.col(value), sep)
    return (df.withColumn(_FIELDS, parts)
              .withColumn("id_text", field(F.col(_FIELDS), 1))
              .withColumn("ts_text", field(F.col(_FIELDS), 2))
              .withColumn("temperature_text", field(F.col(_FIELDS), 3)))


def classify_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``outcome`` and the typed ``id, ts, temperature`` (null unless ok)."""
    df = with_fields(df, value)
    enough = F.size(F.col(_FIELDS)) >= 3
    ts_ok = is_long_text(F.col("ts_text"))
    temp_trimmed = java_trim(F.col("temperature_text"))
    temp_ok = is_decimal_text(temp_trimmed)
    outcome = (F.when(~enough, TOO_FEW_FIELDS)
                .when(~ts_ok, BAD_TIMESTAMP)
                .when(~temp_ok, BAD_TEMPERATURE)
                .otherwise(OK))
    parsed_ok = F.col("outcome") == OK
    return (df.withColumn("outcome", outcome)
              .withColumn("id", F.when(parsed_ok, F.col("id_text")))
              .withColumn("ts", F.when(parsed_ok, F.col("ts_text").try_cast("bigint")))
              .withColumn("temperature", F.when(parsed_ok, temp_trimmed.try_cast("double")))
              .drop(_FIELDS))


def parsed_readings(classified: DataFrame, seq: str = "arrival_seq") -> DataFrame:
    """The good messages as typed readings."""
    return (classified.filter(F.col("outcome") == OK)
            .select(seq, "id", "ts", "temperature"))


def quarantined_messages(classified: DataFrame, seq: str = "arrival_seq",
                         value: str = "value") -> DataFrame:
    """The bad messages, raw, with the reason they were rejected."""
    return (classified.filter(F.col("outcome") != OK)
            .select(seq, value, F.col("outcome").alias("reason")))


def raw_fields(df: DataFrame, seq: str = "arrival_seq", value: str = "value") -> DataFrame:
    """The first three fields as written, for messages that have three."""
    split = with_fields(df, value)
    return (split.filter(F.size(F.col(_FIELDS)) >= 3)
            .select(seq, "id_text", "ts_text", "temperature_text"))


def relay_values(df: DataFrame, seq: str = "arrival_seq", value: str = "value") -> DataFrame:
    """Messages rewritten as ``(id,timestamp,temperature)`` text, fields as written.

    Messages with fewer than three fields are not relayed; see
    :func:`relay_rejects`.
    """
    return (raw_fields(df, seq, value)
            .select(seq, tuple_text(F.col("id_text"), F.col("ts_text"),
                                    F.col("temperature_text")).alias("value")))


def relay_rejects(df: DataFrame, seq: str = "arrival_seq", value: str = "value") -> DataFrame:
    """Messages a relay skips because they have fewer than three fields."""
    split = with_fields(df, value)
    return (split.filter(F.size(F.col(_FIELDS)) < 3)
            .select(seq, value, F.lit(TOO_FEW_FIELDS).alias("reason")))


def message_outcomes(classified: DataFrame, by: str = "topic") -> DataFrame:
    """Messages per ``by`` and outcome, so a bad feed shows up."""
    return classified.groupBy(by, "outcome").agg(F.count(F.lit(1)).alias("messages"))
