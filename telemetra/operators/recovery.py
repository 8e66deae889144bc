"""Readings in messages of other layouts than the parser's.

Accepted are fields with spaces around them, semicolons instead of commas, a
date and time instead of epoch seconds, and JSON objects with exactly the
members ``id``, ``ts`` and ``temperature``. The usual JSON functions take the
last of repeated members and read ``1.0`` as an integer, so objects are
matched against JSON's own grammar instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.fields import is_decimal_text, is_long_text, java_trim

_WS = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
#: A member with its name and its value as groups.
_MEMBER = f"({_STRING}){_WS}:{_WS}({_STRING}|{_NUMBER})"
_OBJECT = rf"\A\{{{_WS}{_MEMBER}(?:{_WS},{_WS}{_MEMBER}){{2}}{_WS}\}}\z"
_DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _unquoted(text: Column) -> Column:
    """The string that a JSON string stands for."""
    return F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), F.lit(0))


def _json_fields(value: Column) -> Column:
    """Id, time and temperature of a JSON object with exactly these members; else null."""
    names = F.transform(F.regexp_extract_all(value, F.lit(_MEMBER), F.lit(1)), _unquoted)
    values = F.regexp_extract_all(value, F.lit(_MEMBER), F.lit(2))

    def member(name: str, pattern: str) -> Column:
        found = F.get(values, F.array_position(names, name).cast("int") - 1)
        return F.when(found.rlike(rf"\A{pattern}\z"), found)

    fields = F.array(_unquoted(member("id", _STRING)), member("ts", _INTEGER), member("temperature", _NUMBER))
    return F.when(value.rlike(_OBJECT), F.when(~F.exists(fields, lambda x: x.isNull()), fields))


def recovered_readings(rejected: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``id, ts, temperature`` and whether they were ``recovered``; null where they were not.

    Fields are trimmed of characters up to U+0020. Fields past the third are
    ignored. Dates are UTC and become epoch seconds; integers stay as they are.
    """
    text = java_trim(F.col(value))
    separator = F.when(F.contains(F.col("_text"), F.lit(",")), F.lit(",")).otherwise(F.lit(";"))
    split = F.split(F.col("_text"), separator, -1)
    fields = F.transform(F.coalesce(_json_fields(F.col("_text")), F.when(F.size(split) >= 3, split)), java_trim)
    time, temperature = F.get("_fields", F.lit(1)), F.get("_fields", F.lit(2))
    ts = F.when(is_long_text(time), time.try_cast("bigint")).when(
        time.rlike(_DATE_TIME), F.unix_seconds(F.try_to_timestamp(time, F.lit("yyyy-MM-dd'T'HH:mm:ss"))))
    number = F.when(is_decimal_text(temperature), temperature.try_cast("double"))
    found = rejected.withColumn("_text", text).withColumn("_fields", fields).withColumns({"_ts": ts, "_number": number})
    recovered = F.col("_ts").isNotNull() & F.col("_number").isNotNull()
    return found.withColumns({
        "recovered": recovered, "id": F.when(recovered, F.get("_fields", F.lit(0))),
        "ts": F.when(recovered, F.col("_ts")), "temperature": F.when(recovered, F.col("_number"))}).drop(
            "_text", "_fields", "_ts", "_number")


def still_rejected(tried: DataFrame) -> DataFrame:
    """Messages from which no reading was recovered, unchanged."""
    return tried.filter(~F.col("recovered")).drop("recovered", "id", "ts", "temperature")
