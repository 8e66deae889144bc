"""Jobs over user orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.orders import amount_by_hour
from telemetra.sources.tables import read_table


def order_amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and total amount per user and UTC hour, each order once."""
    return amount_by_hour(read_table(spark, data_dir, "order_events"))


ORDER_AMOUNT_BY_HOUR_SQL = """WITH orders AS (
  SELECT DISTINCT order_id, user_id, amount, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
    strftime(ts AT TIME ZONE 'UTC', '%H') AS h
  FROM order_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, dt, h, count(*)::BIGINT AS orders, sum(amount) AS total_amount FROM orders GROUP BY ALL"""
