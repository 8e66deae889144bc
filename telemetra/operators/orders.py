"""Hourly totals of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_by_hour(df: DataFrame) -> DataFrame:
    """Orders and total amount per user and UTC hour, each order counted once.

    Copies of an order collapse in a first aggregation keyed by the order
    (combined map-side); the hourly totals then combine map-side again, so a
    user with a large share of the orders does not load one task.
    """
    rows = (df.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("order_id", "user_id", "amount",
                      F.date_format("ts", "yyyy-MM-dd").alias("dt"), F.date_format("ts", "HH").alias("h")))
    orders = rows.groupBy("user_id", "dt", "h", "order_id").agg(F.max("amount").alias("amount"))
    return (orders.groupBy("user_id", "dt", "h")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")))
