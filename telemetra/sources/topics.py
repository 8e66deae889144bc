"""Topic messages: the Kafka source and frames with the same shape.

Operators on messages take the columns Spark's Kafka source produces
(``topic, partition, offset, key, value, timestamp``), so the same code runs
on a live topic and on a table of captured messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "earliest", group_id: str | None = None) -> DataFrame:
    """Subscribe to ``topic``; offsets are kept in the query's checkpoint.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp")


def as_topic_frame(lines: DataFrame) -> DataFrame:
    """Captured messages (the ``reading_lines`` layout) in the Kafka source's shape.

    ``arrival_seq`` is kept as the delivery order.
    """
    return lines.select(
        "arrival_seq", "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("msg_key").alias("key"),
        "value",
        F.col("arrived_at").alias("timestamp"))
