"""Readers: typed tables, text files, topic messages, literal rows and streams."""

from telemetra.sources.tables import (
    ORDER_EVENTS, READING_LINES, REPORT_RULES, SENSOR_READINGS, TEXT_LINES,
    literal_rows, read_table, read_table_stream,
)
from telemetra.sources.text import read_text_lines, read_text_stream
from telemetra.sources.topics import as_topic_frame, read_topic_stream

__all__ = [
    "ORDER_EVENTS", "READING_LINES", "REPORT_RULES", "SENSOR_READINGS", "TEXT_LINES",
    "as_topic_frame", "literal_rows", "read_table", "read_table_stream", "read_text_lines",
    "read_text_stream", "read_topic_stream",
]
