"""Keyed state on streams with ``transformWithStateInPandas``.

A processor receives a key's rows of one micro-batch in chunks, by arrival
position where that matters, reads the key's state from the checkpointed state
store, emits its output and writes the state back. Restarting from the
checkpoint restores the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from telemetra.operators.alerts import JUMP_MESSAGE
from telemetra.streaming.ordered import BLOCK_WIDTH, OrderedProcessor

JUMP_OUTPUT = StructType([
    StructField("seq", LongType()), StructField("id", StringType()),
    StructField("temperature", DoubleType()), StructField("previous_temperature", DoubleType()),
    StructField("message", StringType()),
])


class JumpAlertProcessor(OrderedProcessor):
    """Alert when a key's value moves more than ``threshold`` from its previous one.

    State: the key's last value. The first value of a key never alerts.
    """

    def __init__(self, threshold: float = 10.0, order: str = "seq", value: str = "temperature",
                 width: int = BLOCK_WIDTH):
        super().__init__(order, width)
        self.threshold = threshold
        self.value = value

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))

    def process(self, key, batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        values = batch[self.value].astype("float64")
        previous = values.shift(1)
        if self.last.exists():
            previous.iloc[0] = self.last.get()[0]
        jump = (values - previous).abs() > self.threshold
        self.last.update((float(values.iloc[-1]),))
        hits = batch[jump.fillna(False).to_numpy()]
        if len(hits):
            out = pd.DataFrame({
                "seq": hits[self.order].astype("int64").to_numpy(),
                "id": key[0],
                "temperature": hits[self.value].to_numpy(),
                "previous_temperature": previous[jump.fillna(False)].to_numpy(),
            })
            out["message"] = out["id"] + JUMP_MESSAGE
            yield out


def jump_alert_stream(readings: DataFrame, threshold: float = 10.0, key: str = "id",
                      order: str = "seq") -> DataFrame:
    """Streaming jump alerts from readings with a key and a number value."""
    return (readings.select(key, order, "temperature")
            .groupBy(key)
            .transformWithStateInPandas(statefulProcessor=JumpAlertProcessor(threshold, order),
                                        outputStructType=JUMP_OUTPUT, outputMode="Append",
                                        timeMode="None"))


STATE_OUTPUT = StructType([
    StructField("seq", LongType()), StructField("id", StringType()),
    StructField("running_count", LongType()), StructField("first_temperature", DoubleType()),
    StructField("ts", LongType()),
])


class ReadingStateProcessor(OrderedProcessor):
    """Per-sensor keyed state, updated on every reading in arrival order.

    * value state ``count``: readings so far;
    * list state ``ids``: the sensor id appended on every reading, never cleared;
    * map state ``counts``: id -> readings so far (one entry, the key itself);
    * value state ``first``: the first reading's temperature (the reduced
      reading keeps it and takes each new reading's ts).

    Emits one row per reading: ``seq, id, running_count, first_temperature, ts``.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))
        self.ids = handle.getListState("ids", StructType([StructField("id", StringType())]))
        self.counts = handle.getMapState("counts", StructType([StructField("id", StringType())]),
                                         StructType([StructField("n", LongType())]))
        self.first = handle.getValueState("first", StructType([StructField("t", DoubleType())]))

    def process(self, key, batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        before = self.count.get()[0] if self.count.exists() else 0
        counts = before + pd.RangeIndex(1, len(batch) + 1).to_numpy()
        if self.first.exists():
            first = self.first.get()[0]
        else:
            first = batch["temperature"].iloc[0]
            self.first.update((None if pd.isna(first) and not _is_nan(first) else float(first),))
        total = int(counts[-1])
        self.count.update((total,))
        self.counts.updateValue((sensor,), (total,))
        self.ids.appendList(pd.DataFrame({"id": [sensor] * len(batch)}))
        yield pd.DataFrame({
            "seq": batch["seq"].astype("int64").to_numpy(),
            "id": sensor,
            "running_count": counts.astype("int64"),
            "first_temperature": first,
            "ts": batch["ts"].astype("Int64").to_numpy(),
        })


def _is_nan(value) -> bool:
    return isinstance(value, float) and value != value


def reading_state_stream(readings: DataFrame) -> DataFrame:
    """Running count and reduced reading per sensor, kept in checkpointed keyed state."""
    return (readings.filter(readings["id"].isNotNull()).select("id", "seq", "ts", "temperature")
            .groupBy("id")
            .transformWithStateInPandas(statefulProcessor=ReadingStateProcessor(),
                                        outputStructType=STATE_OUTPUT, outputMode="Append",
                                        timeMode="None"))


class FirstArrivalProcessor(StatefulProcessor):
    """Keep the first arrival of each identity; remember it for ``retention_ms``.

    Of copies in one micro-batch the earliest is kept; a copy in a later batch
    finds the identity in state and is dropped. The state expires when the
    watermark has passed the kept row's event time by the retention, or after that
    much processing time where no event time is given, so it stays bounded on
    an unbounded stream. Chunks of a batch are looked at one by one.
    """

    def __init__(self, order: str, retention_ms: int, event_time: str | None = None):
        self.order = order
        self.retention_ms = retention_ms
        self.event_time = event_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", StructType([StructField("first", LongType())]),
                                         None if self.event_time else self.retention_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            return
        first = None
        for chunk in rows:
            row = chunk.nsmallest(1, self.order)
            if first is None or row[self.order].iloc[0] < first[self.order].iloc[0]:
                first = row
        self.seen.update((int(first[self.order].iloc[0]),))
        if self.event_time:
            at = pd.Timestamp(first[self.event_time].iloc[0])
            self.handle.registerTimer(int(at.timestamp() * 1000) + self.retention_ms)
        yield first

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def first_arrival_stream(stream: DataFrame, identity: list[str], order: str,
                         retention_ms: int = 86_400_000, event_time: str | None = None) -> DataFrame:
    """The first arrival of each identity on a stream, with state kept for ``retention_ms``.

    ``event_time`` names a timestamp that never goes back in arrival order, such as
    the arrival clock; the state then expires by it. Without one, expiry runs
    on processing time, so the query keeps scheduling batches; end a bounded
    replay of that with ``streaming.queries.drain``.
    """
    processor = FirstArrivalProcessor(order, retention_ms, event_time)
    if not event_time:
        return stream.groupBy(*identity).transformWithStateInPandas(
            statefulProcessor=processor, outputStructType=stream.schema, outputMode="Append", timeMode="ProcessingTime")
    # Rows at the watermark count as late: a second's delay keeps those that share the latest time.
    return (stream.withWatermark(event_time, "1 second").groupBy(*identity)
            .transformWithStateInPandas(statefulProcessor=processor, outputStructType=stream.schema,
                                        outputMode="Append", timeMode="EventTime"))
