"""Rising-value alerts on a stream: a processing-time timer per sensor.

A sensor's first reading arms a timer one period after its arrival. A
reading not strictly above the previous one re-arms it from its own
arrival; a rising reading leaves it alone. Each time the timer comes due an
alert is emitted and the next deadline is one period later, so a silent
sensor keeps alerting. Deadlines that came due while nothing ran (after a
restart or a slow batch) are all emitted, one per missed period; a deadline
equal to a reading's arrival fires before the reading is applied.

The clock is the arrival clock: timers are event-time timers over a
zero-delay watermark on ``arrived_at``, which never goes backwards, so no
reading is dropped, a live stream alerts as its arrivals advance, and a
replay of recorded arrivals gives the same alerts as the batch job, whose
horizon is the last arrival. The chain (previous temperature, arming time,
next deadline) is keyed state and the deadline a registered timer, both
restored from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from telemetra.streaming.ordered import BLOCK_WIDTH, OrderedProcessor

OUTPUT = StructType([StructField("id", StringType()), StructField("armed_at", LongType()),
                     StructField("alert_at", LongType())])
CHAIN = StructType([StructField("previous", DoubleType()), StructField("armed", LongType()),
                    StructField("deadline", LongType())])


class RisingAlertProcessor(OrderedProcessor):
    """Per-sensor alert chain driven by an arrival-clock timer; times in epoch ms."""

    def __init__(self, period_ms: int = 10_000, width: int = BLOCK_WIDTH):
        super().__init__("seq", width)
        self.period_ms = period_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.chain = handle.getValueState("chain", CHAIN)

    def _load(self):
        return tuple(self.chain.get()) if self.chain.exists() else (None, None, None)

    def _settle(self, sensor, armed, deadline, until, out):
        while deadline is not None and deadline <= until:
            out.append((sensor, armed, deadline))
            deadline += self.period_ms
        return deadline

    def _save(self, previous, armed, deadline, old_deadline):
        self.chain.update((previous, armed, deadline))
        if old_deadline is not None and old_deadline != deadline:
            self.handle.deleteTimer(old_deadline)
        if deadline is not None and deadline != old_deadline:
            self.handle.registerTimer(deadline)

    def process(self, key, batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        previous, armed, deadline = self._load()
        old_deadline = deadline
        out = []
        for arrival, temp in zip(batch["arrival_ms"], batch["temperature"]):
            arrival, temp = int(arrival), float(temp)
            deadline = self._settle(sensor, armed, deadline, arrival, out)
            if previous is None or temp <= previous:
                armed, deadline = arrival, arrival + self.period_ms
            previous = temp
        self._save(previous, armed, deadline, old_deadline)
        if out:
            yield pd.DataFrame(out, columns=["id", "armed_at", "alert_at"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        previous, armed, deadline = self._load()
        out = []
        until = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        deadline = self._settle(sensor, armed, deadline, until, out)
        self.chain.update((previous, armed, deadline))
        if deadline is not None:
            self.handle.registerTimer(deadline)
        if out:
            yield pd.DataFrame(out, columns=["id", "armed_at", "alert_at"])


def rising_alert_stream(readings: DataFrame, period_s: int = 10) -> DataFrame:
    """One row per alert: ``id, armed_at, alert_at`` (epoch milliseconds).

    ``readings`` holds ``seq, id, temperature, arrived_at`` with an id and a
    number temperature.
    """
    rows = (readings.withWatermark("arrived_at", "0 seconds")
            .select("id", "seq", "temperature", "arrived_at",
                    (F.unix_micros("arrived_at") / 1000).cast("long").alias("arrival_ms")))
    return (rows.groupBy("id")
            .transformWithStateInPandas(statefulProcessor=RisingAlertProcessor(period_s * 1000),
                                        outputStructType=OUTPUT, outputMode="Append",
                                        timeMode="EventTime"))
