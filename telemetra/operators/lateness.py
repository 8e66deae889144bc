"""Event-time watermarks, late-data classes and window firings, computed in batch.

The watermark a reading sees is the largest event time among readings that
arrived before it (over all keys) minus a delay. A window ``[start, end)``
accepts a reading on time while the watermark is before ``end``, accepts it
late (and fires again) while the watermark is before ``end + lateness``, and
sends it to the late output after that. Lateness depends on the window's end,
not on the reading's own time.

The prefix maximum over all keys runs on the block-carry plan: each block of
arrival positions is summarised once, the summaries are combined, and each
block finishes on its own, so no task sees the whole input in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators import carry as C
from telemetra.operators.windows import tumbling_start
from telemetra.session import checkpoint_root

ON_TIME = "on_time"
LATE_OK = "late_ok"
TOO_LATE = "too_late"


def with_watermark_trace(df: DataFrame, delay_s: int = 3, order: str = "seq", ts: str = "ts",
                         width: int = C.DEFAULT_WIDTH, name: str = "watermark",
                         reached: int | None = None) -> DataFrame:
    """Add the watermark in force when each row arrives; null for the first row.

    ``reached`` is the largest event time of rows that arrived before ``df``, if any.
    """
    df = C.with_block(df, order, width)
    df = C.attach_carry(df, [], [C.Carry("_c_max", F.max(ts), C.PREV_MAX)])
    before = Window.partitionBy(C.BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_c_max"), F.max(ts).over(before), F.lit(reached).cast("bigint"))
    return df.withColumn(name, seen - F.lit(delay_s)).drop("_c_max", C.BLOCK)


def classify_lateness(df: DataFrame, size_s: int = 15, delay_s: int = 3, lateness_s: int = 60,
                      order: str = "seq", ts: str = "ts", width: int = C.DEFAULT_WIDTH,
                      reached: int | None = None) -> DataFrame:
    """Add ``window_start`` (epoch seconds, ``_start``), ``watermark`` and ``class``."""
    df = with_watermark_trace(df, delay_s, order, ts, width, reached=reached)
    start = tumbling_start(F.col(ts), size_s)
    end = start + F.lit(size_s)
    wm = F.col("watermark")
    cls = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
            .when(wm < end + F.lit(lateness_s), F.lit(LATE_OK))
            .otherwise(F.lit(TOO_LATE)))
    return df.withColumn("_start", start).withColumn("class", cls)


def firing_log(classified: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Every firing: once with a window's on-time readings, again per late_ok reading.

    A firing covers the window's accepted readings up to the one that
    triggers it. On-time readings all arrive before late ones, so they are
    first summed up to one row a window, and a running minimum over that row
    and the window's late readings gives every firing. Output: ``key,
    window_start, through_seq, kind, min_temperature, last_ts``.
    """
    keys = [key, "_start"]
    on_time = (classified.filter(F.col("class") == ON_TIME).groupBy(*keys)
               .agg(F.max(order).alias(f"through_{order}"), F.min("temperature").alias("_temperature"),
                    F.max_by("ts", order).alias("last_ts")).withColumn("kind", F.lit("on_time")))
    late = classified.filter(F.col("class") == LATE_OK).select(
        *keys, F.col(order).alias(f"through_{order}"), F.col("temperature").alias("_temperature"),
        F.col("ts").alias("last_ts"), F.lit("late").alias("kind"))
    so_far = (Window.partitionBy(*keys).orderBy(f"through_{order}")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return on_time.unionByName(late).select(
        key, F.timestamp_seconds("_start").alias("window_start"), f"through_{order}", "kind",
        F.min("_temperature").over(so_far).alias("min_temperature"), "last_ts")


def final_windows(classified: DataFrame, size_s: int = 15, key: str = "id",
                  order: str = "seq") -> DataFrame:
    """The final state of every window over its accepted readings."""
    accepted = classified.filter(F.col("class").isin(ON_TIME, LATE_OK))
    out = (C.spread(accepted.select(key, "_start", order, "ts", "temperature"), key, "_start").groupBy(key, "_start")
           .agg(F.min("temperature").alias("min_temperature"),
                F.max_by("ts", order).alias("last_ts"),
                F.count(F.lit(1)).alias("accepted")))
    return out.select(key, F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"),
                      "min_temperature", "last_ts", "accepted")


def lateness_by_delay(classified: DataFrame, size_s: int = 15, delay_s: int = 3, lateness_s: int = 60) -> DataFrame:
    """How many readings each watermark delay makes on time, late or too late.

    ``classified`` comes from :func:`classify_lateness` with the same settings.
    Output: ``delay_seconds, on_time, late_ok, too_late`` for every second from 0
    to the first delay that makes all readings on time.

    A reading is on time from the delay on at which the watermark stays before its
    window's end. So one pass counts readings by that delay; the running sums
    over these counts have a row for each second of lateness, however many
    readings there are.
    """
    # Counts of readings by the first delay with which they are on time; accepted they are lateness_s sooner.
    needed = F.coalesce(F.col("watermark") + delay_s - F.col("_start") - size_s + 1, F.lit(0))
    by_delay = classified.groupBy(F.greatest(needed, F.lit(0)).alias("_needed"),
                                  F.greatest(needed - lateness_s, F.lit(0)).alias("_accepted")).count()
    changes = by_delay.select(F.inline(F.array(
        F.struct(F.col("_needed").alias("delay_seconds"), F.col("count").alias("on"), F.lit(0).alias("in")),
        F.struct(F.col("_accepted").alias("delay_seconds"), F.lit(0).alias("on"), F.col("count").alias("in")))))
    every = by_delay.agg(F.max("_needed").alias("_last"), F.sum("count").alias("_all")).filter("_all > 0").select(
        "_all", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last")).alias("delay_seconds"))
    up_to = Window.orderBy("delay_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = every.join(changes.groupBy("delay_seconds").agg(F.sum("on").alias("on"), F.sum("in").alias("in")),
                        "delay_seconds", "left").withColumns({
                            ON_TIME: F.coalesce(F.sum("on").over(up_to), F.lit(0)),
                            "_in": F.coalesce(F.sum("in").over(up_to), F.lit(0))})
    return summed.select("delay_seconds", ON_TIME, (F.col("_in") - F.col(ON_TIME)).alias(LATE_OK),
                         (F.col("_all") - F.col("_in")).alias(TOO_LATE))


def late_output(classified: DataFrame) -> DataFrame:
    """Readings too late for their window, unchanged."""
    return classified.filter(F.col("class") == TOO_LATE).select("seq", "id", "ts", "temperature")


def lateness_counts(classified: DataFrame, key: str = "id") -> DataFrame:
    """Per key and window, how many readings were on time, late accepted and dropped."""
    def n(cls):
        return F.count(F.when(F.col("class") == cls, F.lit(1))).alias(cls)
    rows = C.spread(classified.select(key, "_start", "class"), key, "_start")
    out = rows.groupBy(key, "_start").agg(n(ON_TIME), n(LATE_OK), n(TOO_LATE))
    return out.select(key, F.timestamp_seconds("_start").alias("window_start"),
                      ON_TIME, LATE_OK, TOO_LATE)


def watermark_reach(traced: DataFrame, watermark: str = "_wm", order: str = "seq",
                    width: int = 1 << 16) -> DataFrame:
    """For every second ``v`` the watermark reaches, the first arrival at which it does.

    The watermark never decreases in arrival order, so the first arrival with
    a watermark of at least ``v`` is the first arrival of the smallest
    watermark value at or above ``v``. Distinct watermark values are found
    with one aggregation; the gaps between consecutive values are filled with
    ``sequence``. The result has one row per second of the span the
    watermark covers, whatever the number of readings.
    """
    steps = traced.filter(F.col(watermark).isNotNull()).groupBy(watermark).agg(F.min(order).alias("_first"))
    steps = C.with_block(steps, watermark, width)
    steps = C.attach_carry(steps, [], [C.Carry("_c_prev", F.max(watermark), C.PREV_MAX)])
    prev = F.coalesce(F.lag(watermark).over(Window.partitionBy(C.BLOCK).orderBy(watermark)), F.col("_c_prev"))
    steps = steps.withColumn("_from", F.coalesce(prev + 1, F.col(watermark)))
    return steps.select(F.explode(F.sequence(F.col("_from"), F.col(watermark))).alias("_v"), "_first")


def inactivity_timers(df: DataFrame, timeout_s: int = 10, delay_s: int = 3, key: str = "id",
                      order: str = "seq", ts: str = "ts", width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Event-time timers: each reading deletes its key's pending timer and sets one at ts + timeout.

    The watermark advances after every reading (largest ts so far minus the
    delay). A timer fires when the watermark reaches its deadline, at the
    first reading from then on (the one setting it, if already overdue), as
    long as the key's next reading has not deleted it first; timers still
    pending at the end of the input fire then (``fired_by`` null). One row per
    fired timer: ``key, set_by, deadline, fired_by``.

    Deadlines are looked up by equality in :func:`watermark_reach`, a table
    with one row per second of event time, so no range join or global sort
    is needed and a second shared by many deadlines is split by adaptive
    skew-join handling.
    """
    from telemetra.operators.alerts import next_value

    traced = C.with_block(df, order, width)
    traced = C.attach_carry(traced, [], [C.Carry("_c_max", F.max(ts), C.PREV_MAX)])
    upto = Window.partitionBy(C.BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    traced = traced.select(order, (F.greatest(F.col("_c_max"), F.max(ts).over(upto)) - F.lit(delay_s)).alias("_wm"))
    # Three consumers read the watermark trace; materialise it once in the
    # shared checkpoint folder instead of recomputing the ordered pass.
    checkpoint_root(df.sparkSession)
    traced = traced.checkpoint(eager=True)
    reach = watermark_reach(traced, "_wm", order)
    timers = next_value(df.select(key, order, ts), key, order, order, width, name="_next") \
        .withColumn("_v", F.col(ts) + F.lit(timeout_s))
    found = timers.join(reach, on="_v", how="left")
    marks = traced.select(F.min("_wm").alias("_low"), F.min(order).alias("_start"))
    lowest, opening = marks.select("_low").scalar(), marks.select("_start").scalar()
    first = F.when(F.col("_v") < lowest, opening).otherwise(F.col("_first"))
    fired_by = F.when(first.isNotNull(), F.greatest(first, F.col(order)))
    out = found.withColumn("fired_by", fired_by).filter(
        F.col("_next").isNull() | (F.col("fired_by").isNotNull() & (F.col("fired_by") < F.col("_next"))))
    return out.select(key, F.col(order).alias("set_by"), F.timestamp_seconds("_v").alias("deadline"), "fired_by")
