"""Load each day of a dataset as soon as its announced files have landed.

The stream reads events, each at a wall-clock time ``at``:

* an announcement (``n_files`` set) says how many files a dataset's day will have;
* a landing (``file_name`` set) says that one of them is there;
* an event without a dataset only tells the time.

A day is due when its last announced file lands, or at the cut-off with the files
there are by then.  Each day waits in the stream's state with a timer, which goes by
the events' own times: neither the order of file names, nor how events fall into
batches, nor a restart changes when a day is due or what it holds.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daytide.store.daystore import DayStore

#: Entries of the run log that say when and how a day came to be due.
ARRIVAL = "arrival"
#: 08:00 on the day after the load day.
MORNING = dt.timedelta(days=1, hours=8)

EVENTS = "dataset string, tbl_dt int, file_name string, n_files long, at timestamp_ntz"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_STATE = "files array<string>, n_files long, last_us long, cutoff_us long"
_DUE = "dataset string, tbl_dt int, loaded_us long, complete boolean, files array<string>"


def _micros(time: Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session's time zone."""
    seconds = (time - F.expr(_EPOCH)).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def _cutoff(cutoff: dt.timedelta) -> Column:
    return F.try_to_timestamp(F.col("tbl_dt").cast("string"), F.lit("yyyyMMdd")).cast("timestamp_ntz") + F.lit(cutoff)


def _wait(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a day's files until it is due; then give out the day and forget it."""
    files, announced, last, cutoff = state.get if state.exists else ([], None, 0, None)
    files = set(files)
    for batch in events:
        batch = batch[batch.at_us <= batch.cutoff_us]
        if len(batch):
            cutoff = int(batch.cutoff_us.iloc[0])
            landed = batch[batch.file_name.notna() & ~batch.file_name.isin(files)]
            if len(landed):
                first = landed.groupby("file_name").at_us.min()
                files, last = files | set(first.index), max(last, int(first.max()))
            counts = batch.n_files.dropna()
            announced = int(counts.max()) if len(counts) else announced
    complete = announced is not None and len(files) >= announced
    over = state.hasTimedOut or (cutoff is not None and cutoff // 1000 <= state.getCurrentWatermarkMs())
    if complete or over:
        if state.exists:
            state.remove()
        if announced is not None:
            yield pd.DataFrame(
                {"dataset": [key[0]], "tbl_dt": [key[1]], "loaded_us": [last if complete else cutoff], "complete": [complete], "files": [sorted(files)]}
            )
    elif cutoff is not None:
        state.update((sorted(files), announced, last, cutoff))
        state.setTimeoutTimestamp(cutoff // 1000)


def due_days(events: DataFrame, cutoff: dt.timedelta = MORNING, disorder: str = "10 minutes") -> DataFrame:
    """``dataset, tbl_dt, loaded_us, complete, files`` once for each announced day, when it is due.

    ``events`` is a stream with the columns of ``EVENTS``.  Events may come up to
    ``disorder`` later than younger ones.  Announcements after the cut-off, and events
    without a valid day, are ignored.  A day's file names must fit one task.
    """
    timed = events.select(
        "dataset", "tbl_dt", "file_name", "n_files", _micros(F.col("at")).alias("at_us"), _micros(_cutoff(cutoff)).alias("cutoff_us")
    ).withColumn("clock", F.timestamp_micros("at_us"))
    return timed.withWatermark("clock", disorder).groupBy("dataset", "tbl_dt").applyInPandasWithState(
        _wait, _DUE, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def load_on_arrival(
    store: DayStore,
    events: str,
    sources: dict[str, str],
    checkpoint: str,
    cutoff: dt.timedelta = MORNING,
    disorder: str = "10 minutes",
    max_files_per_batch: int | None = None,
) -> None:
    """Load the days that are due by the events that have landed in the folder ``events``.

    ``sources`` names the source table of each dataset; its rows carry ``file_name`` and
    the day key.  Run it again for new events: it goes on from ``checkpoint``.  A run that
    stopped while it stored days stores them again, whole; days in the run log are left
    alone, so files that land later wait for a forced rebuild (see :func:`late_files`).
    """
    spark = store.spark
    reader = spark.readStream.schema(EVENTS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)

    def load(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.where(F.col("dataset").isin(*sources)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            due: dict[str, list] = {}
            for row in batch.select("dataset", "tbl_dt", "loaded_us", "complete", F.size("files").alias("n_files")).collect():
                due.setdefault(row.dataset, []).append(row)
            for dataset, rows in due.items():
                stored = store.stored_day_keys(dataset)
                rows = [r for r in rows if r.tbl_dt not in stored]
                days = [r.tbl_dt for r in rows]
                files = batch.where((F.col("dataset") == dataset) & F.col("tbl_dt").isin(days)).select(
                    F.col("tbl_dt").alias(store.key), F.explode("files").alias("file_name")
                )
                landed = spark.table(sources[dataset]).where(F.col(store.key).isin(days)).join(files, [store.key, "file_name"], "left_semi")
                with store.batch():
                    store.write_days(dataset, landed, days)
                    store.log(
                        {"dataset": dataset, "tier": ARRIVAL, "tbl_dt": r.tbl_dt, "action": "due",
                         "detail": json.dumps({"loaded_us": r.loaded_us, "complete": r.complete, "n_files": r.n_files})}
                        for r in rows
                    )
        finally:
            batch.unpersist()

    query = due_days(reader.parquet(events), cutoff, disorder).writeStream.foreachBatch(load)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def arrivals(store: DayStore) -> DataFrame:
    """``dataset, tbl_dt, loaded_at, complete, n_files, n_rows`` of each day loaded on arrival."""
    log = store.run_log()
    due = log.where(F.col("tier") == ARRIVAL).select(
        "run_id", "dataset", "tbl_dt", F.from_json("detail", "loaded_us long, complete boolean, n_files long").alias("due")
    )
    loads = log.where("tier = 'snapshot' AND action IN ('load', 'empty')").select("run_id", "dataset", "tbl_dt", "n_rows")
    loaded_at = F.timestamp_add("MICROSECOND", F.col("due.loaded_us"), F.expr(_EPOCH))
    return due.join(loads, ["run_id", "dataset", "tbl_dt"]).select(
        "dataset", "tbl_dt", loaded_at.alias("loaded_at"), "due.complete", "due.n_files", "n_rows"
    )


def late_files(store: DayStore, deliveries: DataFrame) -> DataFrame:
    """The ``deliveries`` (dataset, tbl_dt, file_name, landed_ts) that landed after their day was loaded.

    Their days are the ones to give to :func:`daytide.plans.lifecycle.force_rebuild`.
    """
    loaded = arrivals(store).select("dataset", "tbl_dt", "loaded_at")
    return deliveries.join(loaded, ["dataset", "tbl_dt"]).where(F.col("landed_ts") > F.col("loaded_at"))
