"""Days load when their files are complete or at the cut-off, also after a stop."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from daytide.store.daystore import DayStore
from daytide.streaming.arrivals import EVENTS, arrivals, late_files, load_on_arrival

FIRST, SECOND, THIRD = 20260105, 20260106, 20260107


def _at(day, hour, minute=0, second=0):
    return dt.datetime(2026, 1, day, hour, minute, second)


@pytest.fixture
def calls(spark):
    """A store with a source of two rows a file, and a function that lands events."""
    store = DayStore.create(spark, "arrivals")
    rows = [(f, i, d) for d, names in ((FIRST, "ab"), (SECOND, "cde"), (THIRD, "f")) for f in names for i in range(2)]
    source = store.register_frame("calls", spark.createDataFrame(rows, "file_name string, id int, tbl_dt int"))
    folder = tempfile.mkdtemp(prefix="daytide-events-")

    def land(*events):
        spark.createDataFrame(list(events), EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/events")

    return store, {"calls": source}, f"{folder}/events", f"{folder}/progress", land


def test_complete_late_and_missing_files(spark, calls):
    store, sources, events, progress, land = calls
    land(("calls", FIRST, None, 2, _at(5, 0)), ("calls", FIRST, "b", None, _at(6, 1)), ("other", FIRST, None, 1, _at(5, 0)))
    load_on_arrival(store, events, sources, progress)
    assert arrivals(store).count() == 0
    # The last file of the first day; the second day has a file at the cut-off itself, a late and a missing one.
    land(("calls", FIRST, "a", None, _at(6, 2)), ("calls", FIRST, "a", None, _at(6, 2)), ("calls", SECOND, None, 3, _at(6, 1)))
    load_on_arrival(store, events, sources, progress)
    assert [(r.tbl_dt, r.loaded_at, r.complete, r.n_files, r.n_rows) for r in arrivals(store).collect()] == [(FIRST, _at(6, 2), True, 2, 4)]
    land(("calls", SECOND, "d", None, _at(7, 8, 0, 1)), ("calls", SECOND, "c", None, _at(7, 8)), ("calls", THIRD, None, 1, _at(7, 0)))
    land((None, None, None, None, _at(20, 0)))
    load_on_arrival(DayStore.open(spark, store.database), events, sources, progress, max_files_per_batch=1)
    found = [(r.tbl_dt, r.loaded_at, r.complete, r.n_files, r.n_rows) for r in arrivals(store).orderBy("tbl_dt").collect()]
    assert found == [(FIRST, _at(6, 2), True, 2, 4), (SECOND, _at(7, 8), False, 1, 2), (THIRD, _at(8, 8), False, 0, 0)]
    assert {r.file_name for r in store.read("calls").collect()} == {"a", "b", "c"}
    landed = spark.createDataFrame(
        [("calls", SECOND, "c", _at(7, 8)), ("calls", SECOND, "d", _at(7, 8, 0, 1)), ("calls", SECOND, "e", None)],
        "dataset string, tbl_dt int, file_name string, landed_ts timestamp_ntz",
    )
    assert [r.file_name for r in late_files(store, landed).collect()] == ["d"]


def test_a_stopped_load_is_done_again(spark, calls):
    store, sources, events, progress, land = calls

    class Stops(DayStore):
        def _point(self, *args):
            raise RuntimeError("stopped")

    land(("calls", FIRST, None, 2, _at(5, 0)), ("calls", FIRST, "a", None, _at(6, 1)), ("calls", FIRST, "b", None, _at(6, 2)))
    with pytest.raises(Exception, match="stopped"):
        load_on_arrival(Stops.open(spark, store.database), events, sources, progress)
    assert arrivals(store).count() == 0
    load_on_arrival(store, events, sources, progress)
    load_on_arrival(store, events, sources, progress)
    assert [(r.tbl_dt, r.n_rows) for r in arrivals(store).collect()] == [(FIRST, 4)]
    assert store.read("calls").where(F.col("tbl_dt") == FIRST).count() == 4
