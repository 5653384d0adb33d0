"""Erasing people's records rewrites only the days that hold them."""

from daytide.plans.erasure import erase_records
from daytide.plans.migration import migrate_shards
from daytide.store.daystore import DayStore


def test_only_requested_numbers_go_and_an_emptied_day_stays_stored(spark):
    store = DayStore.create(spark, "erase")
    # Subscriber numbers made up for the test.
    rows = [(1, "a", 20251201), (1, "a", 20251201), (2, None, 20251201), (None, "b", 20251201), (1, None, 20251202), (3, "c", 20251203)]
    days = [20251201, 20251202, 20251203]
    store.write_days("calls", spark.createDataFrame(rows, "line long, account string, tbl_dt int"), days)
    asked = spark.createDataFrame([("1",), ("1",), ("b",), (None,)], "number string")
    assert erase_records(store, "calls", asked, ["line", "account"]) == {20251201: 3, 20251202: 1}
    left = {(r.line, r.account, r.tbl_dt) for r in store.read("calls").collect()}
    assert left == {(2, None, 20251201), (3, "c", 20251203)}
    assert store.stored_day_keys("calls") == set(days)
    assert erase_records(store, "calls", asked, ["line", "account"]) == {}


def test_a_stopped_migration_can_be_repeated(spark):
    store = DayStore.create(spark, "migrate")
    shards = {}
    for day in (20251201, 20251202):
        shards[day] = f"{store.database}.old_{day}"
        spark.createDataFrame([("7", day)], "code string, tbl_dt int").write.saveAsTable(shards[day])
    schema = spark.createDataFrame([], "code int, note string, tbl_dt int").schema
    migrate_shards(store, "old", {20251201: shards[20251201]}, schema)
    assert [spark.catalog.tableExists(t) for t in shards.values()] == [False, True]
    migrate_shards(store, "old", {20251202: shards[20251202]}, schema)
    assert sorted(tuple(r) for r in spark.table(store.name("old")).collect()) == [(7, None, 20251201), (7, None, 20251202)]
