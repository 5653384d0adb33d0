"""Usage belongs to the product bought last."""

import datetime as dt

from daytide.operators.attribution import latest_product


def _at(hour, minute=0, day=1):
    return dt.datetime(2026, 1, day, hour, minute)


def test_latest_product_at_or_before_each_record(spark):
    bought = [
        (1, _at(9), "a"), (1, _at(9), "a"), (1, _at(9, 30), "b"), (1, _at(9, 30), "c"), (1, _at(12), None),
        (2, _at(10), "d"), (None, _at(1), "e"), (3, None, "f"),
    ]
    used = [
        (1, 1, _at(8, 59), None), (2, 1, _at(9), "a"), (3, 1, _at(9, 30), "c"), (4, 1, _at(11, 59), "c"), (5, 1, _at(12), None),
        (6, 2, _at(3, day=9), "d"), (6, 2, _at(3, day=9), "d"), (7, None, _at(2), None), (8, 2, None, None), (9, 3, _at(5), None),
    ]
    purchases = spark.createDataFrame(bought, "msisdn_key long, at timestamp_ntz, product_id string")
    usage = spark.createDataFrame([u[:3] for u in used], "id int, msisdn_key long, at timestamp_ntz")
    rows = latest_product(usage, purchases).collect()
    assert sorted((r.id, r.product_id or "") for r in rows) == [(u[0], u[3] or "") for u in used]
    assert latest_product(usage, purchases.limit(0)).where("product_id IS NULL").count() == len(used)
