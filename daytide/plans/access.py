"""Copies of everything stored about a person, for requests of access."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.store.views import union_all

#: Times as sources write them: with a space, or with a T and milliseconds.
_WRITTEN = r"^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.\d{3})$"


def written_time(text: Column) -> Column:
    """A time written in one of the sources' two ways; anything else is null."""
    return F.when(text.rlike(_WRITTEN), text.try_cast("timestamp_ntz"))


@dataclasses.dataclass(frozen=True)
class Subject:
    """Where a record table holds its people's numbers, what names a record, and when it happened."""

    numbers: tuple[str, ...]
    reference: Column
    time: Column


def records_of(dataset: str, rows: DataFrame, subject: Subject, requests: DataFrame) -> DataFrame:
    """The rows that belong to one of the requested numbers (a text column ``number``).

    Returns ``msisdn, dataset, record_ref, event_ts, tbl_dt, record``, the last one being
    the whole row as JSON.  A row that names two requested people comes once for each;
    one that names the same person twice comes once.
    """
    numbers = F.array_distinct(F.array(*[F.col(c).cast("string") for c in subject.numbers]))
    whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), {"ignoreNullFields": "false"})
    found = rows.select(
        F.explode(numbers).alias("number"), F.lit(dataset).alias("dataset"), subject.reference.alias("record_ref"),
        subject.time.alias("event_ts"), "tbl_dt", whole.alias("record"),
    )
    asked = requests.select("number").where("number IS NOT NULL").distinct()
    return found.join(asked, "number").withColumnRenamed("number", "msisdn")


def access_records(tables: dict[str, DataFrame], subjects: dict[str, Subject], requests: DataFrame) -> DataFrame:
    """Everything that ``tables`` hold about the requested numbers."""
    return union_all([records_of(name, tables[name], subject, requests) for name, subject in subjects.items()])
