"""The day-partitioned store: one managed Parquet table per dataset and tier,
partitioned by the day key, plus an append-only run log.

Why one partitioned table instead of one table per day: a day is a
partition directory, so a load or a rebuild is one write job whatever the
number of days, readers prune to the days they ask for, and expiring a day
is a catalog call that removes exactly that directory.

The run log is the record of truth for *which days are done*.  A load that
finds no source rows still marks its day done (there is no partition to
show it), an expiry marks the day missing again, and every entry carries the
row count observed while writing, so no second pass over the data is
needed to report what was stored.

Writes go before drops: data is written and logged first, views are
republished next, and only then are expired partitions dropped, so a
published view never points at a day that is half gone.

A day is replaced whole.  Its rows go to a new folder, and one catalog call then
points the day's partition there, so a reader finds the old day or the new one,
and a write that stops at any point leaves the old one.  Replaced folders stay for
readers that have begun, until :meth:`DayStore.drop_replaced`.

The run log is a folder of small files, one for each append, so runs that overlap
can write to it.
"""

from __future__ import annotations

import contextlib
import json
import threading
import time
import uuid
from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytide.operators.fingerprints import day_fingerprints
from daytide.session import cut_lineage, new_database, safe_name
from daytide.sources.files import list_times, path_exists, write_text
from daytide.spec import DEFAULT_DAY_KEY
from daytide.store.claims import LEASE_SECONDS, Claims

SNAPSHOT = "snapshot"
MATERIALIZED = "materialized"
CUMULATIVE = "cumulative"
VIEW = "view"

#: Cumulative tables are partitioned by this too: it names the append that brought a row.
APPEND_KEY = "appended_by"

# Run-log actions that leave a day stored, and the one that removes it.
STORED_ACTIONS = ("load", "empty", "rebuild", "merge", "materialize", "erase")
EXPIRE_ACTION = "expire"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("tbl_dt", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("business_key", T.IntegerType()),
        T.StructField("detail", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("fingerprint", T.StringType()),
    ]
)


def quote(name: str) -> str:
    """Backtick-quote each part of a dotted catalog name."""
    return ".".join(f"`{p.strip('`')}`" for p in name.split("."))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The partition columns of a catalog table; none for views."""
    database, name = table.replace("`", "").rsplit(".", 1)
    return [c.name for c in spark.catalog.listColumns(f"`{database}`.`{name}`") if c.isPartition]



class DayStore:
    """Day-partitioned targets of datasets in one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str, key: str = DEFAULT_DAY_KEY):
        self.spark = spark
        self.database = database
        self.location = location
        self.key = key
        self.run_id = uuid.uuid4().hex[:12]
        self._state: dict[tuple[str, str], dict[int, str]] | None = None
        self._deferred: list[tuple] | None = None
        self._lock = threading.RLock()
        self._read_logs: set[str] = set()
        self._log_folder = self._ensure_run_log()

    @classmethod
    def create(cls, spark: SparkSession, label: str = "store", key: str = DEFAULT_DAY_KEY) -> DayStore:
        """A new, empty store in a fresh folder under the work root."""
        database, location = new_database(spark, label)
        return cls(spark, database, location, key)

    @classmethod
    def open(cls, spark: SparkSession, database: str, key: str = DEFAULT_DAY_KEY) -> DayStore:
        """Open an existing store (a database created by :meth:`create`)."""
        location = spark.catalog.getDatabase(database).locationUri
        return cls(spark, database, location, key)

    # ------------------------------------------------------------ names

    def name(self, obj: str) -> str:
        return f"`{self.database}`.`{safe_name(obj)}`"

    def table_name(self, dataset: str, tier: str = SNAPSHOT) -> str:
        return self.name(f"{dataset}_{tier}")

    def exists(self, obj: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{safe_name(obj)}`")

    def has_table(self, dataset: str, tier: str = SNAPSHOT) -> bool:
        return self.exists(f"{dataset}_{tier}")

    def read(self, dataset: str, tier: str = SNAPSHOT) -> DataFrame:
        return self.spark.table(self.table_name(dataset, tier))

    # ------------------------------------------------------------ sources

    def register_source(self, name: str, path: str, fmt: str = "parquet") -> str:
        """Register a source folder or file as an external table of this store.

        Returns the catalog name to read it by.  Views defined over it are
        ordinary persistent views, and filters on its day key are pushed into
        the scan.
        """
        full = self.name(f"src_{name}")
        if not self.exists(f"src_{name}"):
            self.spark.catalog.createTable(
                f"{self.database}.{safe_name('src_' + name)}", path=path, source=fmt
            )
            if partition_columns(self.spark, full):
                self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        return full

    def register_frame(self, name: str, df: DataFrame) -> str:
        """Write a DataFrame once as a source table of this store."""
        full = self.name(f"src_{name}")
        df.write.format("parquet").mode("overwrite").saveAsTable(full)
        return full

    # ------------------------------------------------------------ run log

    def _ensure_run_log(self) -> str:
        """Create the run log if absent; returns its folder."""
        table, cols = self.name("run_log"), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_LOG_SCHEMA)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING json")
        return self._location(table)

    def _location(self, table: str, partition: str = "") -> str:
        """Where a table or one of its partitions lies."""
        facts = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").where("col_name = 'Location'")
        return facts.first()["data_type"]

    def log(self, entries: Iterable[dict]) -> None:
        """Append entries (one per dataset, tier and day touched).

        Inside :meth:`batch` entries are collected and written together when
        the block ends.
        """
        rows = []
        for e in entries:
            rows.append(
                (
                    self.run_id,
                    e["dataset"],
                    e.get("tier", SNAPSHOT),
                    None if e.get("tbl_dt") is None else int(e["tbl_dt"]),
                    e["action"],
                    None if e.get("n_rows") is None else int(e["n_rows"]),
                    None if e.get("business_key") is None else int(e["business_key"]),
                    e.get("detail"),
                    time.time_ns(),
                    e.get("fingerprint"),
                )
            )
        if not rows:
            return
        with self._lock:
            self._apply_state(rows)
            deferred = self._deferred is not None
            if deferred:
                self._deferred.extend(rows)
        if not deferred:
            self._write_log(rows)

    def _write_log(self, rows: list[tuple]) -> None:
        name = f"{rows[-1][RUN_LOG_SCHEMA.names.index('seq')]}-{uuid.uuid4().hex[:12]}.json"
        lines = [json.dumps(dict(zip(RUN_LOG_SCHEMA.names, row, strict=True))) for row in rows]
        with self._lock:
            self._read_logs.add(name)
        write_text(self.spark, f"{self._log_folder}/{name}", "\n".join(lines) + "\n")

    def _notice_other_runs(self) -> None:
        """Forget what the log said if another run has written to it since."""
        files = set(list_times(self.spark, self._log_folder)) if path_exists(self.spark, self._log_folder) else set()
        with self._lock:
            if files - self._read_logs:
                self._state, self._read_logs = None, self._read_logs | files

    @contextlib.contextmanager
    def batch(self) -> Iterator[None]:
        """Collect log entries of a block and write them in one append.

        The data operations inside the block happen first; a crash before the
        append only makes the next run redo idempotent work.
        """
        if self._deferred is not None:
            yield
            return
        self._deferred = []
        try:
            yield
        finally:
            rows, self._deferred = self._deferred, None
            if rows:
                self._write_log(rows)

    def _apply_state(self, rows: list[tuple]) -> None:
        if self._state is None:
            return
        for r in rows:
            if r[3] is not None:
                self._state.setdefault((r[1], r[2]), {})[r[3]] = r[4]

    def _load_state(self) -> dict[tuple[str, str], dict[int, str]]:
        """Latest action per (dataset, tier, day), read once from the log and
        then kept current by :meth:`log`."""
        with self._lock:
            return self._read_state()

    def _read_state(self) -> dict[tuple[str, str], dict[int, str]]:
        if self._state is None:
            w = Window.partitionBy("dataset", "tier", "tbl_dt").orderBy(F.col("seq").desc())
            last = (
                self.run_log()
                .where(F.col("tbl_dt").isNotNull())
                .withColumn("_rn", F.row_number().over(w))
                .where("_rn = 1")
                .select("dataset", "tier", "tbl_dt", "action")
                .collect()
            )
            state: dict[tuple[str, str], dict[int, str]] = {}
            for r in last:
                state.setdefault((r["dataset"], r["tier"]), {})[r["tbl_dt"]] = r["action"]
            self._state = state
        return self._state

    def run_log(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name("run_log"))
        return self.spark.table(self.name("run_log"))

    def compact_run_log(self, files: int = 1) -> None:
        """Rewrite the run log into ``files`` files, while no other run is on.

        Every run appends a small file; compacting keeps listing the log
        cheap after years of runs.  The rows go to a new folder, and one
        catalog call then points the table to it: a failure before that call
        leaves the log as it was.  The old folder is not removed.
        """
        folder = f"{self.location}/run_log_{uuid.uuid4().hex[:12]}"
        self.run_log().coalesce(files).write.json(folder)
        self.spark.sql(f"ALTER TABLE {self.name('run_log')} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name("run_log"))
        self._log_folder = folder

    def stored_days(self, dataset: str | None = None, tier: str = SNAPSHOT) -> DataFrame:
        """Days currently stored: ``dataset, tbl_dt, n_rows, loaded_on``.

        The latest log entry of each day decides; an expiry removes the day.
        """
        return self._latest(dataset, tier).select("dataset", "tbl_dt", "n_rows", F.col("business_key").alias("loaded_on"))

    def _latest(self, dataset: str | None, tier: str) -> DataFrame:
        """The latest log entry of each stored day."""
        log = self.run_log().where((F.col("tier") == tier) & F.col("tbl_dt").isNotNull())
        if dataset is not None:
            log = log.where(F.col("dataset") == dataset)
        w = Window.partitionBy("dataset", "tier", "tbl_dt").orderBy(F.col("seq").desc())
        last = log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        return last.where(F.col("action").isin(*STORED_ACTIONS))

    def fingerprints(self, dataset: str) -> dict[int, str]:
        """The fingerprint of each stored day; days logged without one are read for it."""
        logged = {r["tbl_dt"]: r["fingerprint"] for r in self._latest(dataset, SNAPSHOT).collect()}
        unknown = [d for d, f in logged.items() if f is None]
        if unknown:
            read = day_fingerprints(self.read(dataset).where(F.col(self.key).isin(unknown)), self.key)
            logged |= dict.fromkeys(unknown, "") | {r[self.key]: r["fingerprint"] for r in read.collect()}
        return logged

    def stored_day_keys(self, dataset: str, tier: str = SNAPSHOT) -> set[int]:
        """Stored days of a dataset's tier (from the run log's latest entries, other runs' included)."""
        self._notice_other_runs()
        days = self._load_state().get((dataset, tier), {})
        return {d for d, action in days.items() if action in STORED_ACTIONS}

    def claims(self, lease: float = LEASE_SECONDS) -> Claims:
        """Claims on days, seen by every run on this store."""
        return Claims(self.spark, f"{self.location}/claims", lease)

    # ------------------------------------------------------------ writes

    def _create_like(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        """Create an empty table with ``df``'s schema if absent.

        The table carries ``partitionOverwriteMode=dynamic`` as its own
        option, so an overwrite replaces only the partitions present in the
        written data, whatever the session's setting, and no session-wide
        setting has to be changed (concurrent writers stay safe).
        """
        obj = table.split(".")[-1].strip("`")
        if self.exists(obj):
            return
        # A DDL statement creates the table without running a job; a schema
        # it cannot spell (odd nested field names) falls back to writing an
        # empty frame, which gives the same table.
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        try:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
                + (f"PARTITIONED BY ({parts}) " if partition_by else "")
                + "OPTIONS (partitionOverwriteMode 'dynamic')"
            )
        except (ParseException, AnalysisException):
            (
                df.limit(0)
                .write.format("parquet")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_by)
                .mode("ignore")
                .saveAsTable(table)
            )

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` in the order of the stored columns.

        Columns that the table lacks are added to it (null on older days);
        columns that ``df`` no longer has are null.
        """
        stored = {c.lower() for c in self.spark.table(table).columns}
        new = [f for f in df.schema.fields if f.name.lower() not in stored]
        if new:
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
        given = {c.lower() for c in df.columns}
        return df.select(
            *[
                F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.spark.table(table).schema.fields
            ]
        )

    def _stage(self, table: str, rows: DataFrame, keys: list[str]) -> str:
        """Write ``rows`` for ``table`` to a new folder, where no reader looks yet."""
        folder = f"{self.location}/{table.split('.')[-1].strip('`')}_{uuid.uuid4().hex[:12]}"
        self._aligned(table, rows).write.partitionBy(*keys).parquet(folder)
        return folder

    def _staged(self, table: str, folder: str) -> DataFrame:
        return self.spark.read.schema(self.spark.table(table).schema).parquet(folder)

    def _replace(
        self, table: str, rows: DataFrame, keys: list[str], parts: Iterable[tuple] = (), fingerprints: bool = False,
        expected: dict[tuple, int] | None = None,
    ) -> dict[tuple, dict]:
        """Replace the partitions that ``rows`` belong to, and ``parts`` even if no row is left for them.

        One job writes the rows to a new folder, a second counts them there, reading no
        column unless ``fingerprints`` are asked for.  Row counts other than the
        ``expected`` ones are an error, which leaves the old rows in place.  Returns
        ``n_rows`` (and ``fingerprint``) by partition.
        """
        folder = self._stage(table, rows, keys)
        staged = self._staged(table, folder)
        found = day_fingerprints(staged, *keys) if fingerprints else staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
        facts = {tuple(r[k] for k in keys): r.asDict() for r in found.collect()}
        if any(None in part for part in facts):
            raise ValueError(f"{table}: some rows have no {' or '.join(keys)}")
        if expected is not None and expected != {part: r["n_rows"] for part, r in facts.items()}:
            raise RuntimeError(f"{table}: {folder} holds other numbers of rows than expected; nothing was replaced")
        held = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        emptied = [part for part in parts if part not in facts and self._place(keys, part) in held]
        for part in emptied:
            # A file without rows, for the partition to point to.
            staged.drop(*keys).limit(0).write.parquet(f"{folder}/{self._place(keys, part)}")
        self._point(table, folder, keys, sorted([*facts, *emptied]), held)
        return facts

    @staticmethod
    def _place(keys: list[str], part: tuple) -> str:
        return "/".join(f"{key}={value}" for key, value in zip(keys, part, strict=True))

    def _point(self, table: str, folder: str, keys: list[str], parts: list[tuple], held: set[str]) -> None:
        """Point partitions of ``table`` to the rows in ``folder``, each in one step.

        New partitions come first, in one call; those that are ``held`` already then
        change over one by one, and their old folders are kept in a table of their own.
        """
        specs = {part: "PARTITION (" + ", ".join(f"{k}='{v}'" for k, v in zip(keys, part, strict=True)) + ")" for part in parts}
        known = [part for part in parts if self._place(keys, part) in held]
        fresh = [f"{specs[part]} LOCATION '{folder}/{self._place(keys, part)}'" for part in parts if part not in known]
        if fresh:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(fresh)}")
        old = []
        for part in known:
            old.append(self._location(table, specs[part]))
            self.spark.sql(f"ALTER TABLE {table} {specs[part]} SET LOCATION '{folder}/{self._place(keys, part)}'")
        if old:
            replaced, stamp = self._replaced(table), time.time_ns()
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {replaced} (held string, replaced string) USING parquet PARTITIONED BY (replaced)")
            folders = " ".join(f"PARTITION (replaced='{stamp}_{i}') LOCATION '{place}'" for i, place in enumerate(old))
            self.spark.sql(f"ALTER TABLE {replaced} ADD {folders}")
        self.spark.catalog.refreshTable(table)

    def _replaced(self, table: str) -> str:
        return f"{table[:-1]}_replaced`"

    def drop_replaced(self, dataset: str, tier: str = SNAPSHOT, older_than: float = 0) -> int:
        """Remove the files of days replaced more than ``older_than`` seconds ago; returns the folders removed."""
        table = self._replaced(self.table_name(dataset, tier))
        if not self.exists(table.split(".")[-1].strip("`")):
            return 0
        last = time.time_ns() - int(older_than * 1e9)
        parts = [r[0].split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
        gone = [p for p in parts if int(p.split("_")[0]) <= last]
        if gone:
            self.spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION (replaced='{p}')" for p in gone))
        return len(gone)

    def write_days(
        self,
        dataset: str,
        df: DataFrame,
        days: list[int],
        tier: str = SNAPSHOT,
        action: str = "load",
        business_key: int | None = None,
        fingerprints: bool = False,
    ) -> dict[int, int]:
        """Replace exactly ``days`` of a dataset's tier with ``df``'s rows.

        ``df`` must hold only rows of those days.  One job writes them to a new folder
        and a second counts them there without reading a column; then each day changes
        over in one step, and other days are untouched.  A day that comes back empty is
        still logged as stored.  With ``fingerprints`` the second job also reads the
        rows, to log what :mod:`daytide.plans.corrections` compares with the source.
        Returns the row count written per day.
        """
        days = sorted({int(d) for d in days})
        if not days:
            return {}
        table = self.table_name(dataset, tier)
        self._create_like(table, df, [self.key])
        facts = self._replace(table, df, [self.key], [(d,) for d in days], fingerprints)
        counts = {d: facts[d,]["n_rows"] if (d,) in facts else 0 for d in days}
        self.log(
            {
                "dataset": dataset,
                "tier": tier,
                "tbl_dt": d,
                "action": action if n > 0 or action != "load" else "empty",
                "n_rows": n,
                "business_key": business_key,
                "fingerprint": facts.get((d,), {}).get("fingerprint", "" if fingerprints else None),
            }
            for d, n in counts.items()
        )
        return counts

    def rewrite_days(self, dataset: str, rows: DataFrame, expected: dict[int, int], tier: str = SNAPSHOT) -> None:
        """Store the same rows of some days in other files; their log entries stay as they are.

        ``expected`` gives the rows of each day.  If others were written, the old files stay.
        """
        counts = {(d,): n for d, n in expected.items()}
        self._replace(self.table_name(dataset, tier), rows, [self.key], expected=counts)

    def append(self, dataset: str, df: DataFrame, tier: str = CUMULATIVE, token: str | None = None) -> dict[int, int]:
        """Create the table with the slice's schema if absent, then append.

        A rerun appends again; this is a true append, not an idempotent load.  Only an
        append that gives the ``token`` of an earlier one takes its place, so one that
        was stopped can be repeated without doubling a row.  Returns the rows per day.
        """
        table, token = self.table_name(dataset, tier), token or uuid.uuid4().hex[:12]
        rows = df.withColumn(APPEND_KEY, F.lit(token))
        keys = [self.key, APPEND_KEY]
        self._create_like(table, rows, keys)
        return {part[0]: facts["n_rows"] for part, facts in self._replace(table, rows, keys).items()}

    def replace_parts(self, dataset: str, rows: DataFrame, keys: list[str], parts: list[tuple], tier: str) -> None:
        """Replace exactly ``parts``, partitions by ``keys`` of a dataset's tier, with ``rows``."""
        self._replace(self.table_name(dataset, tier), rows, keys, parts)

    def replace_copy(self, name: str, rows: DataFrame) -> None:
        """Replace all rows of the table ``name``, which ``rows`` may read, keeping its partitioning.

        The table is missing for readers while it is written.
        """
        keys = partition_columns(self.spark, self.name(name))
        cut_lineage(rows).write.format("parquet").mode("overwrite").partitionBy(*keys).saveAsTable(self.name(name))

    def drop_days(self, dataset: str, days: list[int], tier: str = SNAPSHOT, business_key: int | None = None) -> None:
        """Expire days: drop their partitions (managed, so files go too) and
        log the expiry so the days count as missing again."""
        days = sorted({int(d) for d in days})
        if not days:
            return
        if self.has_table(dataset, tier):
            table = self.table_name(dataset, tier)
            parts = [f"PARTITION ({self.key}={d})" for d in days]
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(parts)}")
        self.log(
            {"dataset": dataset, "tier": tier, "tbl_dt": d, "action": EXPIRE_ACTION, "business_key": business_key}
            for d in days
        )

    def partition_counts(self, dataset: str, tier: str = SNAPSHOT) -> DataFrame:
        """``dataset, tbl_dt, n_rows`` for every stored day, empty days
        included with 0 (they have no partition but are logged as stored)."""
        stored = self.stored_days(dataset, tier).select("dataset", "tbl_dt")
        if self.has_table(dataset, tier):
            counts = self.read(dataset, tier).groupBy(self.key).agg(F.count(F.lit(1)).alias("n_rows"))
            counts = counts.withColumnRenamed(self.key, "tbl_dt")
        else:
            counts = self.spark.createDataFrame([], "tbl_dt int, n_rows bigint")
        return stored.join(counts, "tbl_dt", "left").select(
            "dataset", "tbl_dt", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
        )
