"""Loads written as one SQL script, with variables and a handler for the missing target."""

from __future__ import annotations

from pyspark.sql import Row, SparkSession

from daytide.spec import DEFAULT_DAY_KEY
from daytide.store.daystore import quote

#: Finds the last stored day, creates the target if that fails for want of it, and
#: appends what is newer.  Any other failure ends the script.
LOAD_SCRIPT = """
BEGIN
  DECLARE last_day INT;
  DECLARE created BOOLEAN DEFAULT FALSE;
  DECLARE rows_before BIGINT;
  BEGIN
    DECLARE EXIT HANDLER FOR TABLE_OR_VIEW_NOT_FOUND
    BEGIN
      CREATE TABLE {target} USING parquet PARTITIONED BY ({key}) AS SELECT * FROM {source} WHERE FALSE;
      SET created = TRUE;
    END;
    SET last_day = (SELECT MAX({key}) FROM {target});
  END;
  SET last_day = COALESCE(last_day, {start});
  SET rows_before = (SELECT COUNT(*) FROM {target});
  INSERT INTO {target} BY NAME SELECT * FROM {source} WHERE {key} > last_day;
  SELECT last_day, created, COUNT(*) - rows_before AS n_appended, COUNT(*) AS n_rows FROM {target};
END
"""


def run_load_script(spark: SparkSession, source: str, target: str, start: int, key: str = DEFAULT_DAY_KEY) -> Row:
    """Append the days of ``source`` after the last one in ``target``, or after ``start`` if it holds none.

    Returns ``last_day, created, n_appended, n_rows``; a failure is raised.
    """
    names = {"source": quote(source), "target": quote(target), "key": f"`{key}`", "start": int(start)}
    return spark.sql(LOAD_SCRIPT.format(**names)).first()
