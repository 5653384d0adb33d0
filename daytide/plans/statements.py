"""Run a list of SQL statements in order and report each outcome."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CONTINUE = "continue"
STOP = "stop"


def _evaluate(df: DataFrame) -> int:
    """Compute every column of every row, and count the rows on the way."""
    if not df.columns:
        return df.count()
    seen = Observation(f"statement_{uuid.uuid4().hex[:8]}")
    named = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    named.observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    return int(seen.get.get("n") or 0)


def run_statements(spark: SparkSession, statements: list[str], mode: str = STOP) -> list[dict]:
    """Run statements strictly in order.

    ``mode='continue'`` records a failure and goes on; ``'stop'`` marks the
    rest ``not_run``.  Each outcome has the statement number, ``ok`` /
    ``failed`` / ``not_run``, the rows the statement returned (0 for
    commands) and the failure text.  Every selected column is computed, so a
    failing expression counts as a failure.  Failures are reported, never hidden
    behind a successful exit.
    """
    if mode not in (CONTINUE, STOP):
        raise ValueError(f"mode must be {CONTINUE!r} or {STOP!r}")
    out = []
    stopped = False
    for i, sql in enumerate(statements, 1):
        if stopped:
            out.append({"statement_no": i, "outcome": "not_run", "n_result_rows": None, "error": None})
            continue
        try:
            n = _evaluate(spark.sql(sql))
            out.append({"statement_no": i, "outcome": "ok", "n_result_rows": n, "error": None})
        except Exception as exc:
            out.append({"statement_no": i, "outcome": "failed", "n_result_rows": None, "error": str(exc)})
            stopped = mode == STOP
    return out


def outcomes_frame(spark: SparkSession, mode: str, outcomes: list[dict]) -> DataFrame:
    rows = [(mode, o["statement_no"], o["outcome"], o["n_result_rows"], o["error"]) for o in outcomes]
    return spark.createDataFrame(
        rows, "mode string, statement_no int, outcome string, n_result_rows bigint, error string"
    )
