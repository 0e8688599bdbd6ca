"""Data-quality checks. Each check returns the violating rows, so an empty
result is a pass; ``run_checks`` folds many checks over one table into as few
scans as possible and reports one status row per check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from martforge.functions.columns import ntz
from martforge.sources.sinks import replace_table

# ---------------------------------------------------------------------------
# Checks that return failing rows


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their row counts.

    Counted with a partial aggregate before the shuffle, so a hot value costs
    one row per map task, not one per occurrence.
    """
    cols = [column] if isinstance(column, str) else list(column)
    any_present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        any_present = any_present | F.col(c).isNotNull()
    present = df.where(any_present)
    counted = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
    out = counted.where(F.col("n_records") > 1)
    if len(cols) == 1:
        out = out.withColumnRenamed(cols[0], "unique_field")
    return out


def accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Distinct values outside ``values``, compared exactly; NULL passes."""
    c = F.col(column)
    return (
        df.select(c.alias("value_field"))
        .where(c.isNotNull() & ~c.isin(list(values)))
        .distinct()
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, one per child row."""
    parent_keys = parent.select(F.col(field_name).alias("_parent_key")).distinct()
    keyed = child.select(F.col(column).alias("from_field")).where(F.col("from_field").isNotNull())
    return keyed.join(
        parent_keys, keyed["from_field"] == parent_keys["_parent_key"], "left_anti"
    )


def expression_is_true(df: DataFrame, expression: str | Column) -> DataFrame:
    """Rows where the expression is false; a NULL result passes."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~cond)


# ---------------------------------------------------------------------------
# Freshness


def freshness(
    df: DataFrame,
    source_name: str,
    loaded_at: str,
    now: dt.datetime,
    warn_after_hours: float | None = 12,
    error_after_hours: float | None = 24,
) -> DataFrame:
    """Age of the newest row against warn and error limits.

    One row: ``source_name, max_loaded_at, age_seconds, status``. An empty
    source has NULL max and age and status ``error``. With no limits the
    status is ``pass`` and only the age is reported.
    """
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    now_lit = ntz(now)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now_lit)
    status = F.when(F.col("max_loaded_at").isNull(), "error")
    if error_after_hours is not None:
        status = status.when(F.col("max_loaded_at") < ntz(now - dt.timedelta(hours=error_after_hours)), "error")
    if warn_after_hours is not None:
        status = status.when(F.col("max_loaded_at") < ntz(now - dt.timedelta(hours=warn_after_hours)), "warn")
    status = status.otherwise("pass")
    return newest.select(
        F.lit(source_name).alias("source_name"),
        "max_loaded_at",
        age.cast("bigint").alias("age_seconds"),
    ).withColumn("status", status)


# ---------------------------------------------------------------------------
# Many checks over one table


@dataclass(frozen=True)
class Check:
    """One named check over a table.

    ``kind`` is ``not_null`` (``column``), ``expression`` (``expression`` must
    hold; NULL passes), ``unique`` (``column``: values occurring more than
    once), ``accepted_values`` (``column``, ``values``) or ``relationships``
    (``column``, ``parent``, ``parent_field``).
    """

    name: str
    kind: str
    column: str | None = None
    expression: str | None = None
    values: tuple = field(default_factory=tuple)
    parent: DataFrame | None = None
    parent_field: str | None = None


ROW_KINDS = ("not_null", "expression")


def _row_level(check: Check) -> Column:
    if check.kind == "not_null":
        return F.count_if(F.col(check.column).isNull())
    cond = F.expr(check.expression)
    return F.count_if(~cond)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks and return ``check_name, failures, status`` rows.

    All row-level checks (not-null and expressions) share one aggregate, so the
    table is scanned once for them; grouping checks add one aggregate each.
    """
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.kind in ROW_KINDS]
    if row_checks:
        fused = df.agg(*[_row_level(c).alias(f"c{i}") for i, c in enumerate(row_checks)])
        stack_args = ", ".join(
            f"'{c.name}', c{i}" for i, c in enumerate(row_checks)
        )
        parts.append(
            fused.selectExpr(f"stack({len(row_checks)}, {stack_args}) as (check_name, failures)")
        )
    for c in checks:
        if c.kind == "unique":
            failing = unique(df, c.column)
            failures = failing.agg(F.count(F.lit(1)).alias("failures"))
        elif c.kind == "accepted_values":
            failures = accepted_values(df, c.column, c.values).agg(
                F.count(F.lit(1)).alias("failures")
            )
        elif c.kind == "relationships":
            failures = relationships(df, c.column, c.parent, c.parent_field).agg(
                F.count(F.lit(1)).alias("failures")
            )
        elif c.kind in ROW_KINDS:
            continue
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
        parts.append(failures.select(F.lit(c.name).alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


class ChecksFailed(RuntimeError):
    """Raised when a build step requires its checks to pass and one fails."""


def failed_checks(results: DataFrame) -> list[tuple[str, int]]:
    """The failing checks of a ``run_checks`` result (one small row per check)."""
    return [
        (r["check_name"], r["failures"])
        for r in results.where(F.col("status") != "pass").collect()
    ]


def audit_and_publish(
    df: DataFrame,
    checks: Sequence[Check],
    target_path: str,
    staging_path: str,
) -> DataFrame:
    """Write ``df`` to ``staging_path``, run ``checks`` on the staged rows and
    copy them to ``target_path`` only if every check passes.

    Returns one ``check_name, failures, status`` row per check. When any check
    fails, the table at ``target_path`` is left exactly as it was. Not-null and
    expression checks are counted while the rows are staged; only the others
    read the staged copy. What is published is exactly what was checked.
    """
    spark = df.sparkSession
    counted = {c.name: _row_level(c) for c in checks if c.kind in ROW_KINDS}
    seen = Observation()
    observed = df.observe(seen, *(count.alias(name) for name, count in counted.items())) if counted else df
    observed.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(df.schema).parquet(staging_path)
    failures = {name: seen.get[name] for name in counted}
    others = [c for c in checks if c.kind not in ROW_KINDS]
    if others:
        failures |= {r["check_name"]: r["failures"] for r in run_checks(staged, others).collect()}
    rows = [(c.name, failures[c.name], "fail" if failures[c.name] else "pass") for c in checks]
    summary = spark.createDataFrame(rows, "check_name string, failures bigint, status string")
    if not any(failures.values()):
        replace_table(staged, target_path)
    return summary
