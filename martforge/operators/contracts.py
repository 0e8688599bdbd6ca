"""Schema and constraint contracts for published tables.

A contract declares a table's columns and types, its not-null columns and its
primary key. Parquet stores neither NOT NULL nor PRIMARY KEY, so both are
enforced by queries over all rows before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


class ContractViolation(RuntimeError):
    """A table does not meet its contract; nothing was written."""


def check_schema(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per mismatch between ``df``'s columns and the contract.

    ``column_name, expected_type, actual_type, problem`` with problem
    ``missing``, ``extra`` or ``type``. Names compare without regard to case
    and nullability is ignored. Only the schema is inspected; no rows are read.
    """
    declared = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in contract.schema.fields}
    actual = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
    problems: list[tuple[str, str | None, str | None, str]] = []
    for key, (name, expected) in declared.items():
        if key not in actual:
            problems.append((name, expected, None, "missing"))
        elif actual[key][1] != expected:
            problems.append((name, expected, actual[key][1], "type"))
    for key, (name, found) in actual.items():
        if key not in declared:
            problems.append((name, None, found, "extra"))
    schema = "column_name string, expected_type string, actual_type string, problem string"
    return df.sparkSession.createDataFrame(problems, schema)


def check_constraints(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per constraint: ``constraint_name, failures, status``.

    Not-null failures are rows with NULL in the column. Primary-key failures
    are rows whose key is NULL or shared with another row. Everything is
    counted in one aggregation: per key, the row count and the NULL counts
    (combined map-side), then one total per constraint.
    """
    cols = list(contract.not_null)
    pk = contract.primary_key
    nulls = [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]
    names = [f"not_null_{c}" for c in cols]
    if pk:
        per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("_n"), *nulls)
        totals = per_key.agg(
            *[F.coalesce(F.sum(f"c{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(cols))],
            F.coalesce(
                F.sum(F.when(F.col(pk).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)
            ).alias(f"c{len(cols)}"),
        )
        names.append(f"primary_key_{pk}")
    else:
        totals = df.agg(*nulls)
    args = ", ".join(f"'{n}', c{i}" for i, n in enumerate(names))
    out = totals.selectExpr(f"stack({len(names)}, {args}) as (constraint_name, failures)")
    return out.select(
        "constraint_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract's columns in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in contract.columns])


def enforce(df: DataFrame, contract: Contract) -> None:
    """Raise ``ContractViolation`` unless ``df`` matches the schema and every
    constraint holds. Only a handful of summary rows reach the driver."""
    enforce_all([(df, contract)])


def enforce_all(tables: Sequence[tuple[DataFrame, Contract]]) -> None:
    """Enforce several contracts; schemas are compared without reading data
    and each table's constraints are counted in one aggregation."""
    for df, contract in tables:
        schema_problems = check_schema(df, contract).collect()
        if schema_problems:
            raise ContractViolation(
                f"{contract.name}: schema differs: {[tuple(r) for r in schema_problems]}"
            )
    for df, contract in tables:
        failing = [
            (r["constraint_name"], r["failures"])
            for r in check_constraints(df, contract).where("status = 'fail'").collect()
        ]
        if failing:
            raise ContractViolation(f"{contract.name}: constraints fail: {failing}")
