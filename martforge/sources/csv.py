"""Header CSV loads: with declared column types, or with types inferred from
the values (seed files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.sinks import publish_table


def load_csv_typed(
    spark: SparkSession,
    path: str,
    schema: str,
    table_path: str,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
) -> DataFrame:
    """Load header CSV files with a declared schema into a Parquet table.

    Text keeps its blanks, case and Unicode. Empty unquoted fields are NULL
    and a quoted empty string stays empty text. Any field that does not fit
    its declared type fails the whole load (``FAILFAST``). Spark parses only
    the columns that a query reads, so the load stores all of them at
    ``table_path`` before anything is returned.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # the parser reports an unquoted empty field as the null marker and a
        # quoted empty field as the empty value; a marker that cannot occur
        # in text keeps the two apart
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("enforceSchema", False)
        .csv(path)
    )
    return publish_table(rows, table_path, mode="errorifexists")


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV seed files, inferring column types from the values.

    Handles quoted commas, CRLF line ends and ``True``/``False`` booleans.
    Header names are matched without regard to case and returned
    lower-case. Inference scans the files once more; use
    ``load_csv_typed`` when the types are known.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[F.col(f"`{c}`").alias(c.strip().lower()) for c in df.columns])
