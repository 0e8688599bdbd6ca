"""Raw tables by logical name, read with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw warehouse inputs (Spark DDL). Reading with a
# declared schema means a file whose physical types drift fails the read
# instead of silently changing a model's output types.
RAW_SCHEMAS: dict[str, str] = {
    "raw_stores": "id string, name string, opened_at timestamp_ntz, tax_rate double",
    "raw_products": "sku string, name string, type string, price int, description string",
    "raw_supplies": "id string, name string, cost int, perishable boolean, sku string",
    "raw_customers": (
        "id string, name string, first_name string, last_name string, email string, "
        "signup_date date, country string"
    ),
    "raw_orders": (
        "id string, customer string, store_id string, ordered_at timestamp_ntz, "
        "subtotal bigint, tax_paid bigint, order_total bigint, status string, "
        "payment_method string, updated_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "raw_order_items": "id string, order_id string, sku string",
    "raw_transactions": (
        "transaction_id string, customer_id string, transaction_date date, amount_cents int, "
        "currency string, payment_method string, status string, updated_at timestamp_ntz"
    ),
    "legacy_revenue_summary": (
        "revenue_date date, customer_id string, total_revenue_usd decimal(16,2), "
        "transaction_count int"
    ),
    "raw_subscription_extracts": (
        "id string, name string, email string, subscription_status string, "
        "updated_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "raw_customer_segments": (
        "customer_id string, segment string, acquisition_channel string, cohort_month string"
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table stored as Parquet below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_pattern(source_dir: str, name: str) -> str:
    """A pattern that matches only the table, for streams: they cannot start
    from a single file, and a table may be one file or a folder of them."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan a raw table by logical name with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessor for the raw tables of one source folder.

    ``Sources(spark, path).raw_orders`` returns the scan; nothing is read until
    an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)
