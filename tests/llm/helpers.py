"""Small frames for the tests of the text operators."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int, str | None], lang: str | None = None) -> DataFrame:
    rows = [(i, t, lang, "made-up", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)
