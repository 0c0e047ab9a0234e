"""On-disk names and schemas of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from shoalmark.sources.schemas import Table, declare_table
from shoalmark.sources.tables import read_table, get_table_path

_ID, _TEXT = LongType(), StringType()

DOCUMENTS = declare_table(
    "documents", doc_id=_ID, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_ID
)
LABELS = declare_table("labels", doc_id=_ID, quality=IntegerType(), toxic=IntegerType())
BENCHMARK = declare_table("benchmark", item_id=_ID, text=_TEXT)
PAGES = declare_table("pages", page_id=_ID, url=_TEXT)
URL_LABELS = declare_table("url_labels", url=_TEXT, blocked=BooleanType())


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return read_table(
        spark, get_table_path(data_dir, table.name), table, long_texts=["text"]
    )
