"""An archive of raw tables, partitioned so each synthesis can be loaded or replaced separately."""

from __future__ import annotations

import hashlib
import re
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.types import StructType

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.operators.joins import union_tables, with_match, without_match
from shoalmark.operators.numbering import TaxonEncoder
from shoalmark.sources.schemas import Table
from shoalmark.sources.tables import (
    SURVEY_TABLES,
    empty_table,
    read_output_or_empty,
    get_table_path,
)
from shoalmark.survey import Survey

_PARTITION_COLUMN = "synthesis"

# Matching IDs are used directly as partition values. Others are hashed, since empty, long or
# case-sensitive strings are unsafe as directory names. The rows keep the original ID.
_SAFE_ID_PATTERN = "[a-z0-9-]{1,48}"

# This partition lets readers infer the schema of an empty table. No ID maps to this value.
_SCHEMA_ONLY_PARTITION = "COLUMNS"

# Marker file prefix. Parquet readers ignore files whose names begin with an underscore.
_EMPTIED = "_emptied"


def _get_partition_value(synthesis_id: str) -> str:
    if re.fullmatch(_SAFE_ID_PATTERN, synthesis_id):
        return synthesis_id
    return hashlib.sha256(synthesis_id.encode()).hexdigest()


def _partition_value_column() -> Column:
    synthesis_id = col("synthesis_id")
    is_safe_id = synthesis_id.rlike(rf"\A{_SAFE_ID_PATTERN}\z")
    return when(is_safe_id, synthesis_id).otherwise(sha2(synthesis_id, 256))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_output_or_empty(spark, path, schema).drop(_PARTITION_COLUMN)


def _rebalance_by_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_PARTITION_COLUMN, _partition_value_column()).hint(
        "rebalance", _PARTITION_COLUMN
    )


def _build_partition_overwrite_writer(
    rows: DataFrame, taxa: TaxonEncoder | None = None
) -> DataFrameWriter:
    """Build a dynamic partition overwrite writer that splits large syntheses across tasks."""
    rebalanced_df = (
        _rebalance_by_partition(rows)
        if taxa is None
        else taxa.through(rows, _rebalance_by_partition)
    )
    return (
        rebalanced_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(_PARTITION_COLUMN)
    )


def _empty_folders(synthesis_ids_df: DataFrame, path: str) -> None:
    """Overwrite each given synthesis's non-empty partition with a marker file holding its ID."""
    partitions_df = synthesis_ids_df.withColumn(
        _PARTITION_COLUMN, _partition_value_column()
    )
    to_clear_df = with_match(
        partitions_df,
        read_output_or_empty(partitions_df.sparkSession, path, partitions_df.schema),
        [_PARTITION_COLUMN],
    )
    _build_partition_overwrite_writer(to_clear_df).option(
        "mapreduce.output.basename", _EMPTIED
    ).text(path)


def get_synthesis_ids(survey: Survey) -> DataFrame:
    """Return the distinct ``synthesis_id`` values across the three survey tables."""
    return union_tables(*(df.select("synthesis_id") for df in survey)).distinct()


def save_by_synthesis(
    rows: DataFrame,
    folder: str,
    name: str,
    replaced: DataFrame,
    taxa: TaxonEncoder | None = None,
) -> DataFrame:
    """Overwrite the ``replaced`` syntheses with ``rows`` and read them back.

    Each synthesis has its own partition; other partitions are untouched. Dynamic overwrite skips
    syntheses that no longer have any rows, so a second job clears all those partitions at once.
    Any Parquet reader then sees exactly the stored rows, and the schema even if the table is empty.
    If a run fails between the two jobs, the next run completes the write. If ``taxa`` is given,
    taxon names are encoded for the shuffle.
    """
    spark = rows.sparkSession
    path = get_table_path(folder, name)
    replaced = replaced.select("synthesis_id")
    is_rerun = files.exists(spark, path)
    _build_partition_overwrite_writer(rows, taxa).parquet(path)
    if is_rerun:
        _empty_folders(without_match(replaced, rows, replaced.columns), path)
    stored_df = _read(spark, path, rows.schema)
    if stored_df.isEmpty():
        stored_df = empty_table(spark, rows.schema)
        stored_df.write.mode("overwrite").parquet(
            files.child(path, f"{_PARTITION_COLUMN}={_SCHEMA_ONLY_PARTITION}")
        )
    return with_match(stored_df, replaced, replaced.columns)


class SynthesisArchive:
    """Metadata, count and length tables under ``root``, each partitioned by synthesis.

    Writes overwrite and never append, so they are idempotent and safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, table: Table, synthesis_id: str | None = None) -> str:
        path = get_table_path(self.root, table.name)
        if synthesis_id is None:
            return path
        return files.child(
            path, f"{_PARTITION_COLUMN}={_get_partition_value(synthesis_id)}"
        )

    def _replace(self, table: Table, synthesis_id: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._path(table, synthesis_id))

    def store(self, survey: Survey) -> None:
        """Overwrite every synthesis in ``survey``, leaving other syntheses unchanged."""
        save = partial(
            save_by_synthesis, folder=self.root, replaced=get_synthesis_ids(survey)
        )
        tables = zip(SURVEY_TABLES, survey, [None, *TaxonEncoder.of_each(*survey[1:])])
        save_tasks = [
            partial(save, df, name=table.name, taxa=encoder)
            for table, df, encoder in tables
        ]
        run_concurrently(self.spark, save_tasks)

    def replace(self, synthesis_id: str, survey: Survey) -> None:
        """Overwrite a single synthesis with its rows from ``survey``."""
        tables = zip(SURVEY_TABLES, survey.of_synthesis(synthesis_id))
        run_concurrently(
            self.spark,
            [partial(self._replace, table, synthesis_id, df) for table, df in tables],
        )

    def load(self, synthesis_id: str | None = None) -> Survey:
        """Load the declared columns of all syntheses, or of one by listing only its partition."""
        schemas_by_path = {
            self._path(table, synthesis_id): table.schema for table in SURVEY_TABLES
        }
        return Survey(
            *(
                _read(self.spark, path, schema)
                for path, schema in schemas_by_path.items()
            )
        )

    def load_listed(self, synthesis_ids_df: DataFrame) -> Survey:
        """Load the syntheses whose ``synthesis_id`` appears in ``synthesis_ids_df``."""
        return Survey(
            *(with_match(df, synthesis_ids_df, ["synthesis_id"]) for df in self.load())
        )
