"""Parquet table I/O, with schema validation on read and full overwrite on write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from shoalmark.cluster import files, scratch
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.sources import schemas
from shoalmark.sources.file_columns import find_file_with_missing_columns
from shoalmark.sources.schemas import Table
from shoalmark.survey import Survey

SURVEY_TABLES = (schemas.METADATA, schemas.COUNTS, schemas.LENGTHS)


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing columns required by its declared schema."""


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return files.child(folder, f"{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    # Spark only recognises the relation as empty if limit(0) has a row to remove.
    return spark.range(1).select(*null_columns).limit(0)


def read_validated_schema(
    spark: SparkSession, path: str, table: Table, long_texts: Sequence[str] = ()
) -> StructType:
    """Return the schema stored at ``path``, validating that every file has all declared columns.

    Spark would fill a missing column with nulls, silently changing every score. List long string
    columns in ``long_texts`` to avoid scanning them during validation.
    """
    df = spark.read.parquet(path)
    stored_schema = df.schema
    required_columns = table.schema.names
    error_path, missing_columns = path, set(required_columns) - set(stored_schema.names)
    if len(df.inputFiles()) > 1:
        fields = [
            stored_schema[name] if name in stored_schema.names else table.schema[name]
            for name in required_columns
        ]
        error_path, missing_columns = find_file_with_missing_columns(
            spark, path, fields, long_texts
        ) or (error_path, missing_columns)
    if missing_columns:
        column_list = ", ".join(
            name for name in required_columns if name in missing_columns
        )
        raise MissingColumnsError(
            f"{table.name} at {error_path} lacks columns: {column_list}"
        )
    return stored_schema


def _cast_to_declared_type(
    stored_field: StructField, declared_field: StructField
) -> Column:
    cast_column = col(stored_field.name).try_cast(declared_field.dataType)
    is_flag = (
        stored_field.dataType == BooleanType()
        and declared_field.dataType == StringType()
    )
    return upper(cast_column) if is_flag else cast_column


def resolve_schema_and_casts(
    stored_schema: StructType, table: Table
) -> tuple[StructType, dict[str, Column]]:
    """Return the read schema for the stored files and the casts to the declared types."""
    casts = {
        field.name: _cast_to_declared_type(stored_schema[field.name], field)
        for field in table.schema
        if stored_schema[field.name].dataType != field.dataType
    }
    fields = [
        stored_schema[field.name] if field.name in casts else field
        for field in table.schema
    ]
    fields += [field for field in stored_schema if field.name not in table.schema.names]
    return StructType(fields), casts


def read_table(
    spark: SparkSession, path: str, table: Table, long_texts: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared columns first, followed by any extra columns.

    Columns with mismatched types are cast: boolean success flags become 'TRUE' and
    'FALSE', and values that cannot be cast to the declared type become null.
    """
    schema, casts = resolve_schema_and_casts(
        read_validated_schema(spark, path, table, long_texts), table
    )
    df = spark.read.schema(schema).parquet(path)
    return df.withColumns(casts) if casts else df


def read_output_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table written by this package, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def save_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, overwriting any existing or partial output, and read it back."""
    path = get_table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Run ``save_table`` concurrently for several tables, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, [partial(save_table, df, folder, name) for name, df in tables.items()]
    )


def save_survey(survey: Survey, folder: str) -> Survey:
    """Write the three raw tables so that ``folder`` can be used as input to other jobs."""
    tables_by_name = {table.name: df for table, df in zip(SURVEY_TABLES, survey)}
    return Survey(*save_tables(tables_by_name, folder))


class SurveyFolder:
    """A folder of input tables, each lazily loaded and validated on first access."""

    def __init__(
        self, spark: SparkSession, path: str, catalogue_path: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.catalogue_path = catalogue_path or get_table_path(
            path, schemas.CATALOGUE.name
        )

    def _read(self, table: Table) -> DataFrame:
        return read_table(self.spark, get_table_path(self.path, table.name), table)

    @cached_property
    def metadata(self) -> DataFrame:
        return self._read(schemas.METADATA)

    @cached_property
    def counts(self) -> DataFrame:
        return self._read(schemas.COUNTS)

    @cached_property
    def lengths(self) -> DataFrame:
        return self._read(schemas.LENGTHS)

    @cached_property
    def catalogue(self) -> DataFrame:
        return read_table(self.spark, self.catalogue_path, schemas.CATALOGUE)

    @cached_property
    def covariates(self) -> DataFrame:
        return self._read(schemas.COVARIATES)

    @cached_property
    def count_uploads(self) -> DataFrame:
        return self._read(schemas.COUNT_UPLOADS)

    @cached_property
    def length_uploads(self) -> DataFrame:
        return self._read(schemas.LENGTH_UPLOADS)

    @cached_property
    def revisions(self) -> DataFrame:
        return self._read(schemas.REVISIONS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self._read(schemas.REVIEWS)

    @property
    def survey(self) -> Survey:
        read_tasks = [partial(getattr, self, name) for name in Survey._fields]
        return Survey(*run_concurrently(self.spark, read_tasks))

    def output_folder(self, output_dir: str | None) -> str:
        """Resolve a job's output folder: ``output_dir``, or a new shared scratch path if None."""
        if output_dir is None:
            return scratch.new_scratch_path(self.spark, "output")
        if files.qualify_path(self.spark, output_dir) == files.qualify_path(
            self.spark, self.path
        ):
            raise ValueError(
                f"The output folder must differ from the input folder {self.path}."
            )
        return str(output_dir)
