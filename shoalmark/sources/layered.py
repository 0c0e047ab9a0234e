"""Incremental Parquet table updates whose cost scales with the change, not the table size."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from shoalmark.cluster import files
from shoalmark.cluster.tiles import hash_bucket
from shoalmark.operators.joins import with_match, without_match
from shoalmark.sources.tables import empty_table

_LAYER_FOLDER_PATTERN = re.compile(r"(\d+)-(changes|full)")
_BUCKET_COLUMN = "key_bucket"
_MAX_BUCKETS = 4096
_ROWS_PER_CLUSTERED_PAGE = 1024


class _Layer(NamedTuple):
    version: int
    is_full: bool

    @property
    def folder_name(self) -> str:
        return f"{self.version:08d}-{'full' if self.is_full else 'changes'}"


class LayeredTable:
    """A merge-on-read table of versioned Parquet layers; each key is read from its latest layer.

    A layer is visible only once Spark commits it, so readers never see a failed update and
    a retry overwrites it. After ``max_layers`` updates the table is compacted into a full
    snapshot, and ``superseded`` then lists the folders that can be expired.

    With ``bucket_by``, a subset of the keys, each layer is hash-partitioned on those columns so
    that key lookups can prune partitions. As with streaming state, the bucket count is fixed at
    the session's number of shuffle partitions when the table is created.

    With ``cluster_by`` instead, each file is sorted by that column so that each value spans few
    pages. Filters on the column can then skip the other pages using their statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        max_layers: int = 32,
        bucket_by: Sequence[str] = (),
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        self.max_layers = max_layers
        self.bucket_by = list(bucket_by)
        self.cluster_by = cluster_by

    @property
    def schema(self) -> StructType:
        """The declared schema, or the schema of the first write if none was declared."""
        if self._schema is None:
            first_layer_path = files.child(
                self.path, self._live_layers()[0].folder_name
            )
            self._schema = (
                self.spark.read.parquet(first_layer_path).drop(_BUCKET_COLUMN).schema
            )
        return self._schema

    @cached_property
    def _bucket(self) -> Column:
        marker_path = files.child(self.path, "buckets.txt")
        if not self.exists():
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_marker(
                self.spark, marker_path, str(min(num_partitions, _MAX_BUCKETS))
            )
        if not (num_buckets := files.read_marker(self.spark, marker_path)):
            raise ValueError(f"The table at {self.path} was started without buckets.")
        return hash_bucket(int(num_buckets), *self.bucket_by)

    def _layers(self) -> list[_Layer]:
        matches = map(
            _LAYER_FOLDER_PATTERN.fullmatch,
            files.list_completed_tables(self.spark, self.path),
        )
        return sorted(
            _Layer(int(match[1]), match[2] == "full") for match in matches if match
        )

    def _live_layers(self, as_of: int | None = None) -> list[_Layer]:
        layers = [
            layer for layer in self._layers() if as_of is None or layer.version <= as_of
        ]
        snapshot_index = max(
            (index for index, layer in enumerate(layers) if layer.is_full), default=0
        )
        return layers[snapshot_index:]

    def _read_layer(self, layer: _Layer, buckets: list[int] | None = None) -> DataFrame:
        schema = StructType([*self.schema]).add(_BUCKET_COLUMN, "integer")
        df = self.spark.read.schema(schema).parquet(
            files.child(self.path, layer.folder_name)
        )
        if buckets is not None:
            df = df.filter(col(_BUCKET_COLUMN).isin(buckets))
        return df.drop(_BUCKET_COLUMN)

    def _read_layers(self, layers: Sequence[_Layer]) -> DataFrame:
        empty_df = empty_table(self.spark, self.schema)
        return reduce(DataFrame.union, map(self._read_layer, layers), empty_df)

    def _write_layer(self, df: DataFrame, layer: _Layer) -> None:
        df = df.select(*self.schema.names)
        writer = df.write
        if self.bucket_by:
            # Adaptive query execution splits skewed buckets across multiple tasks.
            rebalanced_df = df.withColumn(_BUCKET_COLUMN, self._bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            writer = rebalanced_df.write.partitionBy(_BUCKET_COLUMN)
        elif self.cluster_by:
            sorted_df = df.sortWithinPartitions(self.cluster_by)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_CLUSTERED_PAGE
            )
        (
            writer.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(files.child(self.path, layer.folder_name))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._layers())

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there is none."""
        return max((layer.version for layer in self._layers()), default=-1)

    def superseded(self) -> list[str]:
        """Return the layer paths no longer needed by readers or by a replay of the last update."""
        required_layers = self._live_layers(as_of=self.version() - 1)
        obsolete_layers = (
            layer
            for layer in self._layers()
            if required_layers and layer.version < required_layers[0].version
        )
        return [files.child(self.path, layer.folder_name) for layer in obsolete_layers]

    def put(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the written rows.

        Streaming callers derive ``version`` from the batch ID, so that a replayed batch
        overwrites its earlier attempt.
        """
        layers = self._live_layers()
        if not layers and self._schema is None:
            self._schema = df.schema
        if version is None:
            version = layers[-1].version + 1 if layers else 0
        change_layer = _Layer(version, is_full=False)
        self._write_layer(df, change_layer)
        if sum(layer.version < version for layer in layers) >= self.max_layers:
            self._write_layer(self.read(), _Layer(version, is_full=True))
        return self._read_layer(change_layer)

    def history(self) -> DataFrame:
        """Return both current and superseded rows, which is cheaper than merging the layers."""
        return self._read_layers(self._live_layers())

    def numbered_history(self) -> DataFrame:
        """Return ``history`` with a zero-based ``layer``; each key's highest layer is current."""
        layer_dfs = [*map(self._read_layer, self._live_layers())] or [self.history()]
        indexed_dfs = (
            df.withColumn("layer", lit(index)) for index, df in enumerate(layer_dfs)
        )
        return reduce(DataFrame.union, indexed_dfs)

    def changes_after(self, version: int) -> DataFrame:
        """Return the rows upserted after ``version``, including any that were later superseded."""
        later_layers = (layer for layer in self._layers() if layer.version > version)
        return self._read_layers([layer for layer in later_layers if not layer.is_full])

    def read(
        self,
        only: DataFrame | None = None,
        as_of: int | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current rows, or the rows at version ``as_of``.

        ``only`` holds the values to look up for some or all key columns. If these include
        ``bucket_by``, other buckets are pruned. ``where`` is applied to each layer before merging,
        so it must match either all or none of the rows that a key has ever had.
        """
        buckets = None
        if (
            only is not None
            and self.bucket_by
            and set(self.bucket_by) <= set(only.columns)
        ):
            (buckets,) = only.agg(collect_set(self._bucket)).first()
        live_layers = self._live_layers(as_of)
        layer_dfs = [
            self._read_layer(layer, buckets).filter(where) for layer in live_layers
        ]
        if not layer_dfs:
            return empty_table(self.spark, self.schema)
        base_df, *update_dfs = layer_dfs
        if only is not None:
            base_df = with_match(base_df, only, only.columns)
        if not update_dfs:
            return base_df

        indexed_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(update_dfs)
        )
        changed_df = reduce(DataFrame.union, indexed_dfs)
        if only is not None:
            changed_df = with_match(changed_df, only, only.columns)
        unchanged_df = without_match(base_df, changed_df, self.keys)
        if len(update_dfs) > 1:
            latest_layer_df = changed_df.groupBy(*self.keys).agg(
                F.max("_layer").alias("_layer")
            )
            changed_df = with_match(
                changed_df, latest_layer_df, latest_layer_df.columns
            )
        return unchanged_df.unionByName(changed_df.drop("_layer"))


class AdditiveLayeredTable(LayeredTable):
    """A layered table of additive deltas: each key's measures are summed across all layers.

    Updates read no existing data, except for the compaction every ``max_layers`` updates.
    """

    def read(
        self,
        only: DataFrame | None = None,
        as_of: int | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current totals, or the totals at version ``as_of``."""
        deltas_df = self._read_layers(self._live_layers(as_of)).filter(where)
        if only is not None:
            deltas_df = with_match(deltas_df, only, only.columns)
        measure_columns = (name for name in self.schema.names if name not in self.keys)
        return deltas_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )
