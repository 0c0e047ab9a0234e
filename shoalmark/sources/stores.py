"""Metadata and fact stores that merge revisions and uploads regardless of order or batching.

Each stored row records its source version, and only newer versions are written. Merges are
therefore idempotent: repeating one, or resuming it after a failure, produces the same table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage, stage_all
from shoalmark.cluster.tiles import hash_bucket
from shoalmark.operators.joins import join_on, union_tables, with_match, without_match
from shoalmark.operators.numbering import TaxonEncoder
from shoalmark.operators.revisions import (
    REVISION_ORDER,
    UPLOAD_ORDER,
    latest_revisions,
    latest_uploads,
    newer_than_stored,
)
from shoalmark.operators.samples import distinct_samples
from shoalmark.sources import schemas
from shoalmark.sources.layered import LayeredTable
from shoalmark.sources.schemas import Table
from shoalmark.sources.tables import empty_table
from shoalmark.survey import Survey

_NUM_CLUSTER_BUCKETS = 1 << 16

# Above this many buckets, an IN filter skips too little data to be worth pushing down.
_MAX_PUSHDOWN_BUCKETS = 4096


def _build_cluster_filter(samples_df: DataFrame) -> str:
    """Build a Parquet pushdown predicate that matches all stored facts of the given samples."""
    (buckets,) = samples_df.agg(collect_set("home")).first()
    if len(buckets) > _MAX_PUSHDOWN_BUCKETS:
        return "true"
    return f"home IN ({', '.join(map(str, buckets))})" if buckets else "false"


def _initialise_table(table: LayeredTable, df: DataFrame) -> None:
    if not table.exists():
        table.put(union_tables(empty_table(table.spark, table.schema), df))


class MetadataStore:
    """Current metadata per sample. Withdrawals are kept as tombstones to block older revisions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LayeredTable(spark, path, ["sample_url"], schemas.REVISIONS.schema)

    def start_from(self, metadata: DataFrame) -> None:
        """Initialise the store with the unrevised records as is, unless it already exists."""
        _initialise_table(self.table, metadata.withColumn("withdrawn", lit(False)))

    def merge(self, revisions_df: DataFrame, version: int | None = None) -> None:
        """Apply revisions as upserts and withdrawals."""
        latest_df = latest_revisions(revisions_df)
        self.table.put(
            newer_than_stored(latest_df, self.table.history(), REVISION_ORDER), version
        )

    def rows(self, as_of: int | None = None) -> DataFrame:
        """Return the current records, with ``revision_id`` set on those that were revised."""
        current_df = self.table.read(as_of=as_of).filter(~col("withdrawn"))
        return current_df.select(*schemas.METADATA.schema.names, "revision_id")


class FactStore:
    """A store of count or length rows, where a sample's latest upload replaces all earlier rows.

    A ``clustered`` store requires a ``home`` bucket column that is constant within each sample.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        omit: tuple[str, ...] = (),
        clustered: bool = False,
    ):
        fields = [field for field in table.schema if field.name not in omit]
        fields += [schemas.COUNT_UPLOADS.schema[name] for name in UPLOAD_ORDER]
        fields += [StructField("home", IntegerType())] if clustered else []
        schema = StructType(fields)
        cluster_by = "home" if clustered else None
        self.table = LayeredTable(
            spark, path, ["sample_url"], schema, cluster_by=cluster_by
        )

    def start_from(self, facts_df: DataFrame) -> None:
        """Initialise the store with the archived rows, unless it already exists."""
        _initialise_table(self.table, facts_df)

    def merge(
        self, uploads_df: DataFrame, version: int | None = None, where: str = "true"
    ) -> None:
        """Upsert complete uploads. ``where`` must match all stored rows of the uploaded samples.

        Uploads have no synthesis, so they inherit the minimum ``synthesis_id`` of the rows they
        replace, or null if there are none.
        """
        stored_df = self.table.history().filter(where)
        updates_df = newer_than_stored(
            latest_uploads(uploads_df), stored_df, UPLOAD_ORDER
        )
        if "synthesis_id" in stored_df.columns:
            synthesis_ids_df = stored_df.groupBy("sample_url").agg(
                F.min("synthesis_id").alias("synthesis_id")
            )
            updates_df = join_on(
                updates_df.drop("synthesis_id"),
                synthesis_ids_df,
                ["sample_url"],
                "left",
            )
        self.table.put(updates_df, version)

    def rows(self, where: str = "true") -> DataFrame:
        """Return the current rows, with ``uploaded_at`` and ``upload_id`` set on uploaded rows."""
        return self.table.read(where=where)

    def numbered_rows(
        self,
        taxa: TaxonEncoder,
        where: str = "true",
        samples_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return taxon-encoded ``rows`` via one narrow join, limited to ``samples_df`` if given."""
        stored_df = self.table.numbered_history().filter(where)
        keys = self.table.keys
        latest_layer_df = (
            stored_df.filter("layer > 0")
            .groupBy(*keys)
            .agg(F.max("layer").alias("newest"))
        )
        if samples_df is not None:
            latest_layer_df = join_on(
                samples_df.select(*keys).distinct(), latest_layer_df, keys, "left"
            )
        return (
            join_on(
                taxa.numbered(stored_df),
                latest_layer_df,
                keys,
                "left" if samples_df is None else "inner",
            )
            .filter(col("layer") == coalesce("newest", lit(0)))
            .drop("layer", "newest")
        )


class SurveyStore:
    """The survey columns needed for scoring, kept in three stores that share version numbers.

    Facts are clustered by ``home``, a hash bucket of the sample's campaign at first ingestion.
    This lets reads skip other campaigns, and a revision never requires rewriting any facts.
    """

    def __init__(self, spark: SparkSession, path: str):
        unscored_columns = ("synthesis_id", "scientific_name")
        child_path = partial(files.child, path)
        self.spark = spark
        self.metadata = MetadataStore(spark, child_path("metadata"))
        create_clustered_store = partial(FactStore, spark, clustered=True)
        self._facts = (
            create_clustered_store(
                child_path("counts"),
                schemas.COUNTS,
                omit=(*unscored_columns, "caab_code"),
            ),
            create_clustered_store(
                child_path("lengths"), schemas.LENGTHS, omit=unscored_columns
            ),
        )
        self._stores = (self.metadata, *self._facts)
        bucket_schema = StructType(
            [self._facts[0].table.schema[name] for name in ("sample_url", "home")]
        )
        self._homes = LayeredTable(
            spark, child_path("homes"), ["sample_url"], bucket_schema
        )

    def _with_campaigns(self, samples_df: DataFrame) -> DataFrame:
        campaigns_df = distinct_samples(self.metadata.rows(), "campaignid")
        return samples_df.join(campaigns_df, "sample_url", "left")

    def _house(self, fact_dfs: list[DataFrame]) -> DataFrame:
        """Assign a ``home`` bucket to each new sample in the facts and return all assignments."""
        samples_df = union_tables(
            *(df.select("sample_url") for df in fact_dfs)
        ).distinct()
        if self._homes.exists():
            samples_df = without_match(
                samples_df, self._homes.history(), ["sample_url"]
            )
        bucket = hash_bucket(_NUM_CLUSTER_BUCKETS, "campaignid")
        self._homes.put(self._with_campaigns(samples_df).withColumn("home", bucket))
        return self._homes.history()

    def update(self, initial_survey: Survey, changes: Survey) -> int:
        """Merge ``changes``, loading ``initial_survey`` on first use; return the new version."""
        version = max(0, *(store.table.version() for store in self._stores)) + 1
        self.metadata.start_from(initial_survey.metadata)
        self.metadata.merge(changes.metadata, version)
        is_initialised = all(store.table.exists() for store in self._facts)
        sample_buckets_df = self._house(
            [*changes[1:], *([] if is_initialised else initial_survey[1:])]
        )

        def update_fact_store(
            store: FactStore, initial_df: DataFrame, uploads_df: DataFrame
        ) -> None:
            join_buckets = partial(
                join_on, right=sample_buckets_df, keys=["sample_url"], how="inner"
            )
            if not store.table.exists():
                archived_df = initial_df.select(
                    *(c for c in initial_df.columns if c in store.table.schema.names)
                )
                encoder = TaxonEncoder.of_labels(archived_df)
                store.start_from(
                    encoder.through(archived_df.drop("home"), join_buckets)
                )
            cluster_filter = _build_cluster_filter(
                with_match(sample_buckets_df, uploads_df, ["sample_url"])
            )
            store.merge(join_buckets(uploads_df.drop("home")), version, cluster_filter)

        update_args = zip(self._facts, initial_survey[1:], changes[1:])
        run_concurrently(
            self.spark, [partial(update_fact_store, *args) for args in update_args]
        )
        return version

    def changed_samples(self, after: int) -> DataFrame:
        """Return each ``sample_url`` actually changed by a version later than ``after``."""
        change_dfs = (
            store.table.changes_after(after).select("sample_url")
            for store in self._stores
        )
        return union_tables(*change_dfs).distinct()

    def part(self, campaigns_df: DataFrame) -> Survey:
        """Stage the campaigns' current metadata and facts. A null campaign selects orphan facts."""
        samples_df = self._with_campaigns(self._homes.history())
        filter_by_campaign = partial(
            with_match, lookup=campaigns_df, keys=["campaignid"]
        )
        metadata_df, selected_samples_df = stage_all(
            filter_by_campaign(self.metadata.rows()), filter_by_campaign(samples_df)
        )
        cluster_filter = _build_cluster_filter(selected_samples_df)

        def read_facts(store: FactStore) -> DataFrame:
            encoder = TaxonEncoder.of_labels(
                store.table.history().filter(cluster_filter)
            )
            current_df = store.numbered_rows(
                encoder, cluster_filter, selected_samples_df
            ).drop("home", *UPLOAD_ORDER)
            return stage(encoder.named(current_df))

        read_tasks = [partial(read_facts, store) for store in self._facts]
        return Survey(metadata_df, *run_concurrently(self.spark, read_tasks))
