"""Change detection for incrementally rescoring the campaigns affected by revisions and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from shoalmark.operators.joins import union_tables
from shoalmark.operators.samples import distinct_samples


def catalogue_digest(catalogue: DataFrame) -> str:
    """Return an order-independent checksum of the catalogue's rows, including duplicates."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20, 0)")
    return str(catalogue.agg(F.sum(row_hash)).first()[0])


def affected_campaigns(
    changed_samples: DataFrame, old_metadata: DataFrame, new_metadata: DataFrame
) -> DataFrame:
    """Return the campaigns that the changed samples belong to in the old or new metadata.

    A sample without metadata affects the null campaign, under which its facts are grouped.
    """
    sample_campaigns = (
        changed_samples.join(
            distinct_samples(metadata, "campaignid"), "sample_url", "left"
        )
        for metadata in (old_metadata, new_metadata)
    )
    return union_tables(*sample_campaigns).select("campaignid").distinct()
