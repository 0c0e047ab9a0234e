"""Geospatial jobs for nearest-neighbour matching, site clustering and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import misplacement, places
from shoalmark.sources.tables import SurveyFolder


def nearest_fished_sample(
    spark: SparkSession, data_dir: str, *, within_m: int = 5000
) -> DataFrame:
    """Match each no-take sample to the nearest fished sample, which serves as its control."""
    return places.nearest_fished_sample(
        SurveyFolder(spark, data_dir).metadata, within_m
    )


def site_clusters(
    spark: SparkSession, data_dir: str, *, link_m: float = 250.0
) -> DataFrame:
    """Group samples into sites by single-linkage clustering on distance, ignoring their names."""
    return places.site_clusters(SurveyFolder(spark, data_dir).metadata, link_m)


def misplaced_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    within_m: float = 50_000.0,
    min_peers: int = 5,
) -> DataFrame:
    """Find spatial outliers among each location's samples and suggest corrected coordinates."""
    metadata = SurveyFolder(spark, data_dir).metadata
    return misplacement.misplaced_samples(metadata, within_m, min_peers)
