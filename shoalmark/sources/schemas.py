"""On-disk names and declared schemas of the survey tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Table:
    """A table stored at ``<folder>/<name>.parquet``, as a single file or a directory of files."""

    name: str
    schema: StructType


def declare_table(name: str, **columns: DataType) -> Table:
    """Create a table definition with the given name and columns, preserving column order."""
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


_STRING = StringType()
_DOUBLE = DoubleType()

_ARCHIVE_FIELDS = {"sample_url": _STRING, "synthesis_id": _STRING}
_UPLOAD_FIELDS = {
    "upload_id": LongType(),
    "uploaded_at": TimestampType(),
    "sample_url": _STRING,
    "campaignid": _STRING,
    "sample": _STRING,
}
_TAXON_FIELDS = {"family": _STRING, "genus": _STRING, "species": _STRING}
_COUNT_FIELDS = {**_TAXON_FIELDS, "caab_code": IntegerType(), "count": LongType()}
_LENGTH_FIELDS = {
    **_TAXON_FIELDS,
    "caab_code": IntegerType(),
    "scientific_name": _STRING,
    "length_mm": _DOUBLE,
    "number": LongType(),
}
_DEPLOYMENT_FIELDS = {
    "campaignid": _STRING,
    "sample": _STRING,
    "latitude_dd": _STRING,
    "longitude_dd": _STRING,
    "date_time": _STRING,
    "site": _STRING,
    "location": _STRING,
    "status": _STRING,
    "depth_m": _DOUBLE,
    "successful_count": _STRING,
    "successful_length": _STRING,
    "observer_count": _STRING,
    "observer_length": _STRING,
}

DEPLOYMENT_COLUMNS = tuple(_DEPLOYMENT_FIELDS)

METADATA = declare_table("survey_metadata", **_ARCHIVE_FIELDS, **_DEPLOYMENT_FIELDS)
COUNTS = declare_table("survey_counts", **_ARCHIVE_FIELDS, **_COUNT_FIELDS)
LENGTHS = declare_table("survey_lengths", **_ARCHIVE_FIELDS, **_LENGTH_FIELDS)
CATALOGUE = declare_table(
    "life_history",
    **_TAXON_FIELDS,
    **{"caab_code": _STRING, "class": _STRING, "order": _STRING},
    fb_trophic_level=_DOUBLE,
    length_max_cm=_DOUBLE,
    fb_length_at_maturity_cm=_DOUBLE,
)
COVARIATES = declare_table(
    "sample_covariates",
    sample_url=_STRING,
    sst_c=_DOUBLE,
    reef_cover=_DOUBLE,
    slope_deg=_DOUBLE,
)
COUNT_UPLOADS = declare_table("count_uploads", **_UPLOAD_FIELDS, **_COUNT_FIELDS)
LENGTH_UPLOADS = declare_table("length_uploads", **_UPLOAD_FIELDS, **_LENGTH_FIELDS)
REVISIONS = declare_table(
    "metadata_revisions",
    revision_id=LongType(),
    revised_at=TimestampType(),
    withdrawn=BooleanType(),
    **_ARCHIVE_FIELDS,
    **_DEPLOYMENT_FIELDS,
)
REVIEWS = declare_table(
    "sighting_reviews",
    review_id=LongType(),
    reviewed_at=TimestampType(),
    sample_url=_STRING,
    **_TAXON_FIELDS,
    verdict=_STRING,
)
