"""Diff each upload of a sample's counts and lengths against the previous version.

Each version is first aggregated to one row per taxon, with its measurements replaced by a digest.
That row is then compared twice: as the new side of its own version and the old side of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from shoalmark.cluster.scratch import stage
from shoalmark.functions.hashing import FINGERPRINT, fingerprint
from shoalmark.functions.missing import nan_to_null, sum_or_zero
from shoalmark.operators.joins import (
    join_on,
    union_tables,
    union_with_label,
    with_match,
)
from shoalmark.operators.ranking import with_row_numbers
from shoalmark.operators.revisions import UPLOAD_ORDER
from shoalmark.survey import TAXON_KEY

_SAMPLE_KEYS = ("source", "sample_url")


def _summarise_versions(
    counts: DataFrame, lengths: DataFrame, *version_keys: str
) -> DataFrame:
    """Build a ``content`` struct of ``fish`` and ``measurements`` per sample, version and taxon.

    ``measurements`` is a sum of 128-bit hashes, so multisets can be compared without collecting them.
    """
    keys = ("sample_url", *version_keys, *TAXON_KEY)
    hashed = lengths.withColumn("length_mm", nan_to_null("length_mm")).select(
        *keys, "number", *fingerprint(["length_mm", "number"])
    )
    digest = array(
        *(F.sum(col(hash_col).cast("decimal(20, 0)")) for hash_col in FINGERPRINT)
    )
    sources = {
        "count": counts.groupBy(*keys).agg(
            F.max(coalesce("count", lit(0))).alias("fish")
        ),
        "length": hashed.groupBy(*keys).agg(
            sum_or_zero("number").alias("fish"), digest.alias("measurements")
        ),
    }
    content = struct("fish", "measurements").alias("content")
    return union_with_label("source", sources).select("source", *keys, content)


def diff_uploads(
    counts: DataFrame,
    lengths: DataFrame,
    count_uploads: DataFrame,
    length_uploads: DataFrame,
) -> DataFrame:
    """Return one row per taxon that an upload 'added', 'removed', 'recounted' or 'remeasured'.

    Counts and lengths are versioned separately: a sample's archived rows come first, followed by
    its uploads ordered by time and then id. A taxon's fish total is its maximum ``count`` or summed
    ``number``, treating nulls as 0. A taxon is 'remeasured' if that total is unchanged but its
    ``(length_mm, number)`` pairs differ.
    """
    upload_summaries = stage(
        _summarise_versions(count_uploads, length_uploads, *UPLOAD_ORDER)
    )
    uploads = upload_summaries.select(*_SAMPLE_KEYS, *UPLOAD_ORDER).distinct()
    versions = stage(with_row_numbers(uploads, _SAMPLE_KEYS, UPLOAD_ORDER, "version"))
    baselines = (with_match(df, versions, ["sample_url"]) for df in (counts, lengths))
    snapshots = union_tables(
        _summarise_versions(*baselines).withColumn("version", lit(0)),
        join_on(upload_summaries, versions, uploads.columns, "inner"),
    )
    sides = {"new": col("ahead") == 0, "old": col("ahead") == 1}
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.fish") != col("new.fish"), "recounted")
        .when(col("old.measurements") != col("new.measurements"), "remeasured")
    )
    changes = (
        snapshots.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            *_SAMPLE_KEYS, (col("version") + col("ahead")).alias("version"), *TAXON_KEY
        )
        .agg(
            *(
                F.max(when(is_side, col("content"))).alias(side)
                for side, is_side in sides.items()
            )
        )
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
    join_keys = [*_SAMPLE_KEYS, "version"]
    previous = versions.selectExpr(
        *_SAMPLE_KEYS, "version + 1 version", "upload_id previous_upload_id"
    )
    return join_on(
        changes, join_on(versions, previous, join_keys, "left"), join_keys, "inner"
    ).select(
        *_SAMPLE_KEYS,
        *UPLOAD_ORDER,
        *TAXON_KEY,
        "previous_upload_id",
        "change",
        *(col(f"{side}.fish").alias(f"{side}_fish") for side in ("old", "new")),
    )
