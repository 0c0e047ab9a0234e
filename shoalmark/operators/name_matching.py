"""Fuzzy matching of misspelt taxon names against the catalogue.

If a name is split into d + 1 segments, d edits leave at least one segment intact and near its
original offset. Candidates are therefore generated by an equi-join on segments, and edit distance
is computed only for those pairs. No match is missed. See Li, Deng, Wang and Feng, "Pass-Join: a
partition-based method for similarity joins" (VLDB 2012).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
)

from shoalmark.functions.names import scientific_name
from shoalmark.operators.joins import join_on, without_match
from shoalmark.survey import TAXON_KEY

_SEGMENT_KEYS = ["cut_length", "piece", "text"]


def _explode_range(name: str, first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last))).alias(name)


def _segment_text(name: str, num_segments: int, shift: Column | int = 0) -> Column:
    """Slice ``name`` at segment ``piece`` of a ``cut_length``-character name, plus ``shift``."""
    start = floor(col("cut_length") * col("piece") / num_segments)
    end = floor(col("cut_length") * (col("piece") + 1) / num_segments)
    return col(name).substr((start + shift + 1).cast("int"), (end - start).cast("int"))


def _index_segments(reference: DataFrame, max_distance: int) -> DataFrame:
    return reference.select(
        "*",
        length("known_name").alias("cut_length"),
        _explode_range("piece", 0, max_distance),
    ).withColumn("text", _segment_text("known_name", max_distance + 1))


def _probe_segments(names: DataFrame, max_distance: int) -> DataFrame:
    # At least one intact segment has no more edits on each side than it has segments on that side.
    segment = col("piece")
    shift = col("shift")
    length_diff = col("growth")
    return (
        names.select("*", _explode_range("growth", -max_distance, max_distance))
        .select("*", _explode_range("piece", 0, max_distance))
        .select("*", _explode_range("shift", -segment, segment))
        .filter(F.abs(length_diff - shift) <= max_distance - segment)
        .withColumn("cut_length", length("name") - length_diff)
        .withColumn("text", _segment_text("name", max_distance + 1, shift))
    )


def fuzzy_join_names(
    names: DataFrame,
    reference: DataFrame,
    max_distance: int,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose ``name`` and ``known_name`` are at most ``max_distance`` edits apart.

    Rows must also match on ``blocking_keys``. The result includes the edit ``distance`` and may
    contain duplicate pairs.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative.")
    probes = _probe_segments(names, max_distance)
    index = _index_segments(reference, max_distance)
    return (
        join_on(probes, index, [*blocking_keys, *_SEGMENT_KEYS], "inner")
        .withColumn("distance", levenshtein("name", "known_name", max_distance))
        .filter(col("distance") >= 0)
    )


def suggest_names(
    counts: DataFrame, catalogue: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest match within ``max_distance`` for each uncatalogued, fully named taxon.

    Uses the Levenshtein distance between scientific names, which is 0 if only the family differs.
    Ties are broken by genus, species and family in ascending order.
    """
    has_full_name = col("genus").isNotNull() & col("species").isNotNull()
    observed = (
        counts.filter(has_full_name)
        .groupBy(*TAXON_KEY)
        .agg(count("*").alias("count_rows"))
    )
    unmatched = without_match(observed, catalogue, TAXON_KEY).withColumn(
        "name", scientific_name()
    )
    sort_key = struct(
        "genus", "species", col("family").isNull().alias("last"), "family"
    )
    reference = (
        catalogue.filter(has_full_name)
        .groupBy(scientific_name().alias("known_name"))
        .agg(F.min(sort_key).alias("taxon"))
    )
    best_matches = (
        fuzzy_join_names(
            unmatched.select("name"), reference.select("known_name"), max_distance
        )
        .join(reference, "known_name")
        .groupBy("name")
        .agg(F.min(struct("distance", "taxon")).alias("best"))
    )
    return join_on(unmatched, best_matches, ["name"], "left").select(
        *TAXON_KEY,
        "count_rows",
        *(col(f"best.taxon.{rank}").alias(f"suggested_{rank}") for rank in TAXON_KEY),
        "best.distance",
    )
