"""Shared DuckDB SQL fragments for building the jobs' reference queries.

The queries favour clear correctness over performance and share no code with the jobs.
"""

TAXON = "family, genus, species"
SIGHTING = f"campaignid, sample, {TAXON}"
STATUSES = "'Fished', 'No-Take', 'I', 'II', 'III', 'IV', 'V', 'VI'"
SCIENTIFIC_NAME = "coalesce(genus, 'NA') || ' ' || coalesce(species, 'NA')"
FULLY_SUCCESSFUL = "successful_count = 'TRUE' AND successful_length = 'TRUE'"


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe join condition between two aliases on the comma-separated columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def parse_decimal(column: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_decimal = f"regexp_full_match({column}, '{pattern}')"
    return f"(CASE WHEN {is_decimal} THEN TRY_CAST(trim({column}) AS DOUBLE) END)"


def total(expr: str) -> str:
    """Return SQL for an integer sum that defaults to 0 if there are no values."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def strict_sum(expr: str, where: str = "true") -> str:
    """Return SQL for an integer sum that is null if there are no values or any value is null."""
    null_count = f"count(*) FILTER (({where}) AND {expr} IS NULL)"
    return f"(CASE WHEN {null_count} = 0 THEN sum({expr}) FILTER ({where}) END)::BIGINT"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage that is null if the denominator is zero."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0) * 100"


def with_sample_keys(fact_table: str, metadata: str = "survey_metadata") -> str:
    """Left join archived facts to every matching metadata row to add campaign and sample name."""
    return f"""(SELECT f.*, m.campaignid, m.sample
        FROM {fact_table} f LEFT JOIN {metadata} m USING (sample_url))"""


LATITUDE = parse_decimal("latitude_dd")
LONGITUDE = parse_decimal("longitude_dd")
HAS_VALID_COORDINATES = (
    f"{LATITUDE} BETWEEN -90 AND 90 AND {LONGITUDE} BETWEEN -180 AND 180"
)
IS_MEASURED = f"{nan_to_null('length_mm')} IS NOT NULL"

RULE_VIOLATIONS = {
    "longitude": f"({LONGITUDE} BETWEEN -180 AND 180) IS NOT TRUE",
    "latitude": f"({LATITUDE} BETWEEN -90 AND 90) IS NOT TRUE",
    "date_time": "date_time IS NULL",
    "depth": "(depth_m IS NULL OR isnan(depth_m) OR depth_m = 0)",
    "status": f"(status IN ({STATUSES})) IS NOT TRUE",
    "count_flag": "(successful_count IN ('TRUE', 'FALSE')) IS NOT TRUE",
    "length_flag": "(successful_length IN ('TRUE', 'FALSE')) IS NOT TRUE",
    "count_observer": (
        "(successful_count = 'TRUE' AND nullif(observer_count, 'Unknown') IS NULL) IS TRUE"
    ),
    "length_observer": (
        "(successful_length = 'TRUE' AND nullif(observer_length, 'Unknown') IS NULL) IS TRUE"
    ),
    "sample": "sample IS NULL",
}
MEETS_STANDARD = f"NOT ({' OR '.join(RULE_VIOLATIONS.values())})"

SAMPLES = "(SELECT DISTINCT * FROM survey_metadata)"
COUNTED_SAMPLES = (
    "(SELECT DISTINCT * FROM survey_metadata WHERE successful_count = 'TRUE')"
)

MAXN = f"""(
    SELECT sample_url, {TAXON}, max(count) AS maxn
    FROM survey_counts WHERE count > 0 GROUP BY ALL)"""

# The thresholds, class and excluded orders that define large-bodied carnivores.
CARNIVORES = f"""(
    SELECT * EXCLUDE (caab_code) FROM life_history
    WHERE {nan_to_null("fb_trophic_level")} > 2.8::DOUBLE
      AND {nan_to_null("length_max_cm")} > 40
      AND {nan_to_null("fb_length_at_maturity_cm")} IS NOT NULL
      AND class = 'Actinopterygii'
      AND coalesce("order", '') NOT IN (
          'Anguilliformes', 'Ophidiiformes', 'Notacanthiformes', 'Tetraodontiformes',
          'Syngnathiformes', 'Synbranchiformes', 'Stomiiformes', 'Siluriformes',
          'Saccopharyngiformes', 'Osmeriformes', 'Osteoglossiformes', 'Lophiiformes',
          'Lampriformes', 'Beloniformes', 'Zeiformes'))"""

SIZE_LIMITS = f"""(
    SELECT {TAXON},
           TRY_CAST(trunc({parse_decimal("caab_code")}) AS INTEGER) AS caab_code,
           {nan_to_null("length_max_cm")} AS length_max_cm,
           {nan_to_null("length_max_cm")} * 10 AS length_max_mm
    FROM life_history)"""


def cleaned_metadata(metadata: str) -> str:
    """Return a metadata subquery with numeric coordinates and placeholders replaced with null."""
    return f"""(
        SELECT * REPLACE (
            {LATITUDE} AS latitude_dd,
            {LONGITUDE} AS longitude_dd,
            nullif({nan_to_null("depth_m")}, 0) AS depth_m,
            nullif(observer_count, 'Unknown') AS observer_count,
            nullif(observer_length, 'Unknown') AS observer_length)
        FROM {metadata})"""


def oversize(lengths: str) -> str:
    """Return a subquery that joins each length row to every catalogue maximum it exceeds."""
    return f"""(
        SELECT l.*, s.length_max_mm
        FROM {lengths} l JOIN {SIZE_LIMITS} s ON {same("l", "s", f"{TAXON}, caab_code")}
        WHERE {nan_to_null("l.length_mm")} > s.length_max_mm)"""


def is_oversize(alias: str) -> str:
    """Return a predicate that checks whether a length row exceeds any matching catalogue maximum."""
    return f"""EXISTS (
        FROM {SIZE_LIMITS} s WHERE {same(alias, "s", f"{TAXON}, caab_code")}
        AND {nan_to_null(f"{alias}.length_mm")} > s.length_max_mm)"""


def pooled_lengths(keyed_lengths: str, keys: str = SIGHTING) -> str:
    """Return a subquery of total and measured fish per ``keys`` (default: sample name and taxon)."""
    return f"""(
        SELECT {keys},
               {strict_sum("number")} AS stereo_maxn,
               {strict_sum("number", IS_MEASURED)} AS number_length
        FROM {keyed_lengths} GROUP BY {keys})"""
