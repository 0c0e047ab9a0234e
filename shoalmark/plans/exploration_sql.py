"""Reference SQL queries for the species exploration jobs."""

from shoalmark.plans.common_sql import (
    LATITUDE,
    LONGITUDE,
    SCIENTIFIC_NAME,
    TAXON,
    nan_to_null,
    same,
    count_if,
    total,
)

_IS_TARGET_SPECIES = f"{SCIENTIFIC_NAME} = 'Pseudocaranx spp'"


def _species_records_query(fact_table: str, value_exprs: str) -> str:
    return f"""
        SELECT f.sample_url, {SCIENTIFIC_NAME} AS scientific, family, {value_exprs},
               m.* EXCLUDE (sample_url, synthesis_id) REPLACE ({nan_to_null("depth_m")} AS depth_m)
        FROM {fact_table} f LEFT JOIN survey_metadata m ON f.sample_url = m.sample_url
        WHERE {_IS_TARGET_SPECIES}"""


def _zero_fill_query(fact_table: str, value_exprs: str) -> str:
    return f"""
        WITH chosen AS (FROM {fact_table} WHERE genus = 'Pseudocaranx'),
        taxa AS (SELECT DISTINCT {TAXON} FROM chosen),
        wanted AS (
            SELECT sample_url, unnest((SELECT list(taxa) FROM taxa), recursive := true)
            FROM (SELECT DISTINCT sample_url FROM survey_metadata))
        SELECT w.*, {value_exprs}, f.sample_url IS NULL AS added
        FROM wanted w LEFT JOIN chosen f ON {same("w", "f", f"sample_url, {TAXON}")}"""


SPECIES_CHECKLIST = f"""
    SELECT {SCIENTIFIC_NAME} AS scientific,
           {count_if("is_count")} AS count_rows, {count_if("NOT is_count")} AS length_rows,
           {total("count")} AS total_count, count(DISTINCT sample_url) AS samples
    FROM (SELECT true AS is_count, * FROM survey_counts
          UNION ALL BY NAME SELECT false AS is_count, * FROM survey_lengths)
    GROUP BY 1"""

SPECIES_COUNT_RECORDS = _species_records_query("survey_counts", "count")
SPECIES_LENGTH_RECORDS = _species_records_query(
    "survey_lengths", f"{nan_to_null('length_mm')} AS length_mm, number"
)

SPECIES_ABUNDANCE_MAP = f"""
    SELECT sample_url, {LATITUDE} AS latitude_dd, {LONGITUDE} AS longitude_dd,
           count::DOUBLE / 10 AS radius, sample AS label
    FROM ({SPECIES_COUNT_RECORDS})"""

SPECIES_LENGTH_HISTOGRAM = f"""
    WITH scaled AS (
        SELECT length_mm, min(length_mm) OVER () AS lo, (max(length_mm) OVER () - lo) / 19 AS width
        FROM ({SPECIES_LENGTH_RECORDS}) WHERE isfinite(length_mm)),
    binned AS (
        SELECT lo, width, if(width = 0, 0, ceil((length_mm - lo) / width - 0.5)) AS bin, 1 AS n
        FROM scaled
        UNION ALL
        SELECT lo, width, unnest(range(if(width = 0, 1, 20))), 0
        FROM (SELECT DISTINCT lo, width FROM scaled))
    SELECT bin::INT AS bin, lo + (bin - 0.5) * width AS lower_mm,
           lo + (bin + 0.5) * width AS upper_mm, {total("n")} AS n_rows
    FROM binned GROUP BY 1, 2, 3"""

ZERO_FILLED_COUNTS = _zero_fill_query(
    "survey_counts", "if(f.sample_url IS NULL, 0, count) AS count"
)
ZERO_FILLED_LENGTHS = _zero_fill_query(
    "survey_lengths",
    f"{nan_to_null('length_mm')} AS length_mm, if(f.sample_url IS NULL, 0, number) AS number",
)
