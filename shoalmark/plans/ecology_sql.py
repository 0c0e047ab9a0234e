"""Reference SQL queries for the abundance and community jobs."""

from shoalmark.plans.common_sql import (
    COUNTED_SAMPLES,
    HAS_VALID_COORDINATES,
    LATITUDE,
    LONGITUDE,
    MAXN,
    SCIENTIFIC_NAME,
    STATUSES,
    TAXON,
    cleaned_metadata,
    nan_to_null,
    percent,
    same,
    count_if,
    total,
)

_SIGHTINGS = f"(FROM {MAXN} JOIN {COUNTED_SAMPLES} USING (sample_url))"
_SPECIES_ABUNDANCE = f"""(
    SELECT s.*, (SELECT coalesce(max(count), 0) FROM survey_counts c
                 WHERE c.sample_url = s.sample_url AND count > 0
                   AND genus = 'Pseudocaranx' AND species = 'spp') AS maxn
    FROM {COUNTED_SAMPLES} s)"""

SPECIES_MODEL_TABLE = f"""
    SELECT sample_url, campaignid, status, latitude_dd, longitude_dd, depth_m,
           {nan_to_null("sst_c")} AS sst_c, {nan_to_null("reef_cover")} AS reef_cover,
           {nan_to_null("slope_deg")} AS slope_deg, maxn
    FROM {cleaned_metadata(_SPECIES_ABUNDANCE)}
    LEFT JOIN (SELECT DISTINCT * FROM sample_covariates) USING (sample_url)"""

ABUNDANCE_BY_STATUS = f"""
    WITH seen AS (FROM {_SIGHTINGS} WHERE status IN ({STATUSES})),
    taxa AS (SELECT DISTINCT {TAXON} FROM seen),
    wanted AS (
        SELECT sample_url, status, unnest((SELECT list(taxa) FROM taxa), recursive := true)
        FROM {COUNTED_SAMPLES} WHERE status IN ({STATUSES}))
    SELECT w.status, w.family, w.genus, w.species, count(*) AS samples, count(maxn) AS occupied,
           avg(coalesce(maxn, 0)) AS mean_maxn,
           stddev_samp(coalesce(maxn, 0)) / sqrt(count(*)) AS se_maxn
    FROM wanted w LEFT JOIN seen s ON {same("w", "s", f"sample_url, {TAXON}")}
    GROUP BY 1, 2, 3, 4"""

ABUNDANCE_GRID = f"""
    SELECT floor({LATITUDE} * 4)::INT AS cell_y, floor({LONGITUDE} * 4)::INT AS cell_x,
           count(*) AS samples, {count_if("maxn > 0")} AS occupied, avg(maxn) AS mean_maxn,
           max(maxn) AS max_maxn, avg(maxn) / 10 AS radius
    FROM {_SPECIES_ABUNDANCE} WHERE {HAS_VALID_COORDINATES} GROUP BY 1, 2"""

YEARLY_ABUNDANCE = f"""
    SELECT *, lag(survey_year) OVER by_year AS previous_year,
           mean_maxn / nullif(lag(mean_maxn) OVER by_year, 0) AS change_ratio
    FROM (SELECT location, date_time[1:4]::INT AS survey_year,
                 count(*) AS samples, avg(maxn) AS mean_maxn
          FROM {_SPECIES_ABUNDANCE}
          WHERE location IS NOT NULL AND regexp_matches(date_time, '^[0-9]{{4}}-') GROUP BY 1, 2)
    WINDOW by_year AS (PARTITION BY location ORDER BY survey_year)"""

TOP_TAXA_PER_CAMPAIGN = f"""
    SELECT campaignid,
           (row_number() OVER (PARTITION BY campaignid ORDER BY individuals DESC,
                family NULLS LAST, genus NULLS LAST, species NULLS LAST))::INT AS position,
           {TAXON}, individuals, occupied,
           {percent("individuals", "sum(individuals) OVER (PARTITION BY campaignid)")} AS share_pct
    FROM (SELECT campaignid, {TAXON}, {total("maxn")} AS individuals, count(*) AS occupied
          FROM {_SIGHTINGS} GROUP BY 1, 2, 3, 4)
    QUALIFY position <= 10"""

TAXON_DEPTH_RANGES = f"""
    SELECT {TAXON}, count(*) AS occupied, min(depth_m) AS min_depth_m,
           quantile_cont(depth_m, 0.05) AS p05_depth_m,
           quantile_cont(depth_m, 0.5) AS median_depth_m,
           quantile_cont(depth_m, 0.95) AS p95_depth_m,
           max(depth_m) AS max_depth_m, sum(depth_m * maxn) / sum(maxn) AS mean_depth_m
    FROM {_SIGHTINGS} WHERE isfinite(depth_m) AND depth_m > 0 GROUP BY 1, 2, 3"""

SAMPLE_DIVERSITY = f"""
    SELECT sample_url, campaignid, status, {total("maxn")} AS individuals,
           count(maxn) AS richness, coalesce(sum(share * ln(1 / share)), 0) AS shannon
    FROM {COUNTED_SAMPLES}
    LEFT JOIN (SELECT *, maxn / sum(maxn) OVER (PARTITION BY sample_url) AS share FROM {MAXN})
    USING (sample_url)
    GROUP BY 1, 2, 3"""

TAXON_COOCCURRENCE = f"""
    WITH occupancy AS (
        SELECT *, count(*) OVER (PARTITION BY name) AS samples
        FROM (SELECT DISTINCT sample_url, {SCIENTIFIC_NAME} AS name FROM {_SIGHTINGS}))
    SELECT *, together / (samples_a + samples_b - together) AS jaccard,
           together * (SELECT count(*) FROM {COUNTED_SAMPLES}) / (samples_a * samples_b) AS lift
    FROM (SELECT a.name AS name_a, b.name AS name_b, count(*) AS together,
                 a.samples AS samples_a, b.samples AS samples_b
          FROM occupancy a JOIN occupancy b ON a.sample_url = b.sample_url AND a.name < b.name
          GROUP BY ALL)"""

PROTECTION_DISSIMILARITY = f"""
    WITH effort AS (
        SELECT location, {count_if("status = 'No-Take'")} AS no_take_samples,
               {count_if("status = 'Fished'")} AS fished_samples
        FROM {COUNTED_SAMPLES} WHERE location IS NOT NULL GROUP BY location
        HAVING no_take_samples > 0 AND fished_samples > 0),
    means AS (
        SELECT location, {total("if(status = 'No-Take', maxn, 0)")} / no_take_samples AS a,
               {total("if(status = 'Fished', maxn, 0)")} / fished_samples AS b
        FROM {_SIGHTINGS} JOIN effort USING (location)
        GROUP BY location, {TAXON}, no_take_samples, fished_samples)
    SELECT location, no_take_samples, fished_samples, {count_if("a > 0 AND b > 0")} AS shared_taxa,
           sum(abs(a - b)) / nullif(sum(a + b), 0) AS bray_curtis
    FROM effort LEFT JOIN means USING (location) GROUP BY 1, 2, 3"""

SPECIES_ACCUMULATION = f"""
    WITH efforts AS (
        SELECT campaignid, unnest([1, 2, 5, 10, 20, 50, 100]) AS effort, count(*) AS samples
        FROM {COUNTED_SAMPLES} GROUP BY campaignid),
    taxa AS (SELECT campaignid, count(*) AS occupied FROM {_SIGHTINGS} GROUP BY campaignid, {TAXON})
    SELECT e.campaignid, effort, samples, count(occupied) AS observed_taxa,
           coalesce(sum(
               1 - list_product([greatest(samples - occupied - drawn, 0) / (samples - drawn)
                                 FOR drawn IN range(effort)])
           ) FILTER (occupied IS NOT NULL), 0) AS expected_taxa
    FROM efforts e LEFT JOIN taxa t ON {same("e", "t", "campaignid")}
    WHERE effort <= samples GROUP BY 1, 2, 3"""

COMMUNITY_TEMPERATURE_INDEX = f"""
    WITH seen AS (
        FROM {_SIGHTINGS} LEFT JOIN (
            SELECT DISTINCT sample_url, sst_c FROM sample_covariates WHERE isfinite(sst_c)
        ) USING (sample_url)),
    midpoints AS (
        SELECT {TAXON}, (quantile_cont(sst_c, 0.05) + quantile_cont(sst_c, 0.95)) / 2 AS midpoint
        FROM seen GROUP BY ALL HAVING count(sst_c) >= 10),
    indexed AS (
        SELECT sample_url, location, TRY_CAST(date_time[:4] AS INTEGER) AS survey_year, sst_c,
               sum(midpoint * ln(1 + maxn)) / sum(ln(1 + maxn)) AS index_c
        FROM seen s JOIN midpoints m ON {same("s", "m", TAXON)}
        WHERE location IS NOT NULL AND regexp_matches(date_time, '^[0-9]{{4}}-') GROUP BY ALL)
    SELECT location, survey_year, count(*) AS samples,
           avg(index_c) AS mean_index_c, avg(sst_c) AS mean_sst_c
    FROM indexed GROUP BY ALL"""
