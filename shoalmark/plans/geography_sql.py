"""SQL equivalents of the geospatial jobs."""

from shoalmark.plans.common_sql import (
    HAS_VALID_COORDINATES,
    LATITUDE,
    LONGITUDE,
    SAMPLES,
)

_GEOLOCATED_SAMPLES = f"""(
    SELECT sample_url, status, {LATITUDE} AS lat, {LONGITUDE} AS lon
    FROM {SAMPLES} WHERE {HAS_VALID_COORDINATES})"""
_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(sqrt(least(1,
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))"""

NEAREST_FISHED_SAMPLE = f"""
    WITH placed AS {_GEOLOCATED_SAMPLES},
    controls AS (
        SELECT a.sample_url, b.sample_url AS control_url, round({_HAVERSINE_DISTANCE_M})::BIGINT AS distance_m
        FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
        WHERE a.status = 'No-Take' AND b.status = 'Fished' AND distance_m <= 5000
        QUALIFY row_number() OVER (PARTITION BY a.sample_url ORDER BY distance_m, control_url) = 1)
    SELECT sample_url, control_url, distance_m
    FROM placed LEFT JOIN controls USING (sample_url) WHERE status = 'No-Take'"""

SITE_CLUSTERS = f"""
    WITH RECURSIVE placed AS {_GEOLOCATED_SAMPLES},
    links AS (
        SELECT a.sample_url AS here, b.sample_url AS there
        FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
        WHERE {_HAVERSINE_DISTANCE_M} <= 250),
    reached AS (
        SELECT sample_url, sample_url AS other FROM placed
        UNION
        SELECT sample_url, there FROM reached JOIN links ON other = here)
    SELECT sample_url, min(other) AS site_url, count(*) AS site_samples
    FROM reached GROUP BY sample_url"""

MISPLACED_SAMPLES = f"""
    WITH readable AS (
        SELECT sample_url, campaignid, location, {LATITUDE} AS lat, {LONGITUDE} AS lon
        FROM {SAMPLES} WHERE isfinite(lat) AND isfinite(lon)),
    trials AS (
        SELECT sample_url, location, 0 AS turn, NULL AS repair, lat, lon FROM readable
        UNION ALL SELECT sample_url, location, 1, 'swap', lon, lat FROM readable
        UNION ALL SELECT sample_url, location, 2, 'negate_latitude', -lat, lon FROM readable
        UNION ALL SELECT sample_url, location, 3, 'negate_longitude', lat, -lon FROM readable),
    judged AS (
        SELECT a.*, 2 * count(*) FILTER ({_HAVERSINE_DISTANCE_M} <= 50000) >= count(*) AS is_near
        FROM trials a JOIN readable b ON a.location = b.location AND a.sample_url <> b.sample_url
        WHERE abs(b.lat) <= 90 AND abs(b.lon) <= 180
        GROUP BY ALL HAVING count(*) >= 5),
    fitting AS (
        FROM judged WHERE is_near AND abs(lat) <= 90 AND abs(lon) <= 180
        QUALIFY turn = min(turn) OVER (PARTITION BY sample_url))
    SELECT sample_url, campaignid, s.location, s.lat AS latitude_dd, s.lon AS longitude_dd,
           repair, f.lat AS repaired_latitude_dd, f.lon AS repaired_longitude_dd
    FROM readable s SEMI JOIN judged USING (sample_url) LEFT JOIN fitting f USING (sample_url)
    WHERE f.turn IS DISTINCT FROM 0"""
