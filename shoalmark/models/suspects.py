"""Score and rank potentially misidentified sightings for expert review against the video.

Each feature is scored as a surprisal, in natural-log units, and the surprisals are summed. For
categorical features (region, depth band, temperature band and co-occurring taxa), the surprisal
measures how much rarer the taxon is in that category than its overall frequency predicts. Both
counts are leave-one-out, so a sighting cannot lower its own score, and taxa too rare to show a
pattern are not treated as anomalous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    lower,
    max_by,
    sequence,
    stddev,
    struct,
    trim,
    try_divide,
    when,
)

from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage
from shoalmark.functions.geo import is_latitude, is_longitude
from shoalmark.functions.missing import is_finite, is_finite_positive
from shoalmark.functions.numbers import percentage, positive_part
from shoalmark.operators.abundance import with_covariates
from shoalmark.operators.catalogue import MM_PER_CM
from shoalmark.operators.joins import join_on
from shoalmark.operators.numbering import MaxnMatrix, maxn_matrix
from shoalmark.operators.ranking import with_row_numbers
from shoalmark.operators.samples import POSITION, distinct_samples
from shoalmark.operators.validation import clean_metadata
from shoalmark.survey import TAXON_KEY

_CATEGORICAL_FEATURES = ("place", "depth", "temperature", "company")
FEATURES = (*_CATEGORICAL_FEATURES, "size")

_REGION_DEGREES = 5
_BANDS_PER_LOG_DEPTH = 2
_BAND_DEGREES_C = 3
# Community habitat preferences are averages of averages, so they vary less and need narrower bands.
_COMMUNITY_SHARPNESS = 2
# Pseudocount added to the expected and observed counts so that small counts do not score highly.
_PRIOR_SIGHTINGS = 1.0
_Z_SCORE_THRESHOLD = 2.0

_HABITAT_BANDS = ("deep", "warm")
_CONFIRMED = "confirmed"
_MISIDENTIFIED = "misidentified"


def _build_sample_features(
    metadata: DataFrame, counts: DataFrame, covariates: DataFrame
) -> DataFrame:
    """Return the region, depth and temperature, where known, of each sample with counts.

    Depth (``deep``) and temperature (``warm``) are scaled so that one unit is one band.
    """
    sample_metadata = distinct_samples(
        clean_metadata(metadata), "campaignid", *POSITION, "depth_m"
    )
    samples = distinct_samples(counts).join(sample_metadata, "sample_url", "left")
    lat_index, lon_index = (floor(col(name) / _REGION_DEGREES) for name in POSITION)
    has_valid_position = is_latitude("latitude_dd") & is_longitude("longitude_dd")
    scaled_depth = when(
        is_finite_positive("depth_m"), log("depth_m") * _BANDS_PER_LOG_DEPTH
    )
    return with_covariates(samples, covariates).select(
        "sample_url",
        "campaignid",
        when(has_valid_position, lat_index * 360 + lon_index).alias("place"),
        scaled_depth.alias("deep"),
        when(is_finite("sst_c"), col("sst_c") / _BAND_DEGREES_C).alias("warm"),
    )


def _categorise_sightings(matrix: MaxnMatrix) -> DataFrame:
    """Derive the categorical features of each sighting.

    ``company`` encodes the mean habitat preference of the other taxa in the same sample.
    """
    habitats = matrix.samples.select("row", "place", *_HABITAT_BANDS)
    sightings = stage(matrix.entries.join(habitats, "row", "left"))
    preferences = sightings.groupBy("column").agg(
        *(avg(band).alias(f"likes_{band}") for band in _HABITAT_BANDS)
    )
    sightings = sightings.join(stage(preferences.dropna()), "column", "left")
    sample_totals = sightings.groupBy("row").agg(
        count("likes_deep").alias("voters"),
        *(F.sum(f"likes_{band}").alias(f"all_like_{band}") for band in _HABITAT_BANDS),
    )

    def bin_community_mean(band: str) -> Column:
        preference = col(f"likes_{band}")
        n_other_taxa = col("voters") - preference.isNotNull().cast("int")
        mean = try_divide(
            col(f"all_like_{band}") - coalesce(preference, lit(0.0)), n_other_taxa
        )
        return floor(mean * _COMMUNITY_SHARPNESS)

    return join_on(sightings, sample_totals, ["row"], "left").select(
        *matrix.entries.columns,
        "place",
        floor("deep").alias("depth"),
        floor("warm").alias("temperature"),
        (bin_community_mean("deep") * 1000 + bin_community_mean("warm")).alias(
            "company"
        ),
    )


def _category_surprisals(sightings: DataFrame) -> DataFrame:
    """Return the positive surprisals per taxon, feature (``clue``) and category (``class``)."""
    observed_counts = stage(
        sightings.unpivot("column", list(_CATEGORICAL_FEATURES), "clue", "class")
        .dropna()
        .groupBy("clue", "class", "column")
        .agg(count("*").alias("met"))
    )
    marginal_keys = {
        "in_class": ["clue", "class"],
        "of_taxon": ["clue", "column"],
        "in_all": ["clue"],
    }
    contingency = observed_counts
    for name, keys in marginal_keys.items():
        marginal_counts = observed_counts.groupBy(*keys).agg(
            (F.sum("met") - 1).alias(name)
        )
        contingency = join_on(contingency, marginal_counts, keys, "left")
    expected = col("of_taxon") * try_divide("in_class", "in_all")
    surprisal = log((expected + _PRIOR_SIGHTINGS) / (col("met") - 1 + _PRIOR_SIGHTINGS))
    return contingency.filter(surprisal > 0).select(
        "clue", "class", "column", surprisal.alias("surprise")
    )


def _with_category_surprisals(samples: DataFrame, counts: DataFrame) -> DataFrame:
    matrix = maxn_matrix(samples, counts)
    scored = stage(_categorise_sightings(matrix))
    surprisals = stage(_category_surprisals(scored))
    for feature in _CATEGORICAL_FEATURES:
        feature_scores = surprisals.filter(col("clue") == feature).drop("clue")
        lookup = feature_scores.withColumnsRenamed(
            {"class": feature, "surprise": f"{feature}_surprise"}
        )
        scored = scored.join(lookup, [feature, "column"], "left")
    sample_ids = matrix.samples.select("row", "sample_url", "campaignid")
    return scored.join(sample_ids, "row", "left").join(matrix.taxa, "column", "left")


def _size_surprisals(lengths: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Score sightings whose mean size is an outlier for the taxon or above its catalogued limit."""
    valid_lengths = lengths.filter(is_finite_positive("length_mm"))
    log_length = log("length_mm")
    taxon_stats = valid_lengths.groupBy(*TAXON_KEY).agg(
        avg(log_length).alias("usual"), stddev(log_length).alias("spread")
    )
    limits = (
        catalogue.filter(is_finite_positive("length_max_cm"))
        .groupBy(*TAXON_KEY)
        .agg(log(F.max("length_max_cm") * MM_PER_CM).alias("limit"))
    )
    mean_sizes = valid_lengths.groupBy("sample_url", *TAXON_KEY).agg(
        avg(log_length).alias("size")
    )
    abs_z_score = try_divide(F.abs(col("size") - col("usual")), "spread")
    excess = try_divide(col("size") - col("limit"), "spread")
    outlier_score = positive_part(abs_z_score - _Z_SCORE_THRESHOLD) + positive_part(
        excess
    )
    return (
        join_on(
            mean_sizes,
            join_on(taxon_stats, limits, TAXON_KEY, "left"),
            TAXON_KEY,
            "left",
        )
        .filter(outlier_score > 0)
        .select(
            "sample_url",
            *TAXON_KEY,
            log1p(outlier_score * outlier_score).alias("size_surprise"),
        )
    )


def score_sightings(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    covariates: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return every sighting with its per-feature surprisals and their sum, ``suspicion``.

    Missing features, such as region and depth for a sample without metadata, score 0.
    """
    samples = _build_sample_features(metadata, counts, covariates)
    category_scores, size_scores = run_concurrently(
        counts.sparkSession,
        [
            lambda: _with_category_surprisals(samples, counts),
            lambda: stage(_size_surprisals(lengths, catalogue)),
        ],
    )
    score_columns = {feature: f"{feature}_surprise" for feature in FEATURES}
    labelled_scores = [
        struct(col(column).alias("surprise"), lit(feature).alias("clue"))
        for feature, column in score_columns.items()
    ]
    top_feature = greatest(*labelled_scores)
    return (
        join_on(category_scores, size_scores, ["sample_url", *TAXON_KEY], "left")
        .fillna(0.0, list(score_columns.values()))
        .select(
            "sample_url",
            "campaignid",
            *TAXON_KEY,
            "maxn",
            sum(map(col, score_columns.values())).alias("suspicion"),
            when(top_feature["surprise"] > 0, top_feature["clue"]).alias("main_clue"),
            *score_columns.values(),
        )
    )


def rank_suspects(scored: DataFrame, min_suspicion: float) -> DataFrame:
    """Rank the sightings that score at least ``min_suspicion``, highest first.

    ``position`` is the rank within the campaign that holds the sighting's video.
    """
    suspects = stage(scored.filter(col("suspicion") >= min_suspicion))
    order_by = [desc("suspicion"), "sample_url", *TAXON_KEY]
    ranked = with_row_numbers(suspects, ["campaignid"], order_by, "position")
    return ranked.select("campaignid", "position", *scored.drop("campaignid").columns)


def evaluate_thresholds(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate each integer ``min_suspicion`` against expert reviews to help choose a threshold.

    Uses each sighting's latest conclusive verdict, ignoring case and surrounding spaces.
    ``flagged`` counts sightings at or above the threshold, ``reviewed`` those of them with a
    verdict, and ``misidentified`` those judged incorrect. Precision and recall are percentages
    over the reviewed sightings.
    """
    keys = ["sample_url", *TAXON_KEY]
    verdict = lower(trim("verdict"))
    is_misidentified = max_by(
        verdict == _MISIDENTIFIED, struct("reviewed_at", "review_id")
    )
    grouped_reviews = reviews.filter(verdict.isin(_CONFIRMED, _MISIDENTIFIED)).groupBy(
        *keys
    )
    count_exprs = {
        "flagged": count("*"),
        "reviewed": count("is_wrong"),
        "misidentified": count_if("is_wrong"),
    }
    level_counts = stage(
        join_on(
            scored,
            grouped_reviews.agg(is_misidentified.alias("is_wrong")),
            keys,
            "left",
        )
        .groupBy(floor("suspicion").cast("int").alias("level"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    (total_misidentified,) = level_counts.agg(F.sum("misidentified")).first()
    return (
        level_counts.withColumn("min_suspicion", explode(sequence(lit(0), "level")))
        .groupBy("min_suspicion")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("precision_pct", percentage("misidentified", "reviewed"))
        .withColumn(
            "recall_pct", percentage("misidentified", lit(total_misidentified or 0))
        )
    )
