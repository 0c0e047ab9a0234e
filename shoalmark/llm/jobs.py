"""Jobs that run each corpus operator on a data directory's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, element_at, sha2, size

from shoalmark.cluster import scratch
from shoalmark.llm import recipe
from shoalmark.llm.byte_pairs import encode_texts
from shoalmark.llm.decontamination import find_contamination
from shoalmark.llm.exact_dedup import exact_duplicates
from shoalmark.llm.language_id import identify_language, train_dictionaries
from shoalmark.llm.line_dedup import remove_repeated_lines
from shoalmark.llm.manifest import build_manifest, verify_documents
from shoalmark.llm.near_dedup import near_duplicates
from shoalmark.llm.packing import pack_pieces
from shoalmark.llm.periodic_runs import collapse_runs
from shoalmark.llm.quality import grade_quality, train_quality
from shoalmark.llm.run_tiles import Tiling
from shoalmark.llm.similarity import SimilarityConfig
from shoalmark.llm.tables import BENCHMARK, LABELS, PAGES, URL_LABELS, read
from shoalmark.llm.token_shards import write_token_shards
from shoalmark.llm.tokens import tokenize_into_pieces, with_checksums
from shoalmark.llm.toxicity import score_toxicity, train_toxicity
from shoalmark.llm.url_examples import generate_seed_labels
from shoalmark.sources.tables import read_table, get_table_path


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, width: int = 3
) -> DataFrame:
    """Remove from each document the spans of lines that occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(recipe.documents(spark, data_dir), width)
    return cleaned.select("doc_id", "text", "removed_lines", "removed_spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = recipe.documents(spark, data_dir).withColumn(
        "held_out", recipe.is_language_holdout()
    )
    predictions = identify_language(
        docs, train_dictionaries(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = recipe.documents(spark, data_dir)
    held_out = recipe.is_toxicity_holdout()
    model = train_toxicity(docs, read(spark, data_dir, LABELS).filter(~held_out))
    scored = score_toxicity(docs, model, threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_grades(
    spark: SparkSession, data_dir: str, *, min_grade: int = 1
) -> DataFrame:
    """Predict each document's expected quality grade and whether it likely meets ``min_grade``.

    Grades are 0 for junk, 1 for well-formed but toxic text, and 2 for well-formed, non-toxic text.
    """
    docs = recipe.documents(spark, data_dir)
    model = train_quality(docs, recipe.labels_to_grades(read(spark, data_dir, LABELS)))
    graded = grade_quality(docs, model, min_grade)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or lightly edited."""
    docs = recipe.documents(spark, data_dir)
    benchmark = read(spark, data_dir, BENCHMARK)
    return find_contamination(docs, benchmark, max_edit_share, recall, keep=["doc_id"])


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among those with the same whitespace-normalised text."""
    return exact_duplicates(recipe.documents(spark, data_dir))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Map each document to the smallest id in its connected component of near-duplicates."""
    groups = near_duplicates(
        recipe.documents(spark, data_dir), SimilarityConfig(threshold)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    capacity: int = recipe.SEQUENCE_TOKENS,
) -> DataFrame:
    """Write the documents as packed token id matrices and return each sequence's metadata.

    If interrupted, rerunning the same command resumes with the incomplete batches.
    """
    docs = recipe.documents(spark, data_dir)
    vocabulary = recipe.byte_vocabulary(tokenizer_dir)
    path = get_table_path(
        output_dir or scratch.new_scratch_path(spark, "output"), "token_shards"
    )
    return write_token_shards(docs, vocabulary, capacity, path).select(
        "shard",
        "row",
        "doc_ids",
        "pieces",
        "cu_seqlens",
        element_at("cu_seqlens", -1).alias("n_tokens"),
        crc32("input_ids").alias("ids_crc32"),
        crc32("position_ids").alias("positions_crc32"),
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    capacity: int = recipe.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack document pieces into as few training sequences as possible and return their positions."""
    docs = recipe.documents(spark, data_dir)
    vocabulary = recipe.word_vocabulary(tokenizer_dir)
    return pack_pieces(
        with_checksums(tokenize_into_pieces(docs, vocabulary, capacity)), capacity
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, using the site rules and falling back to a trained model.

    The model is trained on the library's small built-in table of labelled URLs, unless
    ``labelled_urls`` is the path to another table with ``url`` and ``blocked`` columns.
    """
    if labelled_urls is None:
        url_labels = generate_seed_labels(spark)
    else:
        url_labels = read_table(spark, labelled_urls, URL_LABELS)
    return recipe.classify_pages(read(spark, data_dir, PAGES), url_labels)


def collapsed_loops(
    spark: SparkSession, data_dir: str, *, min_length: int = 12
) -> DataFrame:
    """Find runs of a repeated phrase in each document and collapse each to a single occurrence."""
    collapsed = collapse_runs(recipe.documents(spark, data_dir), Tiling(min_length))
    return collapsed.select("doc_id", "runs", "collapsed_text")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and hashes of both outputs."""
    docs = recipe.documents(spark, data_dir)
    vocabulary = recipe.load_byte_pair_vocabulary(tokenizer_dir)
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, *, verify_against: str | None = None
) -> DataFrame:
    """Build a Merkle manifest with the corpus root hash and each document's leaf and proof.

    If ``verify_against`` is the path to a saved manifest, verify the documents against it instead
    and return the verification status of each entry.
    """
    docs = recipe.documents(spark, data_dir)
    if verify_against is None:
        return build_manifest(docs)
    return verify_documents(spark.read.parquet(verify_against), docs)
