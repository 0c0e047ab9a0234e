"""Production configuration shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from shoalmark.llm.byte_pairs import BytePairVocabulary
from shoalmark.llm.tables import DOCUMENTS, read
from shoalmark.llm.tokens import Vocabulary, read_definition
from shoalmark.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model

SESSION_SETTINGS = {
    # Keep Arrow batches small: several copies of each text batch are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Without this, shuffle files from many steps accumulate until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SEQUENCE_TOKENS = 4096

SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def configure_session(spark: SparkSession) -> None:
    """Apply ``SESSION_SETTINGS`` without overriding values already set on the session.

    Jobs call this at startup. Operators never modify the session configuration.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session at job startup and read the documents table from ``data_dir``."""
    configure_session(spark)
    return read(spark, data_dir, DOCUMENTS)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to ``fold``; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    """Return whether a document is held out from the language dictionaries for evaluation."""
    return _in_fold(0, 5)


def is_toxicity_holdout() -> Column:
    """Return whether a document's label is held out from toxicity training for evaluation."""
    return _in_fold(2, 4)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Derive ``grade`` from the labels: 0 = low quality, 1 = good but toxic, 2 = good and non-toxic.

    The grade is null when the labels do not determine it.
    """
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    return labels.select("doc_id", grade.alias("grade"))


def classify_pages(pages: DataFrame, url_labels: DataFrame) -> DataFrame:
    """Classify pages with ``SITE_RULES``, falling back to a model trained on ``url_labels``."""
    classified = classify_urls(pages, train_url_model(url_labels), SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the lossless byte-level vocabulary, which uses 16-bit token IDs."""
    definition = read_definition("byte_bpe_50k.json", folder)
    ranks = read_definition("byte_bpe_50k.tiktoken", folder)
    return Vocabulary(
        definition, end_id=50256, id_type="<u2", plain_text=True, ranks=ranks
    )


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary, which drops whitespace and uses 32-bit token IDs."""
    return Vocabulary(read_definition("word_bpe_49k.json", folder), end_id=1)


def load_byte_pair_vocabulary(folder: str | None = None) -> BytePairVocabulary:
    """Load the byte-level vocabulary's merge ranks for the built-in BPE encoder."""
    return BytePairVocabulary(read_definition("byte_bpe_50k.tiktoken", folder))
