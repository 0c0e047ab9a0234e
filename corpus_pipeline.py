"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, regardless of name, and keep ``n_chars`` accurate. No stage truncates long texts. Nulls,
empty texts and duplicate rows are handled as defined by the stage's operator, and empty input
produces empty output. Each stage configures the session so that it can run as a standalone job.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from shoalmark.cluster.scratch import stage, staged
from shoalmark.llm import recipe
from shoalmark.llm.decontamination import find_contamination
from shoalmark.llm.documents import unwrap_documents
from shoalmark.llm.language_id import identify_language, train_dictionaries
from shoalmark.llm.line_dedup import remove_repeated_lines
from shoalmark.llm.near_dedup import drop_near_duplicates
from shoalmark.llm.packing import pack_pieces
from shoalmark.llm.similarity import SimilarityConfig
from shoalmark.llm.tables import BENCHMARK, read
from shoalmark.llm.tokens import tokenize_into_pieces, with_checksums


def _wrap_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting all columns in ``row`` so they cannot be overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language, no letters or no text.

    Long texts are classified in full. The dictionaries are trained on the input's own ``lang``
    labels, so this raises if some texts contain letters but none of those is labelled.
    """
    recipe.configure_session(spark)
    training_df = docs.filter(~recipe.is_language_holdout())
    dictionaries = train_dictionaries(training_df) or train_dictionaries(docs)
    if not dictionaries and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "No document with a letter has a lang, so no language can be learned."
        )
    return unwrap_documents(
        identify_language(_wrap_operator_input(docs), dictionaries).filter(
            ~col("rejected")
        )
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, and drop documents left blank as a result.

    Every line is compared, regardless of text length.
    """
    recipe.configure_session(spark)
    # Clear the nested copy of the text to avoid shuffling it twice.
    wrapped_df = _wrap_operator_input(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduplicated_df = remove_repeated_lines(wrapped_df)
    is_unchanged = col("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered_df = deduplicated_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return unwrap_documents(filtered_df, text=col("text"), n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near-duplicates.

    Texts with no words are always kept. Long texts are compared on all their shingles.
    """
    recipe.configure_session(spark)
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, width=5))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Texts with no words are kept. A match anywhere drops the entire document, however long it is.
    """
    recipe.configure_session(spark)
    flagged_df = find_contamination(
        _wrap_operator_input(docs), read(spark, sf_dir, BENCHMARK), keep=["row"]
    )
    return unwrap_documents(flagged_df.filter(~col("contaminated")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each piece a position in a sequence.

    An empty text yields a single end token. Long texts are split into as many pieces as needed.
    """
    recipe.configure_session(spark)
    pieces_df = tokenize_into_pieces(
        docs, recipe.word_vocabulary(), recipe.SEQUENCE_TOKENS
    )
    return pack_pieces(with_checksums(pieces_df), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each output is staged as Parquet in the shared directory and deleted once the next is written.
    """
    docs = recipe.documents(spark, sf_dir)
    *filter_stages, (_, pack_fn) = STAGES
    with ExitStack() as stack:
        for _, stage_fn in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage_fn(spark, docs, sf_dir)))
        return stage(pack_fn(spark, docs, sf_dir))
