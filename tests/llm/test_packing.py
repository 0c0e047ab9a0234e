"""Tests for tokenization, both packers and shard output: no token loss and minimal padding."""

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from shoalmark.llm import jobs, recipe, token_shards, tokens
from shoalmark.llm.configurations import (
    solve_bounded_knapsack,
    solve_fractional_cover,
    solve_subset_sum,
    plan_sequences,
)
from shoalmark.llm.packing import pack_pieces
from shoalmark.llm.token_shards import (
    as_matrix,
    best_fit_decreasing,
    build_packed_sequences,
    write_token_shards,
)
from shoalmark.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

FRAGMENTS = [*"aZ1.,'! \n\téΣ世́  　\x85\x1c\x00", " ", "'s", "<|endoftext|>"]


def assert_matches_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == expected


@pytest.mark.parametrize("vocabulary", [recipe.word_vocabulary, recipe.byte_vocabulary])
def test_cached_encoding_matches_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 200)
    encoder = tokens._Encoder(vocabulary())
    assert encoder.is_separable

    @settings(database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def check(texts):
        assert_matches_tokenizer(encoder, texts)

    check()


def test_context_dependent_tokenizer_encodes_whole_texts():
    vocabulary = recipe.byte_vocabulary()
    tokenizer = vocabulary.load()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokens._Encoder(
        replace(vocabulary, definition=tokenizer.to_str(), ranks=None)
    )
    assert not encoder.is_separable
    assert_matches_tokenizer(encoder, ["One, two. Three", ""])


def test_rejects_id_type_too_small_for_vocabulary(spark):
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_into_pieces(
            documents(spark, []), replace(recipe.byte_vocabulary(), id_type="u1"), 8
        )


def compute_best_fit_free_space(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return free_space


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60), st.sampled_from([32, 37]))
def test_best_fit_decreasing_matches_reference(lengths, capacity):
    sequence_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    free_space = capacity - np.bincount(sequence_ids, lengths)
    assert sorted(free_space) == compute_best_fit_free_space(lengths, capacity)


def test_bounded_knapsack_maximises_value():
    rng = np.random.default_rng(0)
    for _ in range(50):
        prices, sizes, limits = (
            rng.random(4),
            rng.integers(1, 30, 4),
            rng.integers(0, 7, 4),
        )
        candidates = np.array(list(product(*(range(count + 1) for count in limits))))
        counts = solve_bounded_knapsack(prices, sizes, limits, 40)
        assert counts @ sizes <= 40 and (counts <= limits).all()
        assert counts @ prices == pytest.approx(
            (candidates[candidates @ sizes <= 40] @ prices).max()
        )


def test_subset_sum_minimises_free_space():
    rng = np.random.default_rng(1)
    for capacity in range(41):
        lengths, available = rng.choice(np.arange(1, 41), 4, replace=False), np.zeros(
            41, np.int64
        )
        available[lengths] = rng.integers(0, 6, 4)
        sums = (
            np.array(list(product(*(range(n + 1) for n in available[lengths]))))
            @ lengths
        )
        selected = solve_subset_sum(capacity, available)
        assert (selected <= available).all()
        assert selected @ np.arange(41) == sums[sums <= capacity].max()


def test_rounded_plan_is_no_worse_than_best_fit_decreasing_on_long_tailed_lengths():
    lengths = np.random.default_rng(0).lognormal(7, 1.2, 50_000).astype(int) % 4096 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=4097))
    assert plan.total() <= len(compute_best_fit_free_space(lengths.tolist(), 4096))


def test_linear_program_is_near_optimal_on_best_fit_decreasing_worst_case():
    sizes = np.array([1004, 1034, 1044, 2058])
    demands = np.array([12, 6, 6, 6]) * 10**9
    usage = solve_fractional_cover(sizes, demands, 4096)
    covered = sum(np.array(counts) * amount for counts, amount in usage.items())
    assert covered == pytest.approx(demands)
    assert usage.total() == pytest.approx(9 * 10**9, rel=0.01)
    histogram = np.zeros(4097, np.int64)
    histogram[sizes] = demands
    assert plan_sequences(histogram).total() <= 9.1 * 10**9
    assert (
        len(compute_best_fit_free_space(np.repeat(sizes, demands // 10**9), 4096)) == 11
    )


@settings(database=None, deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 200), st.sampled_from([1, 2, 7, 10**10]), max_size=12
    )
)
def test_plan_covers_histogram_exactly(counts):
    histogram = np.zeros(201, np.int64)
    planned = Counter()
    histogram[list(counts)] = list(counts.values())
    for pattern, repeats in plan_sequences(histogram).items():
        assert 0 < sum(length * copies for length, copies in pattern) <= 200
        planned.update({length: copies * repeats for length, copies in pattern})
    assert planned == Counter(counts)


@cache
def fewest_sequences(lengths, room, capacity):
    """Return the minimum number of sequences by trying every permutation of the pieces."""
    if not lengths:
        return 0
    return min(
        (length > room)
        + fewest_sequences(
            lengths[:i] + lengths[i + 1 :],
            (capacity if length > room else room) - length,
            capacity,
        )
        for i, length in enumerate(lengths)
    )


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    rng = np.random.default_rng(3)
    gap_counts = Counter()
    for _ in range(60):
        lengths = np.sort(rng.integers(5, 36, 10))
        num_sequences = plan_sequences(np.bincount(lengths, minlength=51)).total()
        gap_counts[
            num_sequences - fewest_sequences(tuple(lengths.tolist()), 0, 50)
        ] += 1
    assert set(gap_counts) <= {0, 1}
    assert gap_counts[0] >= 54


def assert_gapless(placements, capacity):
    placements = placements.sort_values(["sequence_id", "offset"])
    ends = placements.groupby("sequence_id").length.cumsum()
    assert (placements.offset == ends - placements.length).all()
    assert ends.max() <= capacity


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            yield doc_id, piece, start, len(chunk), zlib.crc32(chunk)


@pytest.mark.parametrize("odd", [False, True])
def test_sequence_packing_job_packs_all_pieces_without_gaps(
    spark, medium_dir, tmp_path, odd
):
    docs = stored(medium_dir, "documents")
    boundary_rows = [(960, "a " * 4095), (961, "a " * 4096)]
    rows = (
        [*EDGE_CASE_ROWS, *boundary_rows] if odd else list(zip(docs.doc_id, docs.text))
    )
    packed = jobs.sequence_packing(spark, write_corpus(tmp_path, documents=rows))
    assert Counter(row[:5] for row in packed.collect()) == Counter(
        expected_pieces(rows)
    )
    placements = packed.toPandas()
    assert_gapless(placements, 4096)
    assert placements.sequence_id.nunique() <= len(
        compute_best_fit_free_space(placements.length, 4096)
    )


def test_packing_handles_repeated_lengths_and_clashing_columns(spark):
    pieces = spark.range(9000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 40, 30) AS length"
    )
    packed = pack_pieces(
        with_clashing_columns(pieces.selectExpr("*", "'old' AS offset")), 100
    )
    placements = packed.toPandas()
    assert_gapless(placements, 100)
    assert (len(placements), placements.sequence_id.nunique()) == (9000, 3000)
    assert_other_columns_preserved(packed.first())


@pytest.mark.parametrize("length", ["NULL", "0", "101"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 100"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"), 100)


def unpack_sequences(sequences, capacity):
    """Validate each row's layout and return the token IDs keyed by (doc_id, piece number)."""
    ids, positions = (
        as_matrix(sequences[name], "<u2") for name in ("input_ids", "position_ids")
    )
    assert ids.shape == positions.shape == (len(sequences), capacity)
    pieces = defaultdict(list)
    for i, row in enumerate(
        sequences.select(["cu_seqlens", "doc_ids", "pieces"]).to_pylist()
    ):
        bounds, doc_ids, piece_numbers = row.values()
        assert bounds[0] == 0
        assert (ids[i, bounds[-1] :] == 50256).all() and not positions[
            i, bounds[-1] :
        ].any()
        for (start, end), *key in zip(
            pairwise(bounds), doc_ids, piece_numbers, strict=True
        ):
            assert positions[i, start:end].tolist() == list(range(end - start))
            pieces[tuple(key)].append(ids[i, start:end].tolist())
    return pieces


def test_written_shards_round_trip_all_texts(spark, small_dir, medium_dir, tmp_path):
    summary = jobs.token_shards(spark, medium_dir, output_dir=str(tmp_path)).toPandas()
    sequences = pq.read_table(tmp_path / "token_shards.parquet")
    restored = defaultdict(list)
    tokenizer = recipe.byte_vocabulary().load()
    for (doc_id, piece), (ids,) in sorted(unpack_sequences(sequences, 4096).items()):
        assert len(restored[doc_id]) == 4096 * piece
        restored[doc_id] += ids
    docs = stored(medium_dir, "documents")
    assert {ids.pop() for ids in restored.values()} == {50256}
    texts = {doc_id: tokenizer.decode(ids) for doc_id, ids in restored.items()}
    assert texts == dict(zip(docs.doc_id, docs.text))
    assert sorted(summary.ids_crc32) == sorted(
        map(zlib.crc32, sequences["input_ids"].to_pylist())
    )
    assert summary.n_tokens.mean() > 0.99 * 4096
    with pytest.raises(FileExistsError, match="already exists"):
        jobs.token_shards(spark, small_dir, output_dir=str(tmp_path))


SHORT_DOCUMENT_ROWS = [(i, generate_text(20 + i % 150, i)) for i in range(300)]
SHORT_DOCUMENT_ROWS += [(7, generate_text(90, "copy"))] * 200


def write_shards_in_batches(docs, path):
    return write_token_shards(
        docs, recipe.byte_vocabulary(), 256, str(path), 8000, 120_000
    )


def read_shard_contents(path):
    return [
        pq.read_table(file).to_pylist() for file in sorted(path.glob("*/*.parquet"))
    ]


def test_shards_are_independent_of_partitioning_and_not_skewed_by_duplicates(
    spark, tmp_path
):
    first = write_shards_in_batches(
        documents(spark, SHORT_DOCUMENT_ROWS, 2), tmp_path / "first"
    ).toArrow()
    write_shards_in_batches(
        documents(spark, SHORT_DOCUMENT_ROWS[::-1], 5), tmp_path / "second"
    )
    assert read_shard_contents(tmp_path / "first") == read_shard_contents(
        tmp_path / "second"
    )
    rows_per_shard = Counter(first["shard"].to_pylist())
    assert len(read_shard_contents(tmp_path / "first")) <= len(rows_per_shard) / 3
    assert max(rows_per_shard.values()) < 3 * len(first) / len(rows_per_shard)
    pieces = unpack_sequences(first, 256)
    doc_counts = {
        doc_id: len(copies) for (doc_id, piece), copies in pieces.items() if piece == 0
    }
    assert doc_counts == Counter(doc_id for doc_id, _ in SHORT_DOCUMENT_ROWS)


def test_interrupted_run_resumes_from_first_incomplete_wave(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, SHORT_DOCUMENT_ROWS)
    path = tmp_path / "stopped"
    started_waves = []
    expected = write_shards_in_batches(docs, tmp_path / "whole")
    real_pack = token_shards._packed

    def interrupt_second_wave(*args):
        started_waves.append(args[-1].start // len(args[-1]))
        if len(started_waves) == 2:
            (path / "wave=1").mkdir()
            (path / "wave=1" / "part-half-written.parquet").write_text("PAR1")
            raise InterruptedError
        return real_pack(*args)

    monkeypatch.setattr(token_shards, "_packed", interrupt_second_wave)
    with pytest.raises(InterruptedError):
        write_shards_in_batches(docs, path)
    for _ in range(2):
        assert_same_rows(write_shards_in_batches(docs, path), expected)
    assert started_waves == [0, 1, 1, 2]


def test_rejects_output_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_shards_in_batches(documents(spark, []), tmp_path)
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_sharding_handles_edge_case_rows(spark):
    vocabulary = recipe.byte_vocabulary()
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    sequences = build_packed_sequences(
        docs, vocabulary, 500, shard_text_bytes=300_000
    ).toArrow()
    assert len(sequences["shard"].unique()) > 2
    assert len(sequences.group_by(["shard", "row"]).aggregate([])) == len(sequences)
    expected = defaultdict(list)
    tokenizer = vocabulary.load()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "").ids, 50256]
        assert ids.count(50256) == 1
        for piece, start in enumerate(range(0, len(ids), 500)):
            insort(expected[doc_id, piece], ids[start : start + 500])
    assert {
        key: sorted(pieces) for key, pieces in unpack_sequences(sequences, 500).items()
    } == expected
