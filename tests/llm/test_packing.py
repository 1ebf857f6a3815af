"""Tests that sequence packing preserves each document's token IDs and reports valid lower bounds."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playmart.llm import pieces as pieces_module
from playmart.llm.bins import best_fit_decreasing, bin_count_lower_bound
from playmart.llm.packing import assemble_sequences, pack_pieces
from playmart.llm.pieces import TextEncoder, tokenize_and_split
from playmart.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tests.llm.support import (
    create_df_with_extra_columns,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import to_multiset

LENGTHS_SCHEMA = {"doc_id": "bigint", "piece": "int", "length": "bigint"}


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted((*loads, first)))}
    for i, load in enumerate(loads):
        if load + first <= capacity:
            candidates.add(tuple(sorted((*loads[:i], load + first, *loads[i + 1 :]))))
    return min(
        brute_force_min_bins(rest, capacity, candidate) for candidate in candidates
    )


def validate_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_lower_bound_is_valid_and_tighter_than_total_length_bound():
    rng, tighter_count = random.Random(1), 0
    for _ in range(300):
        capacity = rng.randint(1, 21)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bins = best_fit_decreasing(lengths, capacity)
        lower_bound = bin_count_lower_bound(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        naive_bound = -(-lengths.sum() // capacity)
        assert (
            naive_bound
            <= lower_bound
            <= brute_force_min_bins(lengths.tolist(), capacity)
            <= bins.max() + 1
        )
        tighter_count += lower_bound > naive_bound
    assert tighter_count > 30
    assert bin_count_lower_bound(np.full(9, 34), 100) == 5


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([1, 7, 5, 4]), 10).tolist() == [1, 0, 1, 1]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng, path = random.Random(2), tokenizer_file(name)
    texts = [" ".join(generate_words(rng, rng.randrange(60))) for _ in range(60)]
    texts += [
        "a " * 63,
        "a " * 64,
        "It's<|endoftext|> 12,5%!",
        " ".join(generate_words(rng, 20_000)),
    ]
    rows = with_edge_case_rows(texts)
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows), path, capacity=64, end_id=0
    )
    packed_df = pack_pieces(pieces_df, 64).pieces
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    validate_sequence_lengths(packed_rows, 64)

    def unpack_piece(row) -> tuple:
        ids = np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        )
        return row.doc_id, row.piece, row.start, tuple(ids.tolist())

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert to_multiset(map(unpack_piece, packed_rows)) == to_multiset(expected)


def test_cached_word_encoding_matches_full_text_encoding_after_eviction(monkeypatch):
    monkeypatch.setattr(pieces_module, "REMEMBERED_WORDS", 50)
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    encoder = TextEncoder(tokenizer)
    assert encoder.works_by_word
    for _ in range(30):
        text = "".join(
            rng.choices("abE'sΣİß1.,é🎵   \n\t\x0b\x1c\x85\xa0 \x00", k=300)
        )
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_repacking_across_partitions_reduces_sequence_count(awkward_spark, monkeypatch):
    rng = random.Random(4)
    rows = [(doc_id, 0, rng.randint(200, 500)) for doc_id in range(800)]
    pieces_df = create_df_with_extra_columns(awkward_spark, LENGTHS_SCHEMA, rows)
    packing = pack_pieces(pieces_df, 1000, partition_pieces=100)
    packed_rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(rows)
    assert {row.serial for row in packed_rows} == {"extra"}
    assert sum(row.n_sequences for row in certificates) == len(
        validate_sequence_lengths(packed_rows, 1000)
    )
    assert all(
        row.n_tokens / 1000 <= row.lower_bound <= row.n_sequences
        for row in certificates
    )

    monkeypatch.setattr("playmart.llm.packing._sequence_count", lambda packed_df: 0)
    baseline_certificates = pack_pieces(
        pieces_df, 1000, partition_pieces=100
    ).certificates.collect()
    assert len(validate_sequence_lengths(packed_rows, 1000)) < sum(
        row.n_sequences for row in baseline_certificates
    )


@pytest.mark.parametrize("with_gaps", [(0, 2), (0, 3)])
def test_suboptimal_partitions_are_repacked_together_regardless_of_id(spark, with_gaps):
    assignments = spark.range(80).selectExpr("id", "pmod(xxhash64(id), 4)").collect()
    # Best fit needs three sequences for these six lengths, but only five for two such sets combined.
    short_lengths = {partition: [4, 4, 3, 3, 3, 3] for partition in with_gaps}
    rows = [
        (doc_id, 0, short_lengths[part].pop() if short_lengths.get(part) else 10)
        for doc_id, part in assignments
    ]
    pieces_df = (
        create_df_with_extra_columns(spark, LENGTHS_SCHEMA, rows)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    packed_rows = pack_pieces(pieces_df, 10, partition_pieces=20).pieces.collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(rows)
    assert len(validate_sequence_lengths(packed_rows, 10)) == 68 + 5


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(
            create_df_with_extra_columns(
                spark, LENGTHS_SCHEMA, [(1, 0, 10), (2, 0, length)]
            ),
            10,
        )


def test_empty_input_returns_no_sequences(spark):
    packing = pack_pieces(create_df_with_extra_columns(spark, LENGTHS_SCHEMA, []), 10)
    assert packing.pieces.collect() == packing.certificates.collect() == []
