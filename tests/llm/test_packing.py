"""Tests for sum-of-squares bin packing: the placement rule and packing each token exactly once."""

import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tidelex.llm import queries
from tidelex.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tidelex.llm.tokenizing import tokenize


def test_placement_minimizes_sum_of_squares():
    rng, packer, loads = random.Random(0), SumOfSquaresPacker(12), [0]

    def compute_placement_cost(bin_index: int, length: int) -> int:
        load_counts = Counter(
            load + length * (i == bin_index) for i, load in enumerate(loads)
        )
        return sum(count**2 for load, count in load_counts.items() if 0 < load < 12)

    for length in rng.choices([2, 3, 5, 7, 7, 9, 12], k=300):
        candidate_bins = [i for i, load in enumerate(loads) if load + length <= 12]
        best_bin = min(
            candidate_bins, key=lambda i: (compute_placement_cost(i, length), -loads[i])
        )
        bin_index, offset = packer.place(length)
        assert offset == loads[bin_index] == loads[best_bin]
        loads[bin_index] += length
        loads += [0] * (bin_index == len(loads) - 1)


def test_packing_and_sequence_assembly_are_lossless(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_prose(50, 40))] * 3,
        (50, "same id"),
    ]
    rows += [(100 + i, generate_prose(i, 1 + i % 17)) for i in range(200)]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(tokenize(docs), capacity=96, lane_sequences=300)
    pieces = packed_df.collect()

    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_key = piece.doc_id, piece.copy, piece.doc_tokens
        assert (4 * piece.start, 4 * piece.length) == (
            len(reconstructed[doc_key]),
            len(piece.ids),
        )
        reconstructed[doc_key] += piece.ids
    expected = [
        (doc_id, np.array(token_ids(text), "<u4").tobytes()) for doc_id, text in rows
    ]
    assert Counter((key[0], ids) for key, ids in reconstructed.items()) == Counter(
        expected
    )

    sequence_bytes = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequence_bytes[piece.sequence_id])
        sequence_bytes[piece.sequence_id] += piece.ids
    sequences = assemble_sequences(packed_df, capacity=96).collect()
    assert len(sequences) == len(sequence_bytes)
    for sequence in sequences:
        padded_length = sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 96
        assert sequence.n_tokens <= 96
        assert sequence.ids == sequence_bytes[sequence.sequence_id].ljust(
            4 * padded_length, b"\0"
        )

    repacked_df = pack_documents(
        tokenize(docs.repartition(3)), capacity=96, lane_sequences=300
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_padding_overhead_is_low_on_sample_data(spark, medium_data):
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, medium_data).collect():
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 4096
    assert sequence_lengths.total() > 0.96 * 4096 * len(sequence_lengths)
