import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import assert_same_rows, generate_text, table, with_edge_case_rows
from tests.support import make_df
from tillroll.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    improve_packing,
    pack_pieces,
)
from tillroll.llm.queries import TOKENIZER_FILE, build_packing_manifest
from tillroll.llm.tokens import resolve_tokenizer_path


def validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = pack_best_fit([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert improve_packing(initial_bins, 10) == [[4, 3, 3], [4, 3, 3]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_local_search_leaves_no_improving_move_or_swap(lengths, one_piece_per_bin):
    bins = improve_packing(
        (
            [[length] for length in lengths]
            if one_piece_per_bin
            else pack_best_fit(lengths, 30)
        ),
        30,
    )
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    for a, b in permutations(bins, 2):
        for n_removed, n_added in [(0, 1), (1, 1), (1, 2), (2, 1)]:
            for delta in {
                sum(added) - sum(removed)
                for removed in combinations(a, n_removed)
                for added in combinations(b, n_added)
            }:
                assert not (delta > 0 and sum(b) < sum(a) + delta <= 30)


def test_sequences_preserve_all_tokens_on_edge_cases(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    rows = with_edge_case_rows(
        [
            generate_text(1, 50),
            "a" + " a" * 62,
            "a" + " a" * 63,
            generate_text(2, 20_000),
        ]
    )
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    max(end - 64, 0),
                    min(end, 64),
                    token_ids[max(end - 64, 0) : end].tobytes(),
                )
            )

    packed_df = pack_pieces(
        tokenize_and_split(
            table(spark, rows), resolve_tokenizer_path(TOKENIZER_FILE), 2, 64
        ),
        64,
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(token_ids) // 4 for sequence_id, token_ids in sequences.items()
    } == validated_sequence_lengths(pieces, 64)
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in pieces
    )


def test_multi_group_packing_is_close_to_lower_bound(spark, large_data_plans):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(150, 550), "extra") for doc_id in range(4000)] + [
        (7, 333, "extra")
    ] * 2000
    pieces = pack_pieces(
        make_df(spark, rows, "doc_id long, length long, offset string"), group_size=1000
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == Counter(
        row[:2] for row in rows
    )
    lengths = sorted((length for _, length, _ in rows), reverse=True)
    n_sequences = len(validated_sequence_lengths(pieces, 1024))
    assert n_sequences < len(
        pack_best_fit(lengths, 1024)
    ) and n_sequences <= 1.015 * math.ceil(sum(lengths) / 1024)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, [(1025,), (None,), (5,)], "length long"))


def test_empty_input_returns_no_rows(spark):
    assert build_packing_manifest(table(spark, [])).count() == 0
