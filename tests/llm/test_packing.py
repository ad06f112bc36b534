import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingdesk.llm.packing import (
    PackingSpec,
    assemble_sequences,
    pack_pieces,
    pack_documents,
)
from filingdesk.llm.queries import packed_pieces
from tests.llm.corpus import (
    count_shuffles,
    create_documents_df,
    prose,
    table,
    token_ids,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records

SMALL_SPEC = PackingSpec(capacity=128, quadratic_cost=0.01, min_gap=4, pool_bytes=6000)


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    spec = PackingSpec(capacity=10, linear_cost=1, quadratic_cost=1)
    # After packing [6] and [4, 3], the second sequence is longer but costs less (32 vs. 42), so it gets the 2.
    assert [placement.sequence for placement in pack_pieces([6, 4, 3, 2, 2], spec)] == [
        0,
        1,
        1,
        1,
        0,
    ]
    linear_spec = PackingSpec(capacity=10, quadratic_cost=0)
    assert [
        placement.sequence for placement in pack_pieces([6, 4, 3, 2, 2], linear_spec)
    ] == [0, 1, 1, 0, 1]


def test_splits_piece_that_does_not_fit_across_gaps_of_at_least_min_gap():
    placements = list(pack_pieces([7, 7, 5], PackingSpec(capacity=10, min_gap=3)))
    assert placements[2:] == [(2, 0, 3, 0, 7), (2, 3, 2, 1, 7)]
    assert list(pack_pieces([7, 7, 5], PackingSpec(capacity=10, min_gap=4)))[2:] == [
        (2, 0, 5, 2, 0)
    ]


@given(st.lists(st.integers(1, 32)), st.integers(1, 40))
def test_every_token_is_placed_once_within_capacity(lengths, min_gap):
    lengths.sort(reverse=True)
    placed_tokens = Counter()
    sequence_lengths = Counter()
    for piece in pack_pieces(lengths, PackingSpec(capacity=32, min_gap=min_gap)):
        assert (piece.skipped, piece.offset) == (
            placed_tokens[piece.piece],
            sequence_lengths[piece.sequence],
        )
        placed_tokens[piece.piece] += piece.length
        sequence_lengths[piece.sequence] += piece.length
    assert [placed_tokens[i] for i in range(len(lengths))] == lengths
    assert all(n <= 32 for n in sequence_lengths.values())


def test_balances_costs_better_than_sequential_packing():
    rng = random.Random(0)
    spec = PackingSpec(quadratic_cost=0.01)
    lengths = [min(700, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(4000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    offset = 0
    for piece in pack_pieces(sorted(lengths, reverse=True), spec):
        balanced_costs[piece.sequence] += spec.cost(piece.length)
    for length in lengths:
        sequential_costs[offset // spec.capacity] += spec.cost(length)
        offset += length

    def interdecile_range(costs):
        deciles = statistics.quantiles(costs.values(), n=10)
        return deciles[-1] - deciles[0]

    assert interdecile_range(balanced_costs) < interdecile_range(sequential_costs) / 3


def test_preserves_all_tokens_of_edge_case_rows(spark):
    rows = [(n, prose(n, 3 + n)) for n in range(40)]
    rows += [
        (50, None),
        (51, ""),
        (None, prose(7)),
        (52, prose(8, 5000)),
        *[(53, prose(9))] * 3,
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    pieces = collect_records(pack_documents(docs_df, vocabulary(), SMALL_SPEC))
    assert_gapless(pieces, SMALL_SPEC.capacity)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    documents = [(doc_id, token_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in documents
        for position, token in enumerate(ids)
    )


def test_distributes_duplicate_rows_across_pools(spark):
    spec = PackingSpec(capacity=100_000, pool_bytes=6000)
    pieces = collect_records(
        pack_documents(table(spark, [(1, prose(1))] * 200), vocabulary(), spec)
    )
    assert max(Counter(piece["sequence_id"] for piece in pieces).values()) <= 15


def test_packing_is_independent_of_partitioning_with_ties(spark):
    docs_df = create_documents_df(spark, [prose(n % 5, 20) for n in range(100)])
    packed_dfs = [
        pack_documents(docs_df.repartition(n), vocabulary(), SMALL_SPEC) for n in (1, 5)
    ]
    assert_same_rows(*packed_dfs)
    assert count_shuffles(pack_documents(docs_df, vocabulary(), SMALL_SPEC)) == 1


def test_assemble_sequences_concatenates_pieces_by_offset(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, map(prose, range(9))),
        vocabulary(),
        SMALL_SPEC,
        "<u2",
    )
    expected = defaultdict(bytes)
    for piece in sorted(collect_records(pieces_df), key=lambda piece: piece["offset"]):
        expected[piece["sequence_id"]] += piece["ids"]
    sequences = collect_records(assemble_sequences(pieces_df))
    assert {row["sequence_id"]: row["ids"] for row in sequences} == expected
    assert all(2 * sum(row["lengths"]) == len(row["ids"]) for row in sequences)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_records(pack_documents(table(spark, []), vocabulary())) == []
    with pytest.raises(ValueError):
        pack_documents(table(spark, []), vocabulary(), dtype="u1")
    with pytest.raises(ValueError):
        PackingSpec(capacity=0)


def test_sample_documents_are_packed_with_little_padding(spark, sample_dir):
    documents = collect_records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    tokens_by_doc = {
        row["doc_id"]: np.array(token_ids(row["text"]), "<u4") for row in documents
    }
    pieces = collect_records(packed_pieces(spark, sample_dir))
    for piece in pieces:
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(doc_tokens)
        assert piece["ids_crc32"] == zlib.crc32(
            doc_tokens[piece["start"] :][: piece["length"]].tobytes()
        )
    sequence_lengths = assert_gapless(pieces, 2048)
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.97 * 2048 * len(sequence_lengths)
    )
