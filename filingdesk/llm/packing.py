"""Pack documents into equal-length sequences with balanced attention cost.

Attention is masked between documents, so a sequence with a few long documents takes longer to train
on than one with many short documents, and each training step waits for its slowest sequence.
Documents are therefore packed longest first, each into the lowest-cost sequence that has room.

The corpus is hash-partitioned into pools of a few megabytes, which are packed independently. This
requires one shuffle of the token ids and wastes less than one sequence per pool.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from filingdesk.functions.common import count_sum
from filingdesk.llm.columns import select_id_and_text, get_column_type
from filingdesk.llm.sizing import compute_num_tasks
from filingdesk.llm.tokens import Vocabulary, encode_batches
from filingdesk.tasks import Batches, map_batches, map_groups

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class PackingSpec:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        linear_cost: Cost per token in the model's dense layers.
        quadratic_cost: Attention cost per token pair within a piece. For a transformer of width
            d, this is about 1 / (6 d) of the linear cost.
        min_gap: Minimum gap, in tokens, to fill by splitting a piece that fits in no sequence.
        pool_bytes: Target bytes of text per pool, which bounds memory use per task.
    """

    capacity: int = 2048
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 2048)
    min_gap: int = 16
    pool_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if min(self.capacity, self.min_gap, self.pool_bytes) < 1:
            raise ValueError("capacity, min_gap and pool_bytes must be positive")

    def cost(self, length: int) -> float:
        """Estimate the cost of training on a piece of ``length`` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length


class Placement(NamedTuple):
    """A slice of a piece (``length`` tokens from index ``skipped``) at ``offset`` in a sequence."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    spec: PackingSpec = PackingSpec(),
    dtype: str = "<u4",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its assigned sequence.

    The columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` in the sequence,
    ``cost``, and ``ids`` as bytes of the NumPy type ``dtype``. Every token is in exactly one piece.

    A null or empty text produces only the end token, and long texts are split at multiples of the
    capacity. Rows with a null or duplicate id are packed like any other. Ties in piece length are
    broken by document id, so the result for distinct rows does not depend on input partitioning.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not np.can_cast(vocabulary.dtype, dtype):
        raise ValueError(f"the vocabulary's ids do not fit {dtype}")
    texts = select_id_and_text(docs, doc_id, text)
    n_bytes = texts.agg(count_sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0]
    n_pools = max(1, math.ceil(n_bytes / spec.pool_bytes))

    piece_schema = f"doc_id {get_column_type(texts, 'doc_id')}, start long, length long, doc_tokens long"
    pieces = map_batches(
        texts,
        _split_and_assign_pools,
        f"{piece_schema}, pool int, ids binary",
        vocabulary=vocabulary,
        capacity=spec.capacity,
        n_pools=n_pools,
    )
    n_tasks = compute_num_tasks(docs.sparkSession, n_pools, spec.pool_bytes)
    return map_groups(
        pieces.repartitionById(n_tasks, "pool").groupBy("pool"),
        _pack_pool,
        f"{piece_schema}, sequence_id long, offset long, cost double, ids binary",
        spec=spec,
        n_pools=n_pools,
        dtypes=(vocabulary.dtype, dtype),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``doc_ids``, the piece ``lengths`` for the attention mask, and ``ids``.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            token_ids.alias("ids"),
        )
    )


def pack_pieces(lengths: Sequence[int], spec: PackingSpec) -> Iterator[Placement]:
    """Greedily bin-pack pieces into sequences.

    ``lengths`` must be sorted in descending order, and none may exceed the capacity.
    """
    used_tokens = [0] * math.ceil(sum(lengths) / spec.capacity)
    costs = [0.0] * len(used_tokens)

    def place_piece(
        piece: int, piece_offset: int, length: int, sequence: int
    ) -> Placement:
        used_tokens[sequence] += length
        costs[sequence] += spec.cost(length)
        heappush(usage_heap, (used_tokens[sequence], sequence))
        return Placement(
            piece, piece_offset, length, sequence, used_tokens[sequence] - length
        )

    # A sequence moves from ``usage_heap`` to ``cost_heap`` once the current piece fits in it.
    usage_heap = [(0, sequence) for sequence in range(len(used_tokens))]
    cost_heap: list[tuple[float, int]] = []
    unplaced = []
    for piece, length in enumerate(lengths):
        while usage_heap and usage_heap[0][0] + length <= spec.capacity:
            sequence = heappop(usage_heap)[1]
            heappush(cost_heap, (costs[sequence], sequence))
        if cost_heap:
            yield place_piece(piece, 0, length, heappop(cost_heap)[1])
        else:
            unplaced.append(piece)

    usage_heap = sorted((n, sequence) for sequence, n in enumerate(used_tokens))
    for piece in unplaced:
        remaining = lengths[piece]
        while remaining:
            if spec.capacity - usage_heap[0][0] < min(spec.min_gap, remaining):
                heappush(usage_heap, (0, len(used_tokens)))
                used_tokens.append(0)
                costs.append(0.0)
            n_used, sequence = heappop(usage_heap)
            length = min(remaining, spec.capacity - n_used)
            yield place_piece(piece, lengths[piece] - remaining, length, sequence)
            remaining -= length


def _split_and_assign_pools(
    batches: Batches, vocabulary: Vocabulary, capacity: int, n_pools: int
) -> Batches:
    """Split each document into pieces and assign them to pools round-robin.

    Duplicate rows continue the same rotation.
    """
    piece_counts: Counter[int] = Counter()
    for batch, documents in encode_batches(batches, vocabulary):
        pieces = []
        for row, (doc_id, token_ids) in enumerate(
            zip(batch["doc_id"].to_pylist(), documents, strict=True)
        ):
            doc_hash = xxh3_64_intdigest(repr(doc_id).encode() + token_ids.tobytes())
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                pool = (doc_hash + piece_counts[doc_hash]) % n_pools
                pieces.append(
                    (row, start, len(piece), len(token_ids), pool, piece.tobytes())
                )
                piece_counts[doc_hash] += 1
        row_indices, *columns, pools, token_bytes = map(
            pa.array, zip(*pieces, strict=True)
        )
        yield pa.record_batch(
            [
                batch["doc_id"].take(row_indices),
                *columns,
                pools.cast(pa.int32()),
                token_bytes,
            ],
            names=["doc_id", "start", "length", "doc_tokens", "pool", "ids"],
        )


def _pack_pool(
    pool: pa.Table, spec: PackingSpec, n_pools: int, dtypes: tuple[str, str]
) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pool = pool.sort_by([("length", "descending"), *tiebreakers])
    token_ids = [
        np.frombuffer(token_bytes, dtypes[0]) for token_bytes in pool["ids"].to_pylist()
    ]
    placements = list(pack_pieces(pool["length"].to_pylist(), spec))
    placements.sort(key=lambda placement: (placement.sequence, placement.offset))
    piece, piece_offset, length, sequence, offset = np.array(placements, np.int64).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + piece_offset,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "sequence_id": sequence * n_pools + pool["pool"][0].as_py(),
            "offset": offset,
            "cost": [float(spec.cost(placement.length)) for placement in placements],
            "ids": [
                token_ids[p.piece][p.skipped : p.skipped + p.length]
                .astype(dtypes[1])
                .tobytes()
                for p in placements
            ],
        }
    )
