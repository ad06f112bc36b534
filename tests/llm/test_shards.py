import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from filingdesk.llm import shards
from filingdesk.llm.feistel import Permutation
from filingdesk.llm.queries import training_shards
from filingdesk.llm.shards import (
    ShardLayout,
    concatenate_documents,
    read_training_shards,
    iter_training_sequences,
    write_training_shards,
)
from tests.llm.corpus import (
    prose,
    table,
    token_ids,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import collect_records, values

LAYOUT = ShardLayout(sequence_length=4, sequences_per_shard=7, pad_id=9)
SEQUENCE_SCHEMA = "name long, ids binary"


def pack_ids(*ids):
    return np.array(ids, "<u2").tobytes()


def read_shard_files(output_dir):
    return [path.read_bytes() for path in sorted(output_dir.glob("tokens/*/*.bin"))]


@given(st.integers(0, 700), st.text(max_size=5))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = Permutation(size, key)
    slots = permutation.apply(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert list(permutation.invert(slots)) == list(range(size))


def test_permutation_is_uncorrelated_across_positions_and_keys():
    indices = np.arange(20_000)
    first, second = (Permutation(len(indices), key).apply(indices) for key in "ab")
    for left, right in [(indices, first), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_large_permutation_needs_no_lookup_table():
    permutation = Permutation(3 * 10**12, "a")
    indices = np.array([0, 1, permutation.size - 1])
    assert list(permutation.invert(permutation.apply(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.apply(np.array([permutation.size]))


def test_writes_each_row_at_its_permuted_slot(spark, tmp_path):
    rows = [(n, pack_ids(n, n + 1, n + 2, 60_000)) for n in range(25)]
    rows += [
        (None, pack_ids(5)),
        (30, None),
        (31, b""),
        (32, pack_ids(1, 2)),
        (32, pack_ids(1, 2)),
    ]
    sequences_df = with_conflicting_columns(
        table(spark, rows, SEQUENCE_SCHEMA), ["slot", "number", "details"]
    )
    index = collect_records(
        write_training_shards(sequences_df, f"{tmp_path}/run", "a", LAYOUT)
    )

    slots = Permutation(len(rows), "a").apply(np.arange(len(rows)))
    expected = [rows[i] for i in np.argsort(slots)]
    padded = [((ids or b"") + pack_ids(9, 9, 9, 9))[:8] for _, ids in expected]
    files = read_shard_files(tmp_path / "run")
    assert [len(file) for file in files] == [56, 56, 56, 56, 16]
    assert b"".join(files) == b"".join(padded)
    assert sorted(entry["slot"] for entry in index) == list(range(len(rows)))
    for entry in index:
        name, ids = expected[entry["slot"]]
        stored_ids = files[entry["shard"]][entry["byte_offset"] :][
            : 2 * entry["n_tokens"]
        ]
        assert (entry["name"], stored_ids, entry["number"]) == (
            name,
            ids or b"",
            "mine",
        )

    assert values(read_training_shards(spark, f"{tmp_path}/run")) == list(
        enumerate(padded)
    )
    for start_slot in (0, 6, 7, 17, 29, 30):
        resumed = iter_training_sequences(f"file:{tmp_path}/run", start_slot)
        assert [ids.tobytes() for ids in resumed] == padded[start_slot:]


def test_shard_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    sequences_df = table(spark, [(n, pack_ids(n)) for n in range(20)], SEQUENCE_SCHEMA)
    original_write = shards.write_whole
    failure_marker = tmp_path / "lost"

    def write_then_fail_first_attempt(*args):
        original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise InterruptedError

    expected = values(
        write_training_shards(sequences_df, f"{tmp_path}/calm", "a", LAYOUT)
    )
    monkeypatch.setattr(shards, "write_whole", write_then_fail_first_attempt)
    assert (
        values(write_training_shards(sequences_df, f"{tmp_path}/shaky", "a", LAYOUT))
        == expected
    )
    assert failure_marker.exists() and read_shard_files(
        tmp_path / "shaky"
    ) == read_shard_files(tmp_path / "calm")


def test_detects_truncated_shard(spark, tmp_path):
    sequences_df = table(
        spark, [(n, pack_ids(n)) for n in range(10)], SEQUENCE_SCHEMA
    ).select("ids")
    write_training_shards(sequences_df, f"{tmp_path}/run", "a", LAYOUT)
    first_shard = min(tmp_path.glob("run/tokens/*/*.bin"))
    first_shard.write_bytes(first_shard.read_bytes()[:16])
    with pytest.raises(OSError, match="size"):
        list(iter_training_sequences(f"file:{tmp_path}/run"))


def test_rejects_invalid_sequence_sizes_and_existing_output_dir(spark, tmp_path):
    for ids in (pack_ids(1, 2, 3, 4, 5), b"odd"):
        with pytest.raises(ValueError, match="do not fit"):
            write_training_shards(
                table(spark, [(1, ids)], SEQUENCE_SCHEMA), f"{tmp_path}/a", "a", LAYOUT
            )
    assert not (tmp_path / "a").exists()
    with pytest.raises(FileExistsError):
        write_training_shards(
            table(spark, [], SEQUENCE_SCHEMA), str(tmp_path), "a", LAYOUT
        )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    sequences_df = concatenate_documents(table(spark, []), vocabulary())
    assert (
        collect_records(write_training_shards(sequences_df, f"{tmp_path}/run", "a"))
        == []
    )
    assert list(iter_training_sequences(f"file:{tmp_path}/run")) == []
    assert collect_records(read_training_shards(spark, f"{tmp_path}/run")) == []


def test_documents_span_sequence_boundaries(spark):
    rows = [
        (1, prose(1, 9)),
        (None, None),
        (2, ""),
        (3, prose(2, 3000)),
        (3, prose(2, 3000)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows)).coalesce(1)
    sequences = collect_records(concatenate_documents(docs_df, vocabulary(), 64))
    tokens = [
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(token_ids(text))
    ]
    assert b"".join(row["ids"] for row in sequences) == pack_ids(
        *[token for _, _, token in tokens]
    )
    assert {len(row["ids"]) for row in sequences[:-1]} == {128}
    assert [(row["doc_ids"][0], row["start"]) for row in sequences] == [
        t[:2] for t in tokens[::64]
    ]
    assert sequences[0]["doc_ids"] == [1, None, 2, 3]


def test_shards_contain_all_sample_tokens(spark, sample_dir, tmp_path):
    index = collect_records(
        training_shards(spark, sample_dir, f"{tmp_path}/run").orderBy("slot")
    )
    sequences = list(iter_training_sequences(f"file:{tmp_path}/run"))
    assert [row["ids_crc32"] for row in index] == [
        zlib.crc32(ids.tobytes()) for ids in sequences
    ]
    texts = values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "text")
    assert Counter(
        token for row, ids in zip(index, sequences) for token in ids[: row["n_tokens"]]
    ) == Counter(token for (text,) in texts for token in token_ids(text))
