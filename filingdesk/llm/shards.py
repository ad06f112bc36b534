"""Write token sequences to binary shards in training read order.

Sequences are numbered consecutively, and a keyed permutation maps each number to a slot. Each shard
stores a contiguous slot range at a fixed stride, so a trainer can read the files sequentially and
compute its resume offset after a restart. This takes a single shuffle and no global sort.

The output directory contains ``tokens/GROUP/SHARD.bin``, a Parquet ``index`` of the slots, and
``manifest.json``. The manifest is written last, so a directory without one is incomplete.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column, count_sum
from filingdesk.llm.columns import select_id_and_text, get_column_type
from filingdesk.llm.feistel import Permutation
from filingdesk.llm.sizing import compute_num_tasks
from filingdesk.llm.tokens import Vocabulary, encode_batches
from filingdesk.operators.joins import join_lookup
from filingdesk.operators.windows import with_window_measures, running_sum
from filingdesk.storage.files import HadoopPath, read_parquet, store
from filingdesk.storage.scratch import materialize, scratch_folder
from filingdesk.storage.task_files import resolve_filesystem, write_whole
from filingdesk.tasks import Batches, map_batches, map_groups

MANIFEST = "manifest.json"
SHARDS_PER_FOLDER = 1000

_INDEX_COLUMNS = ("slot", "shard", "byte_offset", "n_tokens")
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_INDEX_BITS = 33
_SEQUENCES_PER_READ = 1024
# The staged token ids are a full copy of the corpus. Large pages let the codec find distant repeats.
_IDS_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
    "parquet.page.size": 8 << 20,
}


@dataclass(frozen=True)
class ShardLayout:
    """Binary layout of the shard files.

    Attributes:
        dtype: NumPy dtype of a token id, in both the shard files and the input sequences.
        sequence_length: Token ids per slot. Shorter sequences are padded with ``pad_id``.
        sequences_per_shard: Slots per file. A task holds a full shard in memory.
    """

    dtype: str = "<u2"
    sequence_length: int = 2048
    sequences_per_shard: int = 8192
    pad_id: int = 0

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.sequences_per_shard) < 1:
            raise ValueError("sequence_length and sequences_per_shard must be positive")

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Size of one slot in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def shard_bytes(self) -> int:
        return self.sequences_per_shard * self.stride


def concatenate_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and concatenate each partition's documents, then split them into sequences.

    Returns the columns ``doc_ids`` (in order), ``start`` (token offset into the first document) and
    ``ids`` (bytes in the vocabulary's dtype). Only the last sequence of a partition can be short.
    No shuffle is needed; use ``pack_documents`` for output that is independent of partitioning.

    Null or empty text produces only the end id, and long text spans multiple sequences. Null ids and
    duplicate rows are kept, other columns are ignored, and empty input produces no sequences.
    """
    texts = select_id_and_text(docs, doc_id, text)
    schema = (
        f"doc_ids array<{get_column_type(texts, 'doc_id')}>, start long, ids binary"
    )
    return map_batches(
        texts, _concatenate, schema, vocabulary=vocabulary, length=sequence_length
    )


def write_training_shards(
    sequences: DataFrame, folder: str, key: str, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Write the binary ``ids`` column as shards in a new ``folder``, in an order seeded by ``key``.

    Returns the persisted index: ``slot``, ``shard``, ``byte_offset`` and ``n_tokens`` (excluding
    padding), followed by all other columns whose names do not conflict with these. The output is
    deterministic for the same rows, partitioning, row order and key. Task retries are idempotent,
    and each shard is written atomically.

    Every row gets its own slot, including duplicates; null or empty ``ids`` produce a padding-only
    slot. Raises ``ValueError`` before creating ``folder`` if a sequence does not fit a slot.
    Empty input produces a manifest and no shards.
    """
    spark = sequences.sparkSession
    numbered_df, n_sequences = _number_sequences(sequences, layout)
    output_path = HadoopPath(spark, folder)
    output_path.make_folder()
    HadoopPath(spark, f"{folder}/_staging").make_folder()

    details_ddl = numbered_df.select("details").schema.toDDL()
    slots_df = map_batches(
        numbered_df,
        _assign_slots,
        f"{details_ddl}, n_tokens long, slot long, shard int, deflated binary",
        order=Permutation(n_sequences, key),
        layout=layout,
    )
    n_shards = math.ceil(n_sequences / layout.sequences_per_shard)
    partitioned_df = slots_df.repartitionById(
        compute_num_tasks(spark, n_shards, layout.shard_bytes), "shard"
    )
    written_df = map_groups(
        partitioned_df.groupBy("shard"),
        _write_shard,
        f"{details_ddl}, n_tokens long, slot long, shard int, byte_offset long",
        address=output_path.qualified(),
        layout=layout,
    )
    detail_cols = [
        F.col("details")[name].alias(name) for name in _detail_columns(sequences)
    ]
    index_df = store(
        written_df.select(*_INDEX_COLUMNS, *detail_cols), f"{folder}/index"
    )
    manifest = {"n_sequences": n_sequences, "key": key, "layout": asdict(layout)}
    HadoopPath(spark, f"{folder}/{MANIFEST}").write_json(manifest)
    return index_df


def read_training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards on the executors and return each sequence's ``slot`` and padded ``ids``."""
    manifest = HadoopPath(spark, f"{folder}/{MANIFEST}").read_json()
    layout = ShardLayout(**manifest["layout"])
    n_shards = math.ceil(manifest["n_sequences"] / layout.sequences_per_shard)
    shards = spark.range(
        0, n_shards, 1, compute_num_tasks(spark, n_shards, layout.shard_bytes)
    )
    address = HadoopPath(spark, folder).qualified()
    schema = "slot long, ids binary"
    return map_batches(shards, _read_shards, schema, address=address, layout=layout)


def iter_training_sequences(address: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences for a trainer from ``first_slot`` on, without reading earlier slots.

    ``address`` is the URI of the output directory, such as ``file:/data/run`` or ``s3://...``.
    """
    fs, root = resolve_filesystem(address)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as stream:
        manifest = json.loads(stream.read())
    layout = ShardLayout(**manifest["layout"])
    slot = first_slot
    while slot < manifest["n_sequences"]:
        shard, slot_offset = divmod(slot, layout.sequences_per_shard)
        for sequences in _read_shard(address, layout, shard, slot_offset):
            yield from sequences
            slot += len(sequences)
        if slot != min(
            (shard + 1) * layout.sequences_per_shard, manifest["n_sequences"]
        ):
            raise OSError(
                f"{_shard_path(root, shard)} does not have the size that it should"
            )


def _concatenate(batches: Batches, vocabulary: Vocabulary, length: int) -> Batches:
    sequence, remaining, schema = None, 0, None
    for rows, encoded_docs in encode_batches(batches, vocabulary):
        doc_ids_type = pa.list_(rows["doc_id"].type)
        schema = pa.schema(
            {"doc_ids": doc_ids_type, "start": pa.int64(), "ids": pa.binary()}
        )
        full_sequences = []
        for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded_docs, strict=True):
            start = 0
            while start < len(ids):
                if not remaining:
                    sequence = {"doc_ids": [], "start": start, "ids": b""}
                    remaining = length
                chunk = ids[start : start + remaining]
                sequence["doc_ids"].append(doc_id)
                sequence["ids"] += chunk.tobytes()
                start = start + len(chunk)
                remaining = remaining - len(chunk)
                if not remaining:
                    full_sequences.append(sequence)
        yield pa.RecordBatch.from_pylist(full_sequences, schema)
    if remaining:
        yield pa.RecordBatch.from_pylist([sequence], schema)


def _detail_columns(sequences: DataFrame) -> list[str]:
    return [
        name
        for name in sequences.columns
        if name.lower() not in ("ids", *_INDEX_COLUMNS)
    ]


def _number_sequences(
    sequences: DataFrame, layout: ShardLayout
) -> tuple[DataFrame, int]:
    """Return the sequences with a consecutive ``number`` column, and the total count.

    Rows are persisted with their position in the source partition, so a task retry cannot renumber
    them. The running sum then needs only one count per partition.
    """
    spark = sequences.sparkSession
    # An empty struct cannot be written, so always include a placeholder field.
    details = F.struct(
        F.lit(0).alias("slot"), *map(as_column, _detail_columns(sequences))
    )
    indexed_df = sequences.select(
        details.alias("details"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
        F.coalesce(F.octet_length("ids"), F.lit(0)).alias("n_bytes"),
        F.monotonically_increasing_id().alias("place"),
    )
    path = f"{scratch_folder(spark)}/sequences"
    indexed_df.write.options(**_IDS_WRITE_OPTIONS).parquet(path)
    staged_df = read_parquet(spark, [path], indexed_df.schema)
    staged_df = staged_df.withColumn("task", F.shiftright("place", _ROW_INDEX_BITS))

    is_invalid = (F.col("n_bytes") > layout.stride) | (
        F.col("n_bytes") % layout.id_bytes != 0
    )
    counts = materialize(
        staged_df.groupBy("task").agg(
            F.count("*").alias("n"), F.count_if(is_invalid).alias("n_misfits")
        )
    )
    n_sequences, n_invalid = counts.agg(count_sum("n"), count_sum("n_misfits")).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} sequences do not fit {layout}")
    running_totals = with_window_measures(
        counts, [], ["task"], up_to=running_sum(F.col("n"))
    )
    offsets = materialize(
        running_totals.select("task", (F.col("up_to") - F.col("n")).alias("first"))
    )
    sequence_number = F.col("first") + F.col("place") % (1 << _ROW_INDEX_BITS)
    joined_df = join_lookup(staged_df, offsets, ["task"], spread_by=["place"])
    return (
        joined_df.select("details", "ids", sequence_number.alias("number")),
        n_sequences,
    )


def _assign_slots(batches: Batches, order: Permutation, layout: ShardLayout) -> Batches:
    """Assign slots and compress the token ids, as the shuffle codec does poorly on short integers."""
    codec = pa.Codec("zstd", 3)
    for batch in batches:
        for offset in range(0, len(batch), _SEQUENCES_PER_READ):
            rows = batch.slice(offset, _SEQUENCES_PER_READ)
            slots, sequences = (
                order.apply(rows["number"].to_numpy()),
                rows["ids"].to_pylist(),
            )
            yield pa.record_batch(
                {
                    "details": rows["details"],
                    "n_tokens": np.array([len(ids) for ids in sequences])
                    // layout.id_bytes,
                    "slot": slots,
                    "shard": (slots // layout.sequences_per_shard).astype(np.int32),
                    "deflated": [
                        codec.compress(ids, asbytes=True) for ids in sequences
                    ],
                }
            )


def _write_shard(rows: pa.Table, address: str, layout: ShardLayout) -> pa.Table:
    codec = pa.Codec("zstd")
    positions = rows["slot"].to_numpy() % layout.sequences_per_shard
    shard = np.full((len(rows), layout.sequence_length), layout.pad_id, layout.dtype)
    for position, n_tokens, compressed in zip(
        positions, rows["n_tokens"].to_pylist(), rows["deflated"]
    ):
        content = codec.decompress(
            compressed.as_buffer(), n_tokens * shard.itemsize, asbytes=True
        )
        shard[position, :n_tokens] = np.frombuffer(content, layout.dtype)
    fs, root = resolve_filesystem(address)
    path = _shard_path(root, rows["shard"][0].as_py())
    write_whole(fs, f"{root}/_staging", path, pa.py_buffer(shard))
    index = rows.drop_columns("deflated").append_column(
        "byte_offset", [positions * layout.stride]
    )
    return index.sort_by("slot")


def _read_shards(batches: Batches, address: str, layout: ShardLayout) -> Batches:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        slot = shard * layout.sequences_per_shard
        for sequences in _read_shard(address, layout, shard):
            slots = np.arange(slot, slot + len(sequences))
            yield pa.record_batch(
                {"slot": slots, "ids": [ids.tobytes() for ids in sequences]}
            )
            slot += len(sequences)


def _read_shard(
    address: str, layout: ShardLayout, shard: int, slot_offset: int = 0
) -> Iterator[np.ndarray]:
    fs, root = resolve_filesystem(address)
    with fs.open_input_file(_shard_path(root, shard)) as file:
        file.seek(slot_offset * layout.stride)
        while content := file.read(_SEQUENCES_PER_READ * layout.stride):
            yield np.frombuffer(content, layout.dtype).reshape(
                -1, layout.sequence_length
            )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/tokens/{shard // SHARDS_PER_FOLDER:05d}/{shard:08d}.bin"
