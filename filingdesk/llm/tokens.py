"""Encode full texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filingdesk.functions.common import as_column
from filingdesk.llm.columns import text_or_empty
from filingdesk.tasks import Batches, map_batches

DEFAULT_FILE = "byte_bpe_50k.json"

# Per-task memory budgets for the text encoded in one step and for the word-to-ids cache.
BYTES_PER_STEP = 4 << 20
MAX_REMEMBERED_BYTES = 96 << 20

_BYTES_PER_ENTRY = 120
_WORDS_PER_CALL = 1000
_WORDS_PER_RUN = 50
# Words that the pre-tokenizer does not split: digits, or Latin, Cyrillic, kana and Chinese letters.
_PLAIN_WORD = r"^ ?(?:[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁぁ-んァ-ン一-龥]+|[0-9]+)$"
# Leading bytes of UTF-8 characters that cannot be whitespace.
_WORD_STARTS = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_SPACE, _NEWLINE, _STOP, _COMMA = _SEPARATORS = b" \n.,"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with the job, so executors do not need the file.

    Attributes:
        definition: The content of the tokenizer's JSON file.
        end_id: The token id appended to every document.
        dtype: The narrowest little-endian unsigned type that fits every token id.
    """

    definition: str = field(repr=False)
    end_id: int
    dtype: str

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 1) -> Vocabulary:
        """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "give the path of a tokenizer file, or set TOKENIZER_DIR"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens`` per row. Null or empty text has only the end id."""
    selected_df = docs.select(*map(as_column, keep), text_or_empty(text).alias("text"))
    schema = (
        selected_df.drop("text")
        .withColumn("n_tokens", F.lit(None).cast("bigint"))
        .schema
    )
    return map_batches(
        selected_df, _count_batch_tokens, schema.toDDL(), vocabulary=vocabulary
    )


def encode_batches(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Tokenize ``text`` within a task, yielding row chunks and their token ids, including end ids."""
    encoder = _CachingEncoder(vocabulary)
    for batch in batches:
        chunk_indices = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BYTES_PER_STEP
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            rows = batch.slice(start, end - start)
            yield rows, encoder.encode(rows["text"])


def _count_batch_tokens(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for rows, ids in encode_batches(batches, vocabulary):
        counts = pa.array(map(len, ids), pa.int64())
        yield rows.drop_columns(["text"]).append_column("n_tokens", counts)


class _CachingEncoder:
    """Encoder that caches token ids per distinct word and exactly matches the tokenizer's output.

    A byte-level token never extends back past the space or newline before a word, or from a letter
    into punctuation. Texts are split at these boundaries and the ids of their words are concatenated,
    which is several times faster. Other vocabularies fall back to encoding full texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([vocabulary.end_id], vocabulary.dtype)
        self._forget()

        config = json.loads(vocabulary.definition)
        self._by_word = _splits_before_words(config)
        if self._by_word:
            added = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            tokens = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added
            self._token_bytes = np.array(
                [len(tokens.get(n, "")) for n in range(max(tokens) + 1)]
            )
            # An added token terminates the preceding text, which changes how whitespace is split.
            start_bytes = set(_WORD_STARTS) - {token[0] for token in added.values()}
            self._starts_word = np.isin(np.arange(256), list(start_bytes))
            self._divider = _find_separator_char(config)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._by_word:
            end = self._end.tobytes()
            return [
                np.frombuffer(ids + end, self._end.dtype)
                for ids in self._join_words(texts)
            ]
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [
            np.array([*encoding.ids, *self._end], self._end.dtype)
            for encoding in encodings
        ]

    def _join_words(self, texts: pa.Array) -> list[bytes]:
        _, offsets_buffer, data_buffer = pa.concat_arrays(
            [texts.cast(pa.string())]
        ).buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        if not text_offsets[-1]:
            return [b""] * len(texts)
        word_offsets = self._cuts(
            np.frombuffer(data_buffer, np.uint8, text_offsets[-1]), text_offsets
        )
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets).astype(np.int32), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe byte offsets for splitting concatenated texts delimited by ``text_offsets``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        whitespace = np.flatnonzero(
            ((data == _SPACE) | (data == _NEWLINE)) & ~is_boundary[1:]
        )
        whitespace = whitespace[self._starts_word[data[whitespace + 1]]]
        is_boundary[whitespace] = is_boundary[
            whitespace[data[whitespace] == _NEWLINE] + 1
        ] = True
        punctuation = np.flatnonzero((data == _STOP) | (data == _COMMA))
        is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _forget(self) -> None:
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if (
            self._known.nbytes + _BYTES_PER_ENTRY * len(self._known)
            > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        hits = pc.index_in(self._known["word"], value_set=distinct_words)
        positions = [hits.drop_null().to_numpy()]
        cached_ids = self._known["ids"].filter(hits.is_valid())
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[positions[0]] = False
        misses = np.flatnonzero(is_miss)
        id_chunks = cached_ids.chunks
        matches = pc.match_substring_regex(distinct_words.take(misses), _PLAIN_WORD)
        is_plain = matches.to_numpy(zero_copy_only=False) & bool(self._divider)
        for indices, encode in [
            (misses[is_plain], self._in_runs),
            (misses[~is_plain], self._one_by_one),
        ]:
            if len(indices):
                words = distinct_words.take(indices)
                positions.append(indices)
                id_chunks.append(self._remember(words, encode(words)))
        order = np.empty(len(distinct_words), np.int64)
        order[np.concatenate(positions)] = np.arange(len(distinct_words))
        return pa.concat_arrays(id_chunks).take(order)

    def _one_by_one(self, words: pa.Array) -> np.ndarray:
        starts = range(0, len(words), _WORDS_PER_CALL)
        return self._ids(
            (words.slice(start, _WORDS_PER_CALL).to_pylist() for start in starts), True
        )

    def _in_runs(self, words: pa.Array) -> np.ndarray:
        """Batch-encode words that need no pre-tokenization, joined by a byte that never merges."""
        offsets = pa.array(
            [*range(0, len(words), _WORDS_PER_RUN), len(words)], pa.int32()
        )
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words), self._divider
        )
        self._tokenizer.pre_tokenizer.use_regex = False
        ids, (separator_id,) = self._ids(joined_words.to_pylist(), False), self._ids(
            [self._divider], False
        )
        self._tokenizer.pre_tokenizer.use_regex = True
        return ids[ids != separator_id]

    def _ids(
        self, inputs: Iterable[str | list[str]], is_pretokenized: bool
    ) -> np.ndarray:
        ids = []
        encode = self._tokenizer.encode_batch_fast
        for item in inputs:
            ids += encode(
                [item], is_pretokenized=is_pretokenized, add_special_tokens=False
            )[0].ids
        return np.array(ids, self._end.dtype)

    def _remember(self, words: pa.Array, ids: np.ndarray) -> pa.Array:
        """Split the flat ``ids`` by word using token byte lengths, then cache and return the result."""
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        id_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        offsets = np.append(0, id_ends * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        ids_by_word = pa.Array.from_buffers(pa.binary(), len(words), buffers)
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": words, "ids": ids_by_word})]
        )
        return ids_by_word


def _find_separator_char(config: dict) -> str:
    """Return a control character that always encodes as its own token, or an empty string."""
    if config["model"].get("ignore_merges"):
        return ""
    merged_chars = set(
        "".join(token for token in config["model"]["vocab"] if len(token) > 1)
    )
    added_chars = "".join(token["content"] for token in config["added_tokens"])
    # A byte-level vocabulary represents control character n as code point 256 + n.
    candidates = (
        chr(n)
        for n in range(1, 9)
        if chr(256 + n) not in merged_chars and chr(n) not in added_chars
    )
    return next(candidates, "")


def _splits_before_words(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE with a token for every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"].encode()) & set(_SEPARATORS)
            for token in config["added_tokens"]
        )
    )
