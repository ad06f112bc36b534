import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filingdesk.llm import tokens
from filingdesk.llm.tokens import Vocabulary, count_tokens, encode_batches
from tests.llm.corpus import (
    prose,
    table,
    token_ids,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import values

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "\0",
    "a",
    "é",
    "中",
]
TEXT_FRAGMENTS += [
    "😀",
    "'s",
    "'",
    "12",
    "the",
    ".",
    ",",
    "<",
    "<|endoftext|>",
    "я",
    "あ",
]


def encode(texts, vocab=None):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    encoded_batches = encode_batches(iter([batch]), vocab or vocabulary())
    return [ids.tolist() for _, documents in encoded_batches for ids in documents]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=60
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode(texts) == [token_ids(text) for text in texts]


def test_small_chunks_and_full_cache_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_PER_STEP", 700)
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 1)
    texts = ["", prose(1), "", "x" * 20_000, prose(2, 3000), " ", prose(1), ""]
    assert encode(texts) == [token_ids(text) for text in texts]
    assert encode(["", ""]) == [[1], [1]]
    assert encode([]) == []


def test_only_words_that_need_splitting_are_encoded_individually(monkeypatch):
    recorded_words = []
    original_encode = tokens._CachingEncoder._one_by_one

    def spy_encode(encoder, words):
        recorded_words.extend(words.to_pylist())
        return original_encode(encoder, words)

    monkeypatch.setattr(tokens._CachingEncoder, "_one_by_one", spy_encode)
    texts = ["the señor 2024 мир 中文 it's a1 a×b", " ".join(map(str, range(300)))]
    assert encode(texts) == [token_ids(text) for text in texts]
    assert recorded_words == [" it's", " a1", " a×b"]


def test_unicode_characters_within_words_match_reference_tokenizer():
    text = " ".join(f"th{chr(n)}e {chr(n) * 2}" for n in range(0xA000))
    assert encode([text]) == [token_ids(text)]


def test_other_vocabulary_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(prose(3), add_special_tokens=False).ids
    assert encode([prose(3), ""], Vocabulary.load(path, 49407)) == [
        [*expected, 49407],
        [49407],
    ]


def test_token_ids_above_uint16_range_use_uint32():
    uint32_vocab = Vocabulary.load(end_id=70_000)
    assert (vocabulary().dtype, uint32_vocab.dtype) == ("<u2", "<u4")
    assert encode(["a b"], uint32_vocab) == [[*token_ids("a b")[:-1], 70_000]]


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary.load()


def test_counts_tokens_for_duplicate_null_and_empty_rows(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, None), (2, "")]
    counts = count_tokens(with_conflicting_columns(table(spark, rows)), vocabulary())
    n_tokens = len(token_ids(prose(1)))
    assert values(counts) == [(None, 1), (1, n_tokens), (1, n_tokens), (2, 1)]
