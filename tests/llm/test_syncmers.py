import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from filingdesk.llm.queries import document_fingerprints
from filingdesk.llm.syncmers import (
    SyncmerSpec,
    closed_syncmers,
    fingerprint_documents,
    likeness,
    shared_passages,
)
from tests.llm.corpus import (
    is_native,
    count_shuffles,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_records, values

SPARK_SEED = 42


def compute_anchors(spark, texts, spec=SyncmerSpec()):
    rows = (
        create_documents_df(spark, texts)
        .select("doc_id", closed_syncmers("text", spec))
        .collect()
    )
    return [[tuple(anchor) for anchor in row[1]] for row in sorted(rows)]


def score_pairs(spark, pairs, compare_fn):
    pairs_df = fingerprint_documents(table(spark, pairs, "text string, other string"))
    pairs_df = fingerprint_documents(pairs_df, text="other", prefix="other_")
    return [
        row[0]
        for row in pairs_df.select(compare_fn("anchors", "other_anchors")).collect()
    ]


def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark):
    rng, k, s = random.Random(0), 9, 3
    texts = ["".join(rng.choices("ab é😀\n", k=rng.randint(14, 90))) for _ in range(60)]
    texts.append("a" * 20)
    smers = {
        text[offset : offset + s]
        for text in texts
        for offset in range(len(text) - s + 1)
    }
    encoded_df = table(
        spark,
        [(smer, smer.encode("utf-32-be")) for smer in smers],
        "a string, b binary",
    )
    smer_hashes = dict(encoded_df.select("a", F.hash("b")).collect())

    def reference_anchors(text):
        for offset in range(len(text) - k + 1):
            hashes = [
                smer_hashes[text[start : start + s]]
                for start in range(offset, offset + k - s + 1)
            ]
            if min(hashes) in (hashes[0], hashes[-1]):
                yield offset, xxh64_intdigest(
                    text[offset : offset + k].encode("utf-32-be"), SPARK_SEED
                ) >> 24

    assert compute_anchors(spark, texts, SyncmerSpec(k, s)) == [
        list(reference_anchors(text)) for text in texts
    ]


def test_passage_anchors_are_context_independent(spark):
    passage, prefix = prose(1), prose(2) + " "
    standalone_anchors, embedded_anchors = compute_anchors(
        spark, [passage, prefix + passage + prose(3)]
    )
    shifted = [
        (offset - len(prefix), anchor_hash) for offset, anchor_hash in embedded_anchors
    ]
    assert [
        anchor for anchor in shifted if 0 <= anchor[0] <= len(passage) - 32
    ] == standalone_anchors


def test_anchors_cover_long_text_at_expected_density(spark):
    text = prose(1, 30_000)
    offsets = [offset for offset, _ in compute_anchors(spark, [text])[0]]
    assert (
        max(b - a for a, b in zip([-1, *offsets], [*offsets, len(text) - 31])) <= 32 - 8
    )
    assert len(offsets) / len(text) == pytest.approx(2 / 25, rel=0.05)


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (prose(n, 400) for n in range(3))
    pairs = [(first, first), (first + second, first + third), (first, second)]
    pairs += [(None, ""), ("", first), ("hi", "hi"), ("hi", "ho")]
    assert score_pairs(spark, pairs, likeness) == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        1,
        0,
        1,
        0,
    ]


def test_locates_reordered_passages_in_both_texts(spark):
    first, second = prose(1), prose(2)
    text = f"{first}|{prose(3)}|{second}"
    other = f"{second}/{prose(4, 30)}/{first}"
    matches, null_text_matches = score_pairs(
        spark, [(text, other), (text, None)], shared_passages
    )
    assert len(matches) == 2 and null_text_matches == []
    for (start, other_start, length), passage in zip(matches, (first, second)):
        assert text[start:][:length] == other[other_start:][:length]
        assert text[start:][:length] in passage and length > len(passage) - 2 * 24


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, None), (1, ""), (2, "hi"), (3, prose(1)), (3, prose(1))]
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(table(spark, rows))
    )
    null, empty, short, first, second = (
        row[1] for row in values(fingerprints_df, "doc_id", "fingerprint")
    )
    assert (
        null == empty == ""
        and short.startswith("0:")
        and "," not in short
        and first == second
    )
    assert set(values(fingerprints_df, "start", "`a.b`")) == {("mine", "mine")}
    assert collect_records(fingerprint_documents(table(spark, []))) == []
    with pytest.raises(ValueError):
        SyncmerSpec(8, 8)


def test_fingerprinting_uses_single_native_scan(spark, sample_dir):
    fingerprints_df = document_fingerprints(spark, sample_dir)
    assert is_native(fingerprints_df) and count_shuffles(fingerprints_df) == 0
