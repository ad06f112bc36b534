"""All documents and credentials in this file are synthetic test data."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from filingdesk.storage.scratch import materialize
from tests.llm.corpus import (
    FULL_DOCUMENT_SCHEMA,
    prose,
    replace_words,
    table,
    token_ids,
    with_conflicting_columns,
)
from tests.support import collect_records, values

SECRET = ' token = "0123456789abcdef0123"'


def make_document(doc_id, text, lang="en", source="src1"):
    return doc_id, text, lang, source, None if text is None else len(text)


def run_stages(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, ""))
    return results


def ids(docs_df):
    return [doc_id for (doc_id,) in values(docs_df, "doc_id")]


def unpack(pieces_df):
    tokens_by_doc = defaultdict(list)
    for piece in collect_records(pieces_df.orderBy("start")):
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return tokens_by_doc


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [make_document(n, prose(n, 150)) for n in range(40)]
    rows = [
        *clean_rows,
        clean_rows[3],
        make_document(None, prose(60)),
        make_document(40, prose(61) + SECRET, None, None),
        make_document(41, prose(62, 2000), "de", "src8"),
        make_document(50, prose(0, 150)),
        make_document(51, replace_words(prose(1, 150), 70)),
        *[
            make_document(52, None),
            make_document(53, ""),
            make_document(54, "buy now " * 40),
        ],
    ]
    docs_df = with_conflicting_columns(table(spark, rows, FULL_DOCUMENT_SCHEMA))
    filtered_df, deduped_df, redacted_df, mixed_df, packed_df = run_stages(
        spark, docs_df
    ).values()

    assert all(
        df.dtypes == docs_df.dtypes
        for df in (filtered_df, deduped_df, redacted_df, mixed_df)
    )
    assert ids(filtered_df) == [None, *sorted([*range(42), 3, 50, 51])]
    assert ids(deduped_df) == ids(redacted_df) == [None, *range(42)]
    redacted_text = f'{prose(61)} token = "<SECRET>"'
    assert values(redacted_df.exceptAll(deduped_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert (
        10 < mixed_df.count() < redacted_df.count()
        and mixed_df.exceptAll(redacted_df).isEmpty()
    )
    assert unpack(packed_df) == {
        n: token_ids(text) for n, text in values(mixed_df, "doc_id", "text")
    }


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.filter_quality, [None, 3, 3, 4]),
        (corpus_pipeline.deduplicate, [None, 1, 2, 3, 4]),
        (corpus_pipeline.redact, [None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.mix, [None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.pack, [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, expected):
    # Give each text its own source so that the mixture has to sample from all of them.
    rows = [
        make_document(None, prose(1), None, None),
        make_document(1, None, source="a"),
    ]
    rows += [
        make_document(2, "", source="b"),
        *[make_document(3, prose(3), source="c")] * 2,
    ]
    rows += [make_document(4, prose(4, 30_000), source="d")]
    result_df = stage(
        spark, with_conflicting_columns(table(spark, rows, FULL_DOCUMENT_SCHEMA)), ""
    )
    assert (
        ids(
            result_df.filter("start = 0")
            if stage is corpus_pipeline.pack
            else result_df
        )
        == expected
    )


def test_all_stages_handle_empty_input(spark):
    results = run_stages(spark, table(spark, [], FULL_DOCUMENT_SCHEMA))
    assert all(df.isEmpty() for df in results.values())


def test_pipeline_packs_sample_corpus(spark, sample_dir):
    tokens_by_doc = unpack(corpus_pipeline.run(spark, sample_dir))
    texts = dict(
        values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    assert 0.4 * len(texts) < len(tokens_by_doc) < 0.9 * len(texts)
    assert all(
        tokens == token_ids(texts[n])
        for n, tokens in tokens_by_doc.items()
        if "=" not in texts[n]
    )
