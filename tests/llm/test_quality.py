import random
import re
from collections import Counter

from filingdesk.llm.quality import Threshold, evaluate_quality, filter_by_quality
from filingdesk.llm.queries import quality_verdicts
from tests.llm.corpus import (
    is_native,
    count_shuffles,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_records, values

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_failed_rules(spark, texts, **options):
    quality_df = evaluate_quality(create_documents_df(spark, texts), **options)
    return [
        row["failed"]
        for row in collect_records(quality_df.orderBy("doc_id").select("failed"))
    ]


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        " \n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "😀",
        "#",
        "A ",
        "<|",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n\n ",
        "a " * 6,
        prose(1, 60_000) + " " + prose(1, 70),
        "x" * 300_000,
    ]
    quality_df = evaluate_quality(create_documents_df(spark, texts))
    assert values(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_counts(t)) for n, t in enumerate(texts)
    ]


def test_reports_failed_rule_for_each_quality_defect(spark):
    # Start from clean text and deliberately introduce defects.
    words = prose(1, 120).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    cases = {
        prose(1): [],
        prose(1, 10): [],
        prose(1, 9): ["too_short"],
        None: ["too_short"],
        f"{prose(1, 80)} {prose(2, 10)} {prose(2, 10)}": [],
        f"{prose(1, 79)} {prose(2, 10)} {prose(2, 10)}": ["repeated_words"],
        " ".join(word * 4 if len(word) > 4 else word for word in words): [
            "word_length"
        ],
        " ".join(f"{word}##" if len(word) > 4 else word for word in words): ["symbols"],
        " ".join(f"{word} {i + 1000}" for i, word in enumerate(words)): ["few_letters"],
        prose(1).upper(): ["capitals"],
        " ".join(word for word in words if len(word) > 4): ["few_stop_words"],
        prose(1, 30)
        + "".join(f"\nsubscribe immediately\n{word}" for word in words[50:62]): [
            "repeated_lines"
        ],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["unfinished_lines"],
    }
    assert get_failed_rules(spark, cases) == list(cases.values())


def test_custom_threshold_bounds_are_inclusive(spark):
    rule = Threshold("symbols", "n_symbols", "n_words", at_least=0.1, at_most=0.3)
    texts = [prose(1, 10) + "#" * n for n in (0, 1, 3, 4)] + [""]
    assert get_failed_rules(spark, texts, thresholds=[rule]) == [
        ["symbols"],
        [],
        [],
        ["symbols"],
        [],
    ]
    assert get_failed_rules(spark, [""], thresholds=[]) == [[]]


def test_skips_stop_word_rule_for_unsupported_languages(spark):
    text = " ".join(word for word in prose(1, 120).split() if len(word) > 4)
    docs_df = table(
        spark, [(lang, text) for lang in ("en", "fi", None)], "lang string, text string"
    )
    quality_df = evaluate_quality(docs_df, language="lang")
    assert values(quality_df, "lang", "kept") == [
        (None, False),
        ("en", False),
        ("fi", True),
    ]


def test_preserves_passing_rows_and_extra_columns(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None), (4, "")]
    docs_df = with_conflicting_columns(table(spark, rows))
    assert_same_rows(filter_by_quality(docs_df), docs_df.filter("length(text) > 0"))
    assert values(evaluate_quality(docs_df), "doc_id", "kept", "row")[:2] == [
        (None, True, "mine"),
        (1, True, "mine"),
    ]
    assert collect_records(filter_by_quality(table(spark, []))) == []


def test_sample_verdicts_use_single_native_scan_and_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = quality_verdicts(spark, data_dir)
    assert is_native(verdicts_df) and count_shuffles(verdicts_df) == 0

    texts = dict(
        values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    labels = dict(
        values(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality")
    )
    confusion_matrix = Counter()
    for row in collect_records(verdicts_df):
        counts = reference_counts(texts[row["doc_id"]])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
        if row["doc_id"] in labels and not row["base_failed"]:
            confusion_matrix[labels[row["doc_id"]], row["kept"]] += 1
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
