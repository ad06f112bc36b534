"""All credentials in this file are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingdesk.llm.assignments import score_name_sensitivity
from filingdesk.llm.queries import secret_spans
from filingdesk.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import count_shuffles, prose, table, with_conflicting_columns
from tests.support import collect_records, values

HEX = "0123456789abcdef" * 2
VALUE = "q7!Zp#4w$Lx9"
TEXT_FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "ſecret",
    "AKIA",
    "A1B2C3D4E5F6",
    HEX[:16],
    "a",
    "x",
    "é",
]
TEXT_FRAGMENTS += [
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "+",
    "${a}",
    "😀",
    "<",
    ">",
    "(",
    "\\",
    "`",
    '"""',
]
TEXT_FRAGMENTS += [
    ")",
    ", ",
    " = ",
    "|",
    "--",
    "://",
    "@",
    "&a ",
    "*a",
    "name",
    "value",
    " or ",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in matches if len(m[2]) > 7]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        text[span.start : span.end]
        for span in find_secrets(text)
        if span.kind == "literal"
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    spans = find_secrets(text)
    assert [span[:3] for span in spans if span.kind != "literal"] == reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "text",
    [
        f'db_password = "{VALUE}"',
        f"self.clientSecret: str = '{VALUE}'",
        f'{{"user": "kim", "credential": "{VALUE}"}}',
        f"database:\n  pwd: {VALUE}\n",
        f"export SIGNING_KEY={VALUE}",
        f"login --passphrase={VALUE} --quiet",
        f"settings['auth'] = `{VALUE}`",
        f"'pass' => '{VALUE}',",
        f'apiKey := "{VALUE}"',
        f"<db><Password>{VALUE}</Password></db>",
        f'connection = "Server=local;Uid=kim;Pwd={VALUE};"',
        f"open https://example.org/?user=kim&pwd={VALUE}&page=2",
        f'private_key = (\n    """{VALUE}"""\n)',
        f'first = "{VALUE}"\nsecond = first\nunused = "m3#Rr8!kQ2z"\npwd = second',
        f"BASE={VALUE}\nDB_PASS=${{BASE}}",
        f'#define DB_PASSWORD "{VALUE}"',
        f"ENV API_TOKEN {VALUE}",
        f"login --quiet --password {VALUE} --user kim",
        f'<add key="DbPassword" value="{VALUE}"/>',
        f"<name>store.secret</name>\n<value>{VALUE}</value>",
        f'- name: DB_PASSWORD\n  value: "{VALUE}"\n- name: REGION\n  value: "m3#Rr8!kQ2z"',
        f'settings.setProperty("password", "{VALUE}");',
        f'found = getenv("DB_PASSWORD", default="{VALUE}")',
        f'link = connect("main", pwd="{VALUE}") or connect("spare")',
        f'pwd = environ.get("DB") or "{VALUE}"',
        f'const auth = process.env.AUTH || "{VALUE}"',
        f'user, pwd, port = "m3#Rr8!kQ2z", "{VALUE}", 5432',
        f'user, pwd = "{VALUE}"',
        f'pwd = spare = "{VALUE}"',
        f'spare = pwd = "{VALUE}"',
        f'Note: pwd = "{VALUE}"',
        f"pwd: |\n  {VALUE}\nuser: kim",
        f"script: |\n  cd app\n  export DB_PASS={VALUE}\n",
        f'shared: &main "{VALUE}"\npwd: *main',
        f'var pwd string = "{VALUE}"',
        f'char pwd[32] = "{VALUE}";',
        f"DB_PASS=${{GIVEN:-{VALUE}}}",
        f"Authorization: Bearer {VALUE}",
        f'pwd <- "{VALUE}"',
        f'"pwd":\n    "{VALUE}"',
        f"DATABASE_URL=postgres://kim:{VALUE}@db.example.org/main",
        f'pwd = base64.b64decode("{VALUE}")',
        f'signingKey := []byte("{VALUE}")',
    ],
)
def test_detects_assignments_in_common_syntaxes(text):
    assert literals(text) == [VALUE]


def test_assignment_span_covers_full_match_and_reports_value_start():
    spans = find_secrets(f"😀 My_Token: '{HEX}' secret=short")
    actual = [(span.kind, span.start, span.end, span.value_start) for span in spans]
    assert actual == [("assign", 5, 45, 13), ("hex", 13, 45, 13)]


def test_scores_concatenated_literals_as_one_value():
    concatenation = 'a = "q7!Z"\nb = "p#4w"\npwd = a + b\npwd += "$Lx9"'
    assert literals(concatenation) == ["q7!Z", "p#4w", "$Lx9"]
    assert literals('pwd = "q7!Z"') == []
    assert literals(f'a = "{VALUE}"\nauth = f"Basic {{a}}"') == [VALUE, "Basic {a}"]


def test_yaml_block_scalar_is_one_literal_through_last_indented_line():
    assert literals(f"private_key: |\n  {VALUE}\n  m3#Rr8\nuser: kim") == [
        f"{VALUE}\n  m3#Rr8"
    ]


def test_variable_resolves_to_latest_preceding_assignment():
    assert literals(
        f'a = "m3#Rr8!kQ2z"\na = "{VALUE}"\npwd = a\na = "t5^Yy1@hN7c"'
    ) == [VALUE]
    assert literals(f'a = "{VALUE}"\na = read()\npwd = a') == []


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{VALUE}"',
        f'if pwd == "{VALUE}":',
        f'public_key = "{VALUE}"',
        'password_prompt = "Enter it (8+ characters):"',
        'pwd = os.environ["DB_PASS_2024"]',
        "pwd = read_password_from_user",
        'pwd = "${DB_PASSWORD}"',
        'auth = "<your key here>"',
        "The secret: patience, and the key: practice.",
        'key = "customer_name"',
        'table.select("password", "username")',
        "Give the --password option to log in.",
        "login --password --verbose2024",
        'class Token:\n    """One of 50,000 entries."""',
        f'title: str = "{VALUE}"\npwd: str',
        "DB_PASS=${GIVEN:?must_be_set_1st}",
        "postgres://kim:${DB_PASS}@db.example.org:5432/main",
    ],
)
def test_does_not_flag_benign_text(text):
    assert literals(text) == []


def test_name_sensitivity_matches_whole_words():
    names = (
        "AWS_SECRET_ACCESS_KEY",
        "apiKey",
        "x-auth",
        "tokenizer",
        "compass",
        "token_url",
    )
    assert [score_name_sensitivity(name) for name in names] == [1, 1, 0.8, 0, 0, 0]


@pytest.mark.parametrize(
    "unit",
    [
        *(
            "a",
            "a=",
            "a:",
            'a="',
            "a='\\'",
            "<a>",
            "a=a+a\n",
            'a="""',
            "a: ",
            "a=b + ",
            " ",
            "-",
        ),
        *(
            " a: |\n",
            "a = ",
            "a, ",
            'a=f()+"',
            "a=f(b=1) or ",
            'f("a", ',
            "a=${a:",
            "://a:",
        ),
        *("--a ", "a:[", "a::", "a.", "\n", "a, b = c, ", "a=a.decode("),
    ],
)
@pytest.mark.parametrize("ending", ["", "("])
def test_scans_adversarial_input_in_linear_time(unit, ending):
    start = time.process_time()
    find_secrets(f'a="{VALUE}"\n{unit * 30_000}{ending}\npwd=a')
    assert time.process_time() - start < 5


def test_scans_and_redacts_full_documents(spark):
    long_text = prose(1, 40_000)
    rows = [(None, None), (1, ""), *[(2, f'😀 token = "{HEX}" pwd = "{VALUE}"')] * 2]
    rows += [(3, f"{long_text} AKIA0123456789AB"), (4, prose(2))]
    docs_df = with_conflicting_columns(table(spark, rows))
    scanned_rows = collect_records(scan_secrets(docs_df).orderBy("doc_id"))
    credential_spans = [("assign", 2, 43), ("hex", 11, 43), ("literal", 52, 64)]
    access_key_spans = [("access", len(long_text) + 1, len(long_text) + 17)]
    actual = [
        [tuple(span.values())[:3] for span in row["secrets"]] for row in scanned_rows
    ]
    assert actual == [[], [], credential_spans, credential_spans, access_key_spans, []]

    redacted_df = redact_secrets(docs_df)
    redacted_text = '😀 token = "<SECRET>" pwd = "<SECRET>"'
    texts = [text for _, text in values(redacted_df, "doc_id", "text")]
    assert texts == [
        None,
        "",
        redacted_text,
        redacted_text,
        f"{long_text} <SECRET>",
        prose(2),
    ]
    assert redacted_df.columns == docs_df.columns and find_secrets(redacted_text) == []
    assert (
        collect_records(scan_secrets(docs_df.limit(0)))
        == collect_records(redact_secrets(docs_df.limit(0)))
        == []
    )


def test_sample_spans_and_digests_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        values(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    spans_df = secret_spans(spark, data_dir)
    assert count_shuffles(spans_df) == 0
    for row in collect_records(spans_df):
        spans = reference_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s and not s.startswith("literal")
        ] == serialized_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
