"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import random
import re
from functools import cache

from tokenizers import Tokenizer

from filingdesk.llm.tokens import Vocabulary

DOCUMENT_SCHEMA = "doc_id long, text string"
FULL_DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)
PAGE_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document id size count rank epoch epochs uses cut level_0 kept failed n_words anchors "
    "secrets licenses digest node root bucket text_hash host template pool ids slot start _salt"
).split()

_STOP_WORDS = "the of and to in that".split()


def prose(seed, n_words=80):
    """Generate sentences of random words that pass the quality thresholds."""
    rng = random.Random(seed)

    def generate_word(position):
        random_word = "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(4, 8)))
        return rng.choice(_STOP_WORDS) if position % 4 == 1 else random_word

    return " ".join(generate_word(i) + "." * (i % 11 == 10) for i in range(n_words))


def replace_words(text, *positions, seed=0):
    """Replace the words at the given positions with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{seed}x{position}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples, with at most three partitions."""
    rows = list(rows)
    df = spark.createDataFrame(rows, schema)
    return df.coalesce(3) if rows else df.limit(0)


def create_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(df, names=CONFLICTING_COLUMNS):
    extra_exprs = [f"'mine' AS {name}" for name in names if name not in df.columns]
    return df.selectExpr("*", *extra_exprs, "'mine' AS `a.b`")


def is_native(df):
    """Return whether the physical plan is free of Python operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow", plan)


def count_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@cache
def vocabulary():
    return Vocabulary.load()


@cache
def _tokenizer():
    return Tokenizer.from_str(vocabulary().definition)


def token_ids(text):
    """Return a document's expected token IDs by calling the tokenizer directly."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
