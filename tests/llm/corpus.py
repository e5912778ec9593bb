"""Small test corpora and helpers. All prose and junk text here is synthetic."""

import os
import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support.compare import make_arrow_table, row_multiset, make_df

DOCS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """bucket component content copies count digest doc faults host ids kept leaf length
    lines listed_id model number part payload place quality rank result row run shard size slot
    template text_hash windows winner Words""".split()
)

_SYLLABLES = "ba ke li mo nu ra se ti vo wy é ß".split()
_STOPWORDS = "the of and to in is that for".split()


def generate_prose(seed, words=80):
    """Generate sentences of synthetic words and stopwords, one sentence per line."""
    rng, parts = random.Random(seed), []
    for position in range(1, words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOPWORDS) if rng.random() < 0.3 else synthetic_word
        parts.append(
            word + ("." if position == words else ".\n" if position % 30 == 0 else " ")
        )
    return "".join(parts)


def generate_junk_text(seed, words=80):
    """Generate one of four kinds of junk: symbols, all caps, a navigation menu, or repetition."""
    prose_words = generate_prose(seed, words).split()
    return [
        " ".join(word + "$$$" for word in prose_words),
        " ".join(word.upper() + "!!" for word in prose_words),
        " | ".join(prose_words),
        " ".join(word for word in prose_words[: words // 10] for _ in range(10)),
    ][seed % 4]


# Covers null, empty, blank, long and special-character texts, null and duplicate IDs, and a
# duplicate row.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, generate_prose(4, 30_000)),
    (5, "It's  İ̇ß \x00 字字 😀 x y 12,5.\n\n<|endoftext|>  a.b, 'll\r\n"),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (6, generate_prose(7)),
    (None, generate_prose(8)),
    (None, None),
    (-(2**62), generate_prose(6)),
    (2**62, "one"),
]


def with_conflicting_columns(df):
    """Add a string column for each name that could collide with or break an operator's columns."""
    names = [*CONFLICTING_COLUMN_NAMES, "a.b"]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def make_edge_case_docs(spark, *extra_rows):
    return with_conflicting_columns(
        make_df(spark, [*EDGE_CASE_DOCS, *extra_rows], DOCS_SCHEMA)
    ).repartition(3)


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer_name, texts):
    """Return the token IDs from encoding each full text directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_rows(data_dir, table_name, records, schema):
    pq.write_table(
        make_arrow_table(records, StructType.fromDDL(schema)),
        f"{data_dir}/{table_name}.parquet",
    )
    return str(data_dir)


def assert_matches_duckdb(actual_df, data_dir, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(query)
        assert actual_df.columns == expected.columns
        assert row_multiset(actual_df) == Counter(expected.fetchall())
