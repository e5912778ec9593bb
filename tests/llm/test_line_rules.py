import random
import re
from collections import Counter

from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_junk_text,
    make_edge_case_docs,
    generate_prose,
)
from tests.support.compare import row_multiset, make_df, physical_plan, rows
from wardlens.llm import sql
from wardlens.llm.line_rules import LineRules, clean_lines, filter_clean_docs
from wardlens.llm.queries import line_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LINE_COUNT_COLUMNS = [
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_on_edge_case_and_random_rows(spark):
    rng, fragments = random.Random(5), [
        "a",
        "b",
        "A",
        "😀#",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
    ]
    random_docs = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(10, 300)
    ]
    result_df = clean_lines(make_edge_case_docs(spark, *random_docs))
    expected = [
        (doc_id, *reference_metrics(text or ""), "extra")
        for doc_id, text in EDGE_CASE_DOCS + random_docs
    ]
    assert row_multiset(
        result_df.select("doc_id", *METRIC_COLUMNS, "Words")
    ) == Counter(expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    body = generate_prose(1, 200)
    noise_lines = [
        "Home | News | About us",
        "« Read more »",
        "© All Rights Reserved.",
        "a list of words",
    ]
    text = "\n".join(
        [*noise_lines, "#### SALE!!! ####.", body, "", "He said “no.” Then a"]
    )
    (result,) = clean_lines(make_df(spark, [(1, text)], DOCS_SCHEMA)).collect()
    assert result.clean_text == f"{body}\n\nHe said “no.” Then a"
    assert [result[name] for name in LINE_COUNT_COLUMNS] == [2, 1, 2] and result.kept


def test_boilerplate_requires_second_signal_and_phrases_are_configurable(spark):
    prose_line = "The drug was licensed under a new law in 1998."
    notices = [
        "Alle Rechte vorbehalten.",
        "This work is licensed under a free License.",
    ]
    notices += [
        "Ce site utilise des cookies.",
        "©2020 Nadie. TODOS LOS DERECHOS RESERVADOS.",
    ]
    docs = make_df(spark, [(1, "\n".join([*notices, prose_line]))], DOCS_SCHEMA)
    assert clean_lines(docs).first().clean_text == prose_line
    custom_rules = LineRules(
        boilerplate_phrases=["the drug (", "the drug"], navigation_lines=[]
    )
    assert clean_lines(docs, custom_rules).first().clean_text == "\n".join(notices)


def test_drops_docs_that_lose_too_much_text_and_cleans_the_rest(spark):
    texts = [
        generate_prose(1),
        f"{generate_prose(2)}\nSign in",
        f"{generate_prose(3, 30)}\n{generate_junk_text(2)}",
        *map(generate_junk_text, range(4)),
    ]
    docs = make_df(
        spark, [(*row, -1) for row in enumerate(texts)], f"{DOCS_SCHEMA}, n_chars long"
    )
    assert rows(filter_clean_docs(docs)) == [
        (0, generate_prose(1), -1),
        (1, generate_prose(2), len(generate_prose(2))),
    ]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark):
    assert filter_clean_docs(make_df(spark, [], DOCS_SCHEMA)).isEmpty()
    plan = physical_plan(
        filter_clean_docs(spark.range(9).selectExpr("id", "string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_query_matches_reference_sql(spark, small_data):
    corpus.assert_matches_duckdb(
        line_quality(spark, small_data), small_data, sql.LINE_QUALITY
    )
