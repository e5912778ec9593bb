"""Line-level cleaning: remove non-prose lines, then filter documents by how much text was removed.

Runs in a single pass over each row using only built-in functions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wardlens.llm.documents import coalesce_empty, unique_column_name

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_TRIGRAM_FIELDS = "first", "second", "third"
_SPECIAL_CHAR_PATTERN = r"[#*$%&|<>!?=~^_{}\\]"
_MENU_SEPARATOR_PATTERN = "[|>·•]"
_LAST_SENTENCE_END_PATTERN = r"""(?s)^.*(?:[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟])"""

# A line consisting only of one of these phrases is treated as a navigation link.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "next",
    "previous",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal and technical notices in English, French, German and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "conditions d'utilisation",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "política de privacidad",
    "términos de uso",
    "todos los derechos reservados",
    "utiliza cookies",
)

# Keywords indicating that a notice refers to the site or the work itself.
NOTICE_WORDS = (
    "©",
    "browser",
    "copyright",
    "licence",
    "license",
    "newsletter",
    "site",
    "website",
)


@dataclass(frozen=True)
class LineRules:
    """Word lists and thresholds for the line rules and the document-level quality filter."""

    max_unfinished_share: float = 0.5
    max_mark_share: float = 0.15
    max_words_per_menu_item: int = 4
    max_notice_chars: int = 200
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50
    navigation_lines: Sequence[str] = NAVIGATION_LINES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    notice_words: Sequence[str] = NOTICE_WORDS


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each row.

    Words are delimited by ASCII whitespace. A non-blank line is removed if it fails any rule:

    - ``navigation``: it is a menu link, or a list of short items with two or more separators;
    - ``boilerplate``: it is short and has a boilerplate phrase, either at the start or together
      with a notice keyword;
    - ``punctuation``: most of it follows the last sentence terminator, or it has too high a ratio
      of special characters.

    ``n_<rule>_lines`` counts lines by the first rule they fail, and ``lost_share`` is the fraction
    of characters removed. These metrics are computed on the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words in any repeated trigram). ``base_failed`` flags documents with too few
    words or too many repeated words. ``kept`` is true unless the document is flagged or too much
    text was removed.

    Null text is treated as empty: its metrics are 0 and it is not kept. Text is never truncated.
    Rows are evaluated independently, so duplicates get the same result and empty input gives empty
    output. Other columns pass through, including nulls, unless an output column overwrites them.
    """
    words_col, trigrams_col, lines_col, failures_col, result_col = (
        unique_column_name(docs, name)
        for name in ("words", "windows", "lines", "faults", "result")
    )
    text = coalesce_empty("text")
    prepared_df = (
        docs.withColumn(words_col, regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn(lines_col, split(text, "\n"))
        .withColumn(trigrams_col, _sorted_trigrams(col(words_col)))
        .withColumn(
            failures_col,
            transform(lines_col, lambda line: _first_failed_rule(line, rules)),
        )
    )
    valid_lines = zip_with(
        lines_col, failures_col, lambda line, failure: when(failure.isNull(), line)
    )
    metrics = {
        "n_words": size(words_col),
        "word_chars": F.length(array_join(words_col, "")),
        "n_symbols": _count_matching_chars(text, _SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(col(lines_col)),
        "n_repeat_words": _count_repeated_words(col(trigrams_col)),
        "n_navigation_lines": _count_equal(col(failures_col), "navigation"),
        "n_boilerplate_lines": _count_equal(col(failures_col), "boilerplate"),
        "n_punctuation_lines": _count_equal(col(failures_col), "punctuation"),
    }
    fields = [value.cast("long").alias(name) for name, value in metrics.items()]
    fields.append(array_join(valid_lines, "\n").alias("clean_text"))
    # The explode blocks predicate pushdown, so a later filter on the flags does not recompute the metrics.
    metrics_df = prepared_df.withColumn(result_col, explode(array(struct(*fields))))
    metrics_df = metrics_df.withColumns(
        {n: col(result_col)[n] for n in [*metrics, "clean_text"]}
    )
    return _with_quality_flags(
        metrics_df.drop(words_col, trigrams_col, lines_col, failures_col, result_col),
        rules,
    )


def filter_clean_docs(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the rows kept by :func:`clean_lines`, with their original columns and cleaned ``text``.

    If an ``n_chars`` column exists, it is recomputed for rows that had lines removed.
    """
    kept_df = clean_lines(docs.select("text", struct("*").alias("row")), rules).filter(
        "kept"
    )
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        clean_length = when(col("lost_share") > 0, F.length("clean_text"))
        row = row.withField("n_chars", coalesce(clean_length, col("row.n_chars")))
    return kept_df.select(row.alias("row")).select("row.*")


def _with_quality_flags(metrics_df: DataFrame, rules: LineRules) -> DataFrame:
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    retained_ratio = coalesce(
        try_divide(F.length("clean_text"), F.length("text")), lit(1.0)
    )
    return (
        metrics_df.withColumn("lost_share", 1 - retained_ratio)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that ``line`` fails, or null if there is none."""
    return (
        when(~line.rlike(_WORD_PATTERN), None)
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_is_badly_punctuated(line, rules), "punctuation")
    )


def _is_navigation(line: Column, rules: LineRules) -> Column:
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
    n_item_words = regexp_count(line, lit(_WORD_PATTERN)) - n_separators
    is_menu = (n_separators >= 2) & (
        n_item_words <= rules.max_words_per_menu_item * (n_separators + 1)
    )
    return is_menu | line.rlike(
        rf"(?iU)^\W*+{_literal_alternation(rules.navigation_lines)}\W*+$"
    )


def _is_boilerplate(line: Column, rules: LineRules) -> Column:
    phrase_re = _literal_alternation(rules.boilerplate_phrases)
    keyword_re = _literal_alternation(rules.notice_words)
    has_prefix_or_keyword = line.rlike(
        rf"(?iU)^\W*+{phrase_re}|(?<!\w){keyword_re}(?!\p{{L}})"
    )
    return (
        (F.length(line) <= rules.max_notice_chars)
        & line.rlike(f"(?iU){phrase_re}")
        & has_prefix_or_keyword
    )


def _literal_alternation(literals: Sequence[str]) -> str:
    """Build a regex that matches any of ``literals``. An empty sequence never matches."""
    return "(?:" + ("|".join(rf"\Q{literal}\E" for literal in literals) or "(?!)") + ")"


def _is_badly_punctuated(line: Column, rules: LineRules) -> Column:
    length = F.length(rtrim(line))
    last_sentence_end = F.length(regexp_extract(line, _LAST_SENTENCE_END_PATTERN, 0))
    is_unterminated = ~line.endswith(".") & (
        length - last_sentence_end > rules.max_unfinished_share * length
    )
    return is_unterminated | (
        _count_matching_chars(line, _SPECIAL_CHAR_PATTERN)
        > rules.max_mark_share * length
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their position in ``place``, sorted so duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    word_slices = [
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate(_TRIGRAM_FIELDS, 1)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    return sort_array(arrays_zip(*word_slices, positions.alias("place")))


def _count_repeated_words(trigrams: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        positions = [
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        ]
        first_eq, second_eq, third_eq = (
            left[field] == right[field] for field in _TRIGRAM_FIELDS
        )
        return when(third_eq & second_eq & first_eq, array(*positions))

    repeated_positions = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), positions_if_equal
    )
    return size(array_distinct(flatten(array_compact(repeated_positions))))


def _count_duplicate_lines(lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(_WORD_PATTERN))
    return size(non_blank_lines) - size(array_distinct(non_blank_lines))


def _count_matching_chars(text: Column, char_class: str) -> Column:
    """Count the characters in ``text`` that match the regex character class ``char_class``."""
    return F.length(array_join(regexp_extract_all(text, lit(f"{char_class}+"), 0), ""))


def _count_equal(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))
