"""Structural text metrics computed using only built-in SQL functions.

All metrics are computed per row, so no shuffle is needed. Repeated trigrams are found by sorting,
which takes O(n log n) for a text of n words. The first sort uses integers that pack each trigram's
hash and position; only trigrams with the same hash are compared as strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.functions.expressions import evaluate_once, let_sql
from creatorloom.llm.frames import unique_column_name, valid_text

# Word separators, and sentence-ending punctuation including closing quotes.
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SENTENCE_END_CHARS = r""".!?…。！？।؟"\'”’»)"""


def _count_chars_sql(char_class: str) -> str:
    """Return SQL that counts the characters in ``marks`` matching a regex character class."""
    return f"length(regexp_replace(marks, r'[^{char_class}]+', ''))"


# Intermediate columns: words, non-blank lines, and marks (uppercase, digits and punctuation).
_INTERMEDIATE_EXPRS = {
    "words": r"array_remove(split(regexp_replace(text, r'[\t-\r]', ' '), ' '), '')",
    "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
    "marks": r"regexp_replace(text, r'[a-z ]++|[\t-\r\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]++', '')",
}
_SORTED_TRIGRAM_HASHES_SQL = """sort_array(transform(
    slice(words, 3, size(words)),
    (third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) | at))"""
_DUPLICATE_CANDIDATES_SQL = f"""transform(
    filter(by_hash, (own, rank) ->
        shiftright(own ^ get(by_hash, rank - 1), 32) = 0
        OR shiftright(own ^ get(by_hash, rank + 1), 32) = 0),
    own -> int(own & {2**32 - 1}))"""
_CANDIDATE_TRIGRAMS_SQL = f"""sort_array(transform({_DUPLICATE_CANDIDATES_SQL}, at ->
    struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at AS at)))"""
_REPEATED_WORD_COUNT_SQL = """size(array_distinct(flatten(transform(
    filter(windows, (window, rank) ->
        window.phrase IN (get(windows, rank - 1).phrase, get(windows, rank + 1).phrase)),
    window -> array(window.at, window.at + 1, window.at + 2)))))"""

TEXT_METRICS = {
    "n_words": "size(words)",
    "word_chars": "word_chars",
    "n_symbols": _count_chars_sql(r"#*$%\&|<>"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": let_sql(
        "windows", _CANDIDATE_TRIGRAMS_SQL, _REPEATED_WORD_COUNT_SQL
    ),
    "n_lines": "size(lines)",
    "n_ended_lines": (
        r"size(filter(lines, line ->"
        rf" contains('{_SENTENCE_END_CHARS}', right(rtrim(' \t\r', line), 1))))"
    ),
    "n_letters": "word_chars - length(marks) + " + _count_chars_sql(r"\p{Lu}"),
    "n_capitals": _count_chars_sql(r"\p{Lu}"),
    "n_exclamations": _count_chars_sql("!"),
    "n_broken": _count_chars_sql(r"\x00-\x08\x0E-\x1F\x{FFFD}"),
    "n_letterless_words": r"regexp_count(spaced, r' [^ \p{L}]++(?![^ ])')",
    "text_hash": "xxhash64(text)",
}


def add_text_metrics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``TEXT_METRICS`` as long columns, replacing existing columns with the same names.

    Words are split on ASCII whitespace and lines on line feeds. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams
    that occur more than once, including their first occurrence.

    Null text is treated as empty, with all counts 0. Invalid UTF-8 counts as U+FFFD. Long texts are
    not truncated, duplicate rows get identical metrics, and empty input returns no rows.
    """
    metrics_sql = ", ".join(
        f"bigint({sql}) AS {name}" for name, sql in TEXT_METRICS.items()
    )
    result_column = unique_column_name(documents, "_result")
    # Each projection's columns are referenced several times by the next, so Spark computes them once.
    return (
        documents.select(
            F.struct("*").alias("row"), valid_text(text_column).alias("text")
        )
        .withColumns({name: F.expr(sql) for name, sql in _INTERMEDIATE_EXPRS.items()})
        .withColumns(
            {
                "by_hash": F.expr(_SORTED_TRIGRAM_HASHES_SQL),
                "spaced": F.expr("concat_ws(' ', '', words)"),
            }
        )
        .withColumn("word_chars", F.length("spaced") - F.size("words"))
        .select(
            "row", evaluate_once(F.expr(f"struct({metrics_sql})")).alias("measures")
        )
        .select("row.*", F.col("measures").alias(result_column))
        .withColumns({name: F.col(result_column)[name] for name in TEXT_METRICS})
        .drop(result_column)
    )
