"""Identify which phrases in a corpus are person names, and classify each word by name type.

All steps operate on distinct phrases and words, so even a name that appears in a third of all texts
is a single row. Only the lower-case word count rescans the texts.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import iter_text_chunks
from creatorloom.llm.frames import make_batched_udf
from creatorloom.llm.names import (
    COMMON,
    GIVEN_NAME,
    PROPER,
    UNSURE,
    NameRecognizer,
    split_phrase_words,
)
from creatorloom.llm.words import WHITESPACE_TABLE, split_words
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged

# Count only lower-case words delimited by whitespace and this punctuation, not parts of addresses.
_PUNCTUATION = ".,;:!?\"'()[]"


def resolve_names_by_phrase(
    phrase_counts: DataFrame, texts: DataFrame, recognizer: NameRecognizer
) -> DataFrame:
    """Return one row per ``phrase`` and name in it, with the name's ``value`` and ``kind``.

    ``phrase_counts`` holds the output of ``NameRecognizer.phrases`` for all ``texts``. A full name
    detected in one phrase, for example by its title, is also matched in all other phrases. Each
    value gets a single kind across the corpus, by majority vote over its occurrences.
    """
    phrases = phrase_counts.groupBy("phrase").agg(
        *(F.sum(column).alias(column) for column in phrase_counts.columns[1:])
    )
    split_udf = make_batched_udf(
        _word_case_variants,
        "array<struct<word:string, lowered:string, is_shouted:boolean>>",
    )
    phrases = staged(phrases.withColumn("words", split_udf("phrase")))

    def extract_name_parts(
        phrase: str, case_classes: list | None, is_led: bool
    ) -> list:
        people = recognizer.people(phrase, dict(case_classes or ()), is_led)
        parts = (zip(pairwise([None, *person]), person.values()) for person in people)
        return list(
            dict.fromkeys(
                (*bigram, kind) for person in parts for bigram, kind in person
            )
        )

    extract_udf = make_batched_udf(
        extract_name_parts, "array<struct<previous:string, value:string, kind:string>>"
    )
    names = extract_udf("phrase", "standings", F.expr("2 * led > uses"))
    case_stats = _compute_word_case_stats(phrases, texts)
    detected = staged(
        phrases.join(case_stats, "phrase").select("phrase", "uses", F.inline(names))
    )

    join_keys = ["previous", "value"]
    bigrams_sql = (
        "transform(words.word, (value, at) -> struct(get(words, at - 1).word, value))"
    )
    bigrams = phrases.select(
        "phrase", F.inline(F.expr(f"array_distinct({bigrams_sql})")).alias(*join_keys)
    )
    matched_bigrams = skew_safe_join(
        bigrams, detected.select(join_keys).distinct(), join_keys
    )
    matched_names = matched_bigrams.select(
        "phrase", F.explode(F.array(*join_keys)).alias("value")
    )
    votes = detected.groupBy("value", "kind").agg(F.sum("uses").alias("uses"))
    resolved_kind = F.expr(
        f"max(struct(kind != '{GIVEN_NAME}', uses, kind)).kind AS kind"
    )
    phrase_names = matched_names.union(detected.select("phrase", "value")).distinct()
    return staged(
        skew_safe_join(
            phrase_names, votes.groupBy("value").agg(resolved_kind), ["value"]
        )
    )


def _word_case_variants(phrase: str) -> list[tuple]:
    return [
        (word.title(), word.lower(), word.isupper())
        for word in split_phrase_words(phrase)
    ]


def _compute_word_case_stats(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Map each phrase's words to ``COMMON``, ``PROPER`` or ``UNSURE`` by their corpus-wide casing."""
    capitalised_count_sql = (
        "IF(own.is_shouted, 0, uses - IF(place = 0, initial, 0)) AS capitals"
    )
    words = phrases.selectExpr("*", "posexplode(words) AS (place, own)").selectExpr(
        "phrase", "own.word", "own.lowered", capitalised_count_sql
    )
    word_counts = texts.mapInArrow(_count_words, "lowered string, lower long")
    lower = F.col("lower")
    capitals = F.col("capitals")
    case_class = (
        F.when(lower > capitals, COMMON).when(capitals > 0, PROPER).otherwise(UNSURE)
    )
    word_classes = (
        word_counts.unionByName(
            words.select("lowered", "capitals"), allowMissingColumns=True
        )
        .groupBy("lowered")
        .agg(F.sum(lower).alias("lower"), F.sum(capitals).alias("capitals"))
        .filter(capitals.isNotNull())
        .select("lowered", case_class.alias("standing"))
    )
    class_map = F.map_from_entries(F.collect_set(F.struct("word", "standing"))).alias(
        "standings"
    )
    distinct_words = words.drop("capitals").distinct()
    return (
        skew_safe_join(distinct_words, word_classes, ["lowered"])
        .groupBy("phrase")
        .agg(class_map)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks((batch["text"] for batch in batches), 4 * 2**20):
        words, counts = (
            split_words(texts, WHITESPACE_TABLE).values.value_counts().flatten()
        )
        trimmed = pc.ascii_trim(words.cast(pa.string()), _PUNCTUATION)
        yield pa.record_batch({"lowered": trimmed, "lower": counts}).filter(
            pc.utf8_is_lower(trimmed)
        )
    pa.default_memory_pool().release_unused()
