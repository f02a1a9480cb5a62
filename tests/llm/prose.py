"""Synthetic text generators and shared test helpers."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi ta ru ne si po".split(),
    "bb": "sch ein ung tz ber ü keit ach".split(),
    "cc": "ра но ми ст ов ка же ли".split(),
}

# Names that operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "_result _key _place _row _text _earlier row node bucket shard number count word mentions "
    "fingerprint component matches score length replaced kind value digest vector weight"
).split()


def prose(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int = 1) -> str:
    """Return ``text`` with ``num_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, blanks, special characters, long texts and duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_text = prose(rng, 40)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "Two WORDS",
        "É É \x00 \x1c \x85 İ 𝒳 😀  ",
        "z" * 300_000,
        "again " * 60_000,
        prose(rng, 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id + 50, duplicate_text)
    return [
        *rows,
        duplicate,
        duplicate,
        (duplicate[0], prose(rng, 40)),
        (None, duplicate_text),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra fields and columns to test name clashes."""
    df = spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(3)
    return df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically to compare results that may contain nulls and duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def connected_component_ids(num_rows: int, has_edge, ids: list) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    labels = list(range(num_rows))
    for left in range(num_rows):
        for right in range(left):
            if labels[left] != labels[right] and has_edge(left, right):
                old_label = labels[left]
                labels = [
                    labels[right] if label == old_label else label for label in labels
                ]
    members = {
        label: [ids[i] for i in range(num_rows) if labels[i] == label]
        for label in set(labels)
    }
    return [
        min((id_ for id_ in members[label] if id_ is not None), default=None)
        for label in labels
    ]
