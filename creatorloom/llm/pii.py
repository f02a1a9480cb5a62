"""Replace personal data and secrets with keyed surrogates, consistently across a corpus.

A candidate surrogate is generated for each distinct entity. Candidates that collide with a real
entity or another entity's surrogate are rejected and regenerated. As a result, an entity maps to
the same surrogate in all documents, different entities stay distinct, and no surrogate leaks a real
value from elsewhere in the corpus. Detection runs once per text, and only texts with detections are
shuffled.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorloom.llm.entities import PREFILTER_PATTERN, patterned_mentions
from creatorloom.llm.frames import make_batched_udf, valid_text, with_text_results
from creatorloom.llm.names import CAPITALISED, GIVEN_NAMES, NameRecognizer
from creatorloom.llm.people import resolve_names_by_phrase
from creatorloom.llm.surrogates import SurrogateGenerator, match_original_format
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import RowCounter, freeing_shuffles, staged

_DETECTIONS_SCHEMA = (
    "mentions array<struct<start:long, end:long, kind:string, value:string>>,"
    " phrases array<struct<phrase:string, uses:long, initial:long, led:long>>"
)
_REPLACEMENTS_TYPE = "array<struct<start:long, length:long, kind:string>>"
_NAME_PART = re.compile(r"[^-'’]+")


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    text_column: str = "text",
    given_names: Mapping[str, str] = GIVEN_NAMES,
    report_column: str = "replaced",
) -> DataFrame:
    """Pseudonymise the texts and record each surrogate's span and kind in ``report_column``.

    Detects e-mail addresses, phone, card, bank account and social security numbers, IP addresses,
    passwords, access keys and person names. A name is recognised by a title, by one of the
    ``given_names`` (a map to "female" or "male"), or by adjacent capitalised words that aren't
    mostly lower case in the corpus. Once a name is detected in a text, every capitalised occurrence
    of its parts in that text is replaced. Offsets are 0-based character positions in the new text.

    Null texts, empty texts and texts without entities are unchanged. Long texts are scanned in
    full, and duplicate rows are kept and get identical output. All columns are preserved, except
    that an existing ``report_column`` is overwritten. If entities collide on a surrogate, the first
    by kind and value gets it. Row order is not guaranteed, and empty input returns no rows.
    """
    recognizer = NameRecognizer(given_names)
    text = f"row.{text_column}"
    scanned = _with_detections(
        documents.select(F.struct("*").alias("row")), valid_text(text), recognizer
    )
    has_detections = F.expr("int(size(mentions) + size(phrases) > 0)")
    scanned = scanned.withColumns(
        {"number": F.monotonically_increasing_id(), "suspect": has_detections}
    )
    scanned = staged(scanned, compression="zstd")
    flagged = scanned.filter("suspect = 1")

    phrase_counts = flagged.select("number", F.inline("phrases"))
    texts = scanned.select(valid_text(text).alias("text"))
    with freeing_shuffles(documents.sparkSession):
        names = resolve_names_by_phrase(phrase_counts.drop("number"), texts, recognizer)
    name_mentions = skew_safe_join(phrase_counts, names, ["phrase"]).select(
        "number", "kind", "value"
    )
    mentions = flagged.select("number", F.inline("mentions")).select(
        name_mentions.columns
    )
    entities = mentions.select("kind", "value").union(names.select("kind", "value"))
    surrogate_lookup = assign_surrogates(entities, SurrogateGenerator(key, given_names))
    surrogates_by_doc = (
        skew_safe_join(
            mentions.union(name_mentions), surrogate_lookup, ["kind", "value"]
        )
        .groupBy("number")
        .agg(F.expr("collect_set(struct(kind, value, surrogate)) AS stand_ins"))
    )
    replace_udf = make_batched_udf(
        _apply_replacements, f"text string, replaced {_REPLACEMENTS_TYPE}"
    )
    rewritten = flagged.join(surrogates_by_doc, "number", "left").select(
        "row", replace_udf(valid_text(text), "mentions", "stand_ins").alias("new")
    )

    def build_output(df: DataFrame, new_text: Column, report: Column) -> DataFrame:
        row = (
            F.col("row")
            .withField(text_column, new_text)
            .withField(report_column, report)
        )
        return df.select(row.alias("row")).select("row.*")

    return build_output(
        scanned.filter("suspect = 0"), F.col(text), F.array().cast(_REPLACEMENTS_TYPE)
    ).union(
        build_output(rewritten, F.coalesce("new.text", text), F.col("new.replaced"))
    )


def assign_surrogates(mentions: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign each ``kind`` and ``value`` a unique ``surrogate`` that matches no real value.

    If a format's value space is nearly exhausted, the last surrogates are slightly longer.
    """
    candidate_udf = make_batched_udf(generator.propose, "string").asNondeterministic()
    pending = mentions.select("kind", "value").distinct()
    reserved = pending.selectExpr("kind", "value", "value AS surrogate")
    surrogate_window = Window.partitionBy("surrogate").orderBy(
        "is_proposal", "kind", "value"
    )
    surrogate_lookup = None
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", candidate_udf("kind", "value", F.lit(attempt))
        )
        combined = candidates.withColumn("is_proposal", F.lit(True)).union(
            reserved.withColumn("is_proposal", F.lit(False))
        )
        ranked = combined.withColumn(
            "is_refused", F.row_number().over(surrogate_window) > 1
        )
        collision_counter = RowCounter(
            ranked.filter("is_proposal"), F.col("is_refused")
        )
        results = staged(collision_counter.rows)
        accepted = results.filter("NOT is_refused").select(reserved.columns)
        surrogate_lookup = (
            accepted if surrogate_lookup is None else surrogate_lookup.union(accepted)
        )
        if not collision_counter.total:
            return surrogate_lookup
        pending = results.filter("is_refused").select("kind", "value")
        reserved = reserved.union(accepted)


def _with_detections(
    df: DataFrame, text: Column, recognizer: NameRecognizer
) -> DataFrame:
    """Add each text's pattern-matched ``mentions`` and candidate person-name ``phrases``."""

    def detect(chunks: Iterator[pa.Array]) -> Iterator[list]:
        detectors = {
            PREFILTER_PATTERN: patterned_mentions,
            recognizer.hint: recognizer.phrases,
        }
        for texts in chunks:
            prefilter_masks = (
                pc.match_substring_regex(texts, pattern).to_pylist()
                for pattern in detectors
            )
            yield [
                [
                    detector(value.as_py()) if is_match else []
                    for value, is_match in zip(texts, mask)
                ]
                for detector, mask in zip(detectors.values(), prefilter_masks)
            ]

    return with_text_results(df, text, _DETECTIONS_SCHEMA, detect, 4 * 2**20)


def _iter_replacements(
    text: str, mentions: list[dict], stand_ins: list[dict]
) -> Iterator[tuple]:
    """Yield ``(start, end, kind, surrogate)`` for all mentions and the names between them."""
    surrogates = {
        (entry["kind"], entry["value"]): entry["surrogate"] for entry in stand_ins
    }
    names = {
        value: (kind, surrogate)
        for (kind, value), surrogate in surrogates.items()
        if "name" in kind
    }

    def iter_name_replacements(start: int, end: int) -> Iterator[tuple]:
        for word in CAPITALISED.finditer(text, start, end) if names else ():
            parts = (
                [word]
                if word[0].title() in names
                else _NAME_PART.finditer(text, *word.span())
            )
            yield from (
                (*part.span(), *names[part[0].title()])
                for part in parts
                if part[0].title() in names
            )

    read_pos = 0
    for start, end, kind, value in map(dict.values, mentions):
        yield from iter_name_replacements(read_pos, start)
        yield start, end, kind, surrogates[kind, value]
        read_pos = end
    yield from iter_name_replacements(read_pos, len(text))


def _apply_replacements(
    text: str, mentions: list[dict], stand_ins: list[dict] | None
) -> tuple:
    if not stand_ins:
        return None, []
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, surrogate in _iter_replacements(text, mentions, stand_ins):
        replacement = match_original_format(text[start:end], kind, surrogate)
        parts += [text[read_pos:start], replacement]
        spans.append((write_pos + start - read_pos, len(replacement), kind))
        read_pos, write_pos = end, write_pos + start - read_pos + len(replacement)
    return "".join(parts) + text[read_pos:], spans
