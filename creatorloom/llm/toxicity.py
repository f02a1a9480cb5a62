"""Toxic passage detection using maximal scoring segments.

A word's score is the log-odds of the word or its stem between toxic and clean examples under a
Dirichlet prior (Monroe et al., 2008). Words without significant evidence share a small negative
background score. One linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999).
Segment scores in clean text follow an extreme-value distribution (Karlin and Altschul, 1990), which
gives each segment a p-value adjusted for text length. A document's evidence is the surprisal of its
passages, and logistic regression maps that to a probability. Both the distribution and the
regression are fitted on out-of-fold scores.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import (
    chunk_bounds,
    flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    struct_lists,
)
from creatorloom.llm.frames import (
    bounded_sample,
    unique_column_name,
    valid_text,
    with_text_results,
)
from creatorloom.llm.words import ALPHANUMERIC_TABLE, Words, split_words
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.staging import staged, staged_with

# Minimum log-odds and G statistic (p < 0.001) for a word to get its own score.
MIN_LOG_ODDS = 1.0
MIN_G_STATISTIC = 10.83
# Upper bound on the score shared by all other words, so passages can't span arbitrarily long gaps.
MAX_BACKGROUND_SCORE = -1e-3
# Maximum p-value for a segment to count as a toxic passage.
SIGNIFICANCE_LEVEL = 0.01
# Cross-validation folds. View n holds out fold n, and the last view includes all examples.
FOLDS = WHOLE_VIEW = 5

_STEM_CHARS = 5
_SKETCH_HASHES = 5
_CHUNK_BYTES = 4 * 2**20


class Lexicon(NamedTuple):
    """Words and ``stem*``s that indicate toxicity, and the background score for each view.

    ``terms`` holds each ``word`` and its ``scores`` per view, with 0 where it isn't significant.
    It is broadcast only if its measured size is small, and is otherwise joined to the texts.
    """

    terms: DataFrame
    backgrounds: np.ndarray
    is_small: bool


class _SegmentScan(NamedTuple):
    """Normalised texts, their words, and each maximal segment's row, word range and score."""

    texts: pa.Array
    words: Words
    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray


class Calibration(NamedTuple):
    """Parameters that convert segment scores to p-values and evidence to probabilities.

    Clean text has ``rate`` segments per word, and ``decay`` is the exponential decay rate of their
    scores. ``intercept`` and ``slope`` map a document's evidence to log-odds, and ``floor`` is the
    probability that a document with no evidence is toxic.
    """

    rate: float = 1e-3
    decay: float = 1.0
    intercept: float = -4.0
    slope: float = 2.0
    floor: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        raw_probability = _logistic(self.intercept + self.slope * evidence) * (
            evidence > 0
        )
        return self.floor + (1 - self.floor) * raw_probability

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log probability that a clean text has a segment scoring this high."""
        log_expected = np.log(self.rate * word_counts) - self.decay * (
            scores - MIN_LOG_ODDS
        )
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    calibration: Calibration


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 200_000,
    prior_strength: float = 1.0,
    max_broadcast_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Fit on the documents matching up to ``max_examples`` rows of ``labels`` (id and ``toxic``).

    The model keeps every significant word that occurs in more than one toxic example. A lexicon
    larger than ``max_broadcast_bytes`` is joined instead of broadcast, with the same results. The
    prior gives each word ``prior_strength`` pseudocounts, split in proportion to class size.
    Near-duplicates share the weight of one example, so that a frequently copied insult doesn't
    inflate the scores of all its words.

    Null labels and ids are ignored, null text is treated as empty, and an id with conflicting
    labels counts as toxic. Without examples of both classes (e.g. empty input), no word is toxic.
    """
    examples = build_weighted_examples(
        documents, labels, id_column, text_column, max_examples
    )
    lexicon = _build_lexicon(examples, prior_strength, max_broadcast_bytes)
    return ToxicityModel(lexicon, _calibrate(examples, lexicon))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and the significant ``passages``, replacing columns with those names.

    A passage has a zero-based ``start`` and a ``length`` in characters, plus its ``log_odds`` and
    ``p_value``. It is not extended if that would only tie its score. Null and empty texts get the
    minimum score and no passages. Long texts are not truncated, duplicate rows get identical
    results, and empty input returns no rows.
    """
    passage_type = "struct<start:long, length:long, log_odds:double, p_value:double>"
    schema = f"score double, passages array<{passage_type}>"
    score_fn = partial(_score_scan, model.calibration)
    text = valid_text(text_column)
    view = F.lit(WHOLE_VIEW)
    return _with_segment_columns(documents, text, view, model.lexicon, schema, score_fn)


def find_maximal_segments(
    positions: list[int], scores: list[float], background: float
) -> list[tuple]:
    """Find all maximal segments in linear time and return them as ``(first, last, score)``.

    ``scores`` holds the positive scores at ascending ``positions``, and all other positions score
    ``background``. Each candidate segment stores the cumulative score before and after it, and a
    pointer to the nearest earlier segment that starts lower, so no search visits a segment twice.
    """
    segments: list[tuple] = []
    total, previous = 0.0, -1
    for last, score in zip(positions, scores):
        first, low = last, total + (last - previous - 1) * background
        total, previous = low + score, last
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx][2] >= low:
                lower_idx = segments[lower_idx][4]
            if lower_idx < 0 or segments[lower_idx][3] >= total:
                break
            del segments[lower_idx + 1 :]
            first, _, low, _, lower_idx = segments.pop()
        segments.append((first, last, low, total, lower_idx))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and replace non-ASCII non-word characters with spaces, preserving positions."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def _encode_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and stems, and two rows of indices: by word and by its stem."""
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.string())
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocab, 0, _STEM_CHARS), "*", ""
    )
    stems = pc.if_else(pc.greater(pc.utf8_length(vocab), _STEM_CHARS), prefixes, vocab)
    terms = pa.concat_arrays([vocab, stems]).cast(pa.binary()).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(2, len(vocab))
    return terms.dictionary, term_ids.take(encoded.indices.to_numpy(), axis=1)


def _extract_distinct_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (words and stems) and the distinct (text index, term index) pairs."""
    words = split_words(_normalise_texts(texts), ALPHANUMERIC_TABLE)
    terms, keys = _encode_terms(words)
    keys = np.sort(words.texts() << 32 | keys, axis=None)
    return terms, *np.divmod(keys[run_start_mask(keys)], 2**32)


def _with_segment_columns(
    df: DataFrame,
    text: Column,
    view: Column,
    lexicon: Lexicon,
    schema: str,
    build_columns: Callable[[_SegmentScan], list],
) -> DataFrame:
    """Find each text's segments using its view's scores and add the output of ``build_columns``."""
    fields = [text.alias("text"), view.alias("view")]
    backgrounds = lexicon.backgrounds
    terms_column, broadcast_terms = unique_column_name(df, "_terms"), None
    if lexicon.is_small:
        broadcast_terms = df.sparkSession.sparkContext.broadcast(
            lexicon.terms.select(F.struct("*")).toArrow().column(0).combine_chunks()
        )
    else:
        df = _with_matching_terms(df, text, lexicon.terms, terms_column)
        fields.append(F.col(terms_column).alias("terms"))

    def scan_chunks(chunks: Iterator[pa.StructArray]) -> Iterator[list]:
        for chunk in chunks:
            terms = (
                broadcast_terms.value
                if broadcast_terms
                else chunk.field("terms").flatten()
            )
            views = chunk.field("view").to_numpy()
            yield build_columns(_scan(chunk.field("text"), views, terms, backgrounds))

    return with_text_results(
        df, F.struct(*fields), schema, scan_chunks, _CHUNK_BYTES
    ).drop(terms_column)


def _with_matching_terms(
    df: DataFrame, text: Column, terms: DataFrame, output_column: str
) -> DataFrame:
    """Add a column listing the lexicon terms found in each text, or null if there are none."""

    def extract_terms(chunks: Iterator[pa.Array]) -> Iterator[list]:
        for texts in chunks:
            chunk_terms, text_indices, term_ids = _extract_distinct_terms(texts)
            yield [
                struct_lists(text_indices, len(texts), word=chunk_terms.take(term_ids))
            ]

    row_id = unique_column_name(df, "_number")
    df = staged(df.withColumn(row_id, F.monotonically_increasing_id()))
    schema = "forms array<struct<word:binary>>"
    with_terms = with_text_results(df, text, schema, extract_terms, _CHUNK_BYTES)
    matches = skew_safe_join(
        with_terms.select(row_id, F.inline("forms")), terms, ["word"]
    )
    matches_by_row = matches.groupBy(row_id).agg(
        F.collect_list(F.struct(*terms.columns)).alias(output_column)
    )
    return df.join(matches_by_row, row_id, "left").drop(row_id)


def _scan(
    texts: pa.Array, views: np.ndarray, terms: pa.Array, backgrounds: np.ndarray
) -> _SegmentScan:
    texts = _normalise_texts(texts)
    words = split_words(texts, ALPHANUMERIC_TABLE)
    chunk_terms, term_ids = _encode_terms(words)
    lexicon_indices = (
        pc.index_in(chunk_terms, terms.field("word"))
        .fill_null(-1)
        .to_numpy()
        .take(term_ids)
    )
    view_scores = np.append(terms.field("scores").flatten(), np.zeros(len(backgrounds)))
    positions = np.flatnonzero(np.maximum(*lexicon_indices) >= 0)
    offsets = lengths_to_offsets(words.per_text)
    word_views = views[offsets.searchsorted(positions, "right") - 1]
    scores = view_scores.reshape(-1, len(backgrounds))[
        lexicon_indices[:, positions], word_views
    ].max(axis=0)
    positions = positions[scores > 0]
    scores = scores[scores > 0]
    bounds = positions.searchsorted(offsets)
    segments = []
    for row in np.flatnonzero(np.diff(bounds)):
        span = slice(bounds[row], bounds[row + 1])
        offset = positions[span][0]
        row_segments = find_maximal_segments(
            (positions[span] - offset).tolist(),
            scores[span].tolist(),
            backgrounds[views[row]],
        )
        segments += [
            (row, first + offset, last + offset, score)
            for first, last, score in row_segments
        ]
    columns = np.array(segments).reshape(-1, 4).T
    return _SegmentScan(texts, words, *columns[:3].astype(np.int64), columns[3])


def _compute_evidence(
    text_indices: np.ndarray, surprisals: np.ndarray, text_count: int
) -> np.ndarray:
    """Return log1p of each text's total passage surprisal, falling back to its best segment."""
    passage_surprisals = surprisals * (surprisals >= -np.log(SIGNIFICANCE_LEVEL))
    evidence = np.bincount(text_indices, passage_surprisals, text_count).astype(
        np.float64
    )
    np.maximum.at(evidence, text_indices, surprisals)
    return np.log1p(evidence)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_scan(calibration: Calibration, scan: _SegmentScan) -> list:
    texts, words, rows, first, last, scores = scan
    surprisals = calibration.surprise(scores, words.per_text[rows])
    evidence = _compute_evidence(rows, surprisals, len(texts))

    is_significant = surprisals >= -np.log(SIGNIFICANCE_LEVEL)
    rows = rows[is_significant]
    first = first[is_significant]
    last = last[is_significant]
    data, offsets = flat_bytes(texts)
    byte_ends = (
        words.byte_starts[last] + pc.binary_length(words.values.take(last)).to_numpy()
    )
    byte_offsets = np.stack([offsets[rows], words.byte_starts[first], byte_ends])
    text_start, start, end = byte_offsets - np.flatnonzero(
        data & 0xC0 == 0x80
    ).searchsorted(byte_offsets)
    passages = struct_lists(
        rows,
        len(texts),
        start=start - text_start,
        length=end - start,
        log_odds=scores[is_significant],
        p_value=np.exp(-surprisals[is_significant]),
    )
    return [calibration.probability(evidence), passages]


def build_weighted_examples(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    limit: int,
) -> DataFrame:
    """Return labelled texts with ``weight`` and ``fold``; near-duplicates usually share a fold."""
    deduplicated_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col("toxic").cast("boolean").cast("int")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(F.broadcast(bounded_sample(deduplicated_labels, "id", limit)), "id")
        .withColumn("text", valid_text("text"))
    )
    with_sketches = staged(
        with_text_results(
            texts,
            F.col("text"),
            "sketch array<long>",
            _compute_minhash_sketches,
            _CHUNK_BYTES,
        )
    )
    minhashes = with_sketches.select("id", F.explode("sketch").alias("mark"))
    weights = (
        skew_safe_join(minhashes, minhashes.groupBy("mark").count(), ["mark"])
        .groupBy("id")
        .agg((1 / F.median("count")).alias("weight"))
    )
    return with_sketches.join(F.broadcast(staged(weights)), "id").selectExpr(
        "id", "text", "toxic", "weight", f"pmod(sketch[0], {FOLDS}) AS fold"
    )


def _compute_minhash_sketches(chunks: Iterator[pa.Array]) -> Iterator[list]:
    """Compute a MinHash sketch of each text's word trigrams; near-duplicates share most hashes."""
    for texts in chunks:
        words = split_words(texts, ALPHANUMERIC_TABLE.lower())
        encoded = words.values.dictionary_encode()
        text_indices = words.texts()
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        trigrams = hashes[encoded.indices.to_numpy()]
        for _ in range(2):
            trigrams[1:] += mix64(trigrams[:-1]) * (
                text_indices[1:] == text_indices[:-1]
            )
        nonempty_rows = np.flatnonzero(words.per_text)
        starts = lengths_to_offsets(words.per_text)[nonempty_rows]
        sketches = np.zeros((len(texts), _SKETCH_HASHES), np.int64)
        for column in sketches.T:
            trigrams = mix64(trigrams)
            column[nonempty_rows] = np.minimum.reduceat(trigrams.view(np.int64), starts)
        yield [sketches.tolist()]


def _chunk_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_bounds(
            np.diff(flat_bytes(batch["text"])[1]), _CHUNK_BYTES, 1
        ):
            yield batch[start:stop]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute weighted document frequencies by word and ``cell`` (fold and class).

    Rows with a null word hold the totals over all words.
    """
    for examples in _chunk_examples(batches):
        terms, text_indices, term_ids = _extract_distinct_terms(examples["text"])
        cells = (2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy())[
            text_indices
        ]
        size = 2 * FOLDS * (len(terms) + 1)
        sums = np.bincount(
            2 * FOLDS * term_ids + cells,
            examples["weight"].to_numpy()[text_indices],
            size,
        )
        sums = sums.astype(np.float64).reshape(-1, 2 * FOLDS)
        sums[-1] = sums.sum(axis=0)
        term_ids, cells = np.nonzero(sums)
        words = pa.concat_arrays([terms, pa.nulls(1, pa.binary())]).take(term_ids)
        yield pa.record_batch(
            {
                "word": words,
                "cell": cells.astype(np.int8),
                "weight": sums[term_ids, cells],
            }
        )


def _compute_word_statistics(examples: DataFrame, prior_strength: float) -> DataFrame:
    """Compute ``score`` and G statistic ``g`` per view for words overrepresented in toxic texts.

    ``clean`` and ``toxic`` are per-word counts; ``all_clean`` and ``all_toxic`` are their totals.
    """
    view_counts_sql = ", ".join(
        f"struct(sum(IF(cell % 2 = 0 AND cell != {2 * view}, weight, 0)) AS clean,"
        f" sum(IF(cell % 2 = 1 AND cell != {2 * view + 1}, weight, 0)) AS toxic)"
        for view in range(FOLDS + 1)
    )
    word_counts, metrics = staged_with(
        examples.mapInArrow(_count_words, "word binary, cell byte, weight double")
        .groupBy("word")
        .agg(F.expr(f"array({view_counts_sql}) AS counts"))
        .filter(f"word IS NULL OR counts[{WHOLE_VIEW}].toxic > 1"),
        totals=F.max(F.when(F.isnull("word"), F.to_json("counts"))),
    )
    totals = F.from_json(
        F.lit(metrics["totals"] or "[]"), word_counts.schema["counts"].dataType
    )
    view_totals = {
        f"all_{label}": F.get(totals, "view")[label] for label in ("clean", "toxic")
    }
    candidates = (
        word_counts.filter("word IS NOT NULL")
        .select("word", F.posexplode("counts").alias("view", "own"))
        .select("word", "view", "own.*")
        .withColumns(view_totals)
        .filter(
            "toxic > 1 AND all_clean >= 1 AND toxic * all_clean > clean * all_toxic"
        )
    )

    def log_odds_sql(label: str) -> str:
        pseudocount = f"{prior_strength}D * all_{label} / (all_clean + all_toxic)"
        return (
            f"ln(({label} + {pseudocount}) / (all_{label} - {label} + {pseudocount}))"
        )

    def deviance_sql(label: str) -> str:
        expected = f"(clean + toxic) * all_{label} / (all_clean + all_toxic)"
        return f"IF({label} > 0, 2 * {label} * ln({label} / ({expected})), 0)"

    score = f"{log_odds_sql('toxic')} - {log_odds_sql('clean')}"
    g_terms = map(deviance_sql, ("clean", "toxic"))
    return candidates.selectExpr(
        "*", f"{score} AS score", f"{' + '.join(g_terms)} AS g"
    )


def _build_lexicon(
    examples: DataFrame, prior_strength: float, max_broadcast_bytes: int
) -> Lexicon:
    word_stats = _compute_word_statistics(examples, prior_strength)
    candidate_counts = dict(word_stats.groupBy("view").count().collect())
    # Correct for multiple testing: the largest G among n uninformative words is about 2 ln n.
    expected_max_g = 2 * np.log1p(
        [candidate_counts.get(view, 0) for view in range(FOLDS + 1)]
    )
    min_g = F.lit(np.maximum(expected_max_g, MIN_G_STATISTIC).tolist())[F.col("view")]
    significant = word_stats.filter(
        (F.col("score") >= MIN_LOG_ODDS) & (F.col("g") >= min_g)
    )

    background_exprs = (
        f"ln(1 - sum({label} / (all_{label} + 1)))" for label in ("toxic", "clean")
    )
    backgrounds = np.full(FOLDS + 1, MAX_BACKGROUND_SCORE)
    for view, log_odds in (
        significant.groupBy("view").agg(F.expr(" - ".join(background_exprs))).collect()
    ):
        backgrounds[view] = min(log_odds, MAX_BACKGROUND_SCORE)
    scores_sql = ", ".join(
        f"max(IF(view = {view}, score, 0))" for view in range(FOLDS + 1)
    )
    terms, metrics = staged_with(
        significant.groupBy("word").agg(F.expr(f"array({scores_sql}) AS scores")),
        size=F.sum(F.length("word") + 8 * F.size("scores") + 8),
    )
    return Lexicon(terms, backgrounds, (metrics["size"] or 0) <= max_broadcast_bytes)


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> Calibration:
    """Fit the null score distribution by peaks over threshold, then the logistic regression."""

    def build_columns(scan: _SegmentScan) -> list:
        return [
            scan.words.per_text,
            struct_lists(scan.rows, len(scan.texts), score=scan.scores),
        ]

    schema = "words long, segments array<struct<score:double>>"
    scanned = _with_segment_columns(
        examples, F.col("text"), F.col("fold"), lexicon, schema, build_columns
    )
    # Deduplicate to one row per sampled label, since several documents may share an id.
    max_example = F.max(F.struct("toxic", "weight", "words", "segments")).alias(
        "example"
    )
    table = scanned.groupBy("id").agg(max_example).select("example.*").toArrow()
    toxic, weights, word_counts = (
        table[name].to_numpy() for name in ("toxic", "weight", "words")
    )
    segments = table["segments"].combine_chunks()
    text_indices = pc.list_parent_indices(segments).to_numpy()
    scores = segments.flatten().field("score").to_numpy()

    default = Calibration()
    clean_weights = weights * (1 - toxic)
    if not len(scores):
        return default
    # The defaults act as a prior worth one observed segment.
    peaks = clean_weights[text_indices].sum() + 1
    excess = clean_weights[text_indices] @ (scores - MIN_LOG_ODDS)
    null_model = Calibration(
        peaks / (clean_weights @ word_counts + 1 / default.rate),
        peaks / (excess + default.decay),
    )
    evidence = _compute_evidence(
        text_indices, null_model.surprise(scores, word_counts[text_indices]), len(table)
    )
    prior = np.array([default.intercept, default.slope])
    no_evidence_weights = weights * (evidence == 0)
    intercept, slope = _fit_logistic(
        evidence, toxic, weights - no_evidence_weights, prior
    )
    floor = no_evidence_weights @ toxic / (no_evidence_weights.sum() + 1)
    return null_model._replace(intercept=intercept, slope=max(slope, 0.0), floor=floor)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope under a weak Gaussian prior, using clipped Newton steps."""
    features = np.stack([np.ones_like(evidence), evidence])
    coefs = prior.copy()
    precision = 0.1
    for _ in range(100):
        probs = _logistic(coefs @ features)
        gradient = features @ (weights * (labels - probs)) + precision * (prior - coefs)
        hessian = (features * (weights * probs * (1 - probs))) @ features.T
        step = np.linalg.solve(hessian + precision * np.eye(2), gradient)
        coefs += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefs
