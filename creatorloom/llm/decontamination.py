"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a word-level suffix array once for each of its corpus shards. Every benchmark
suffix is binary-searched in each array, unless a hash filter proves that the shard lacks one of its
4-grams. Hits are merged into maximal exact matches, with offsets into both the document and the
benchmark item. The corpus is neither shuffled nor copied.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import (
    chunk_bounds,
    duplicate_run_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    struct_lists,
)
from creatorloom.llm.frames import unique_column_name, text_bytes, with_text_results
from creatorloom.llm.words import ALPHANUMERIC_TABLE, Vocabulary, split_words
from creatorloom.operators.joins import skew_safe_join
from creatorloom.operators.rows import union_all
from creatorloom.operators.staging import staged

# Sentinel word ids that never match: _BARRIER marks out-of-vocabulary words and text boundaries in
# documents, and _ITEM_END marks item boundaries in the benchmark.
_BARRIER, _ITEM_END, _FIRST_WORD = 0, 1, 2

# A shard's n-grams (n = _GROUP_WORDS) are recorded in a hash filter with at least 8 slots each.
_GROUP_WORDS, _SPARE_BITS = 4, 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MATCHES_TYPE = (
    "array<struct<start:long, length:long, item_id:string, item_start:long>>"
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 4 * 2**20,
    block_bytes: int = 4 * 2**20,
    pass_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Find document passages that appear verbatim in ``benchmark`` (``item_id``, ``text``).

    A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A match spans
    at least ``window`` words, or an entire shorter item. Adds or replaces these columns:
    ``n_words``; ``matches``, all maximal matches (``start``, ``length``, ``item_id``,
    ``item_start``, in words, zero-based); ``n_hit``, the number of words they cover; the sorted
    ``item_ids``; and ``contaminated``, true if at least one word in ``words_per_hit`` is matched.

    The benchmark is broadcast and searched in blocks of about ``block_bytes``. Its size is computed
    first: above ``pass_bytes`` it is split into partitions of about that size, each requiring
    another corpus scan, and their matches are joined back to the documents.

    Null and empty texts have no words or matches; long texts are not truncated. Duplicate documents
    get identical results, duplicate items count once, and all tied items are listed. An item with a
    null id still matches but is omitted from ``item_ids``. Either input may be empty.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    n_passes = (
        items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    ) // pass_bytes + 1
    text = text_bytes(text_column)

    def run_pass(df: DataFrame, pass_id: int) -> DataFrame:
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_id
        )
        encoded = _encode_benchmark(
            pass_items.distinct().toArrow(), window, block_bytes
        )
        return _with_matches(df, text, encoded, shard_bytes)

    if n_passes == 1:
        annotated = run_pass(documents, 0)
    else:
        join_key = unique_column_name(documents, "_key")
        extra_column = unique_column_name(documents, "_further")
        keyed = documents.withColumn(join_key, F.unhex(F.sha2(text, 256)))
        pass_results = (
            run_pass(keyed, pass_id).select(join_key, "matches")
            for pass_id in range(1, n_passes)
        )
        hits = union_all(
            staged(df.filter("size(matches) > 0").distinct()) for df in pass_results
        )
        matches_by_text = hits.groupBy(join_key).agg(
            F.flatten(F.collect_list("matches")).alias(extra_column)
        )
        annotated = run_pass(
            skew_safe_join(keyed, staged(matches_by_text), [join_key], "left"), 0
        )
        all_matches = F.coalesce(F.concat("matches", extra_column), "matches")
        annotated = annotated.withColumn("matches", all_matches).drop(
            join_key, extra_column
        )
    n_hit = F.col("n_hit")
    return (
        annotated.withColumn("matches", F.sort_array("matches"))
        .withColumn("n_hit", _count_covered_words("matches"))
        .withColumn(
            "item_ids",
            F.sort_array(F.array_compact(F.array_distinct("matches.item_id"))),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    **search_options,
) -> DataFrame:
    """Drop rows that ``find_benchmark_passages`` flags as contaminated, leaving the rest unchanged."""
    wrapped = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    annotated = find_benchmark_passages(wrapped, benchmark, **search_options)
    return annotated.filter("NOT contaminated").select("row.*")


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``words``, comparing suffixes up to the next barrier.

    Uses prefix doubling that skips already sorted groups (Larsson and Sadakane, 2007). Barriers act
    as distinct sentinels and never start a suffix; ``words`` must end with one.
    """
    suffix_array = np.flatnonzero(words != _BARRIER)
    ranks = np.cumsum(words == _BARRIER) - 1
    n_barriers = len(words) - len(suffix_array)
    indices = np.arange(len(suffix_array))
    keys = words[suffix_array]
    depth = 1
    while len(indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[indices] = suffix_array[indices][sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = n_barriers + np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        is_tied = duplicate_run_mask(is_group_start)
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(words) + ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array


class _EncodedBenchmark(NamedTuple):
    """Benchmark items encoded as word ids, with the n-gram hash at each position in ``groups``.

    For each item, ``starts`` holds its offset, ``windows`` its number of sliding windows and
    ``widths`` their length in words. ``blocks`` holds slices of items.
    """

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    groups: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    widths: np.ndarray
    blocks: list[slice]
    window: int


def _with_matches(
    df: DataFrame, text: Column, benchmark: _EncodedBenchmark, shard_bytes: int
) -> DataFrame:
    benchmark_broadcast = df.sparkSession.sparkContext.broadcast(tuple(benchmark))

    def search_shards(shards: Iterator[pa.Array]) -> Iterator[list]:
        items = _EncodedBenchmark(*benchmark_broadcast.value)
        vocabulary = Vocabulary.of(items.vocabulary)
        for texts in shards:
            yield _search_shard(texts, items, vocabulary)

    return with_text_results(
        df, text, f"n_words long, matches {_MATCHES_TYPE}", search_shards, shard_bytes
    )


def _encode_benchmark(
    items: pa.Table, window: int, block_bytes: int
) -> _EncodedBenchmark:
    sizes = pc.binary_length(items["text"]).to_numpy()
    blocks = [
        slice(*bounds) for bounds in chunk_bounds(sizes, block_bytes, least=1)
    ] or [slice(0, 0)]
    tokenized = (
        split_words(items["text"][block], ALPHANUMERIC_TABLE.lower())
        for block in blocks
    )
    values, counts = zip(*((words.values, words.per_text) for words in tokenized))
    encoded = pa.concat_arrays(values).dictionary_encode()
    counts = np.concatenate(counts)
    words, starts = _concat_with_separators(
        encoded.indices.to_numpy() + _FIRST_WORD, counts, _ITEM_END
    )
    widths = np.minimum(counts, window)
    window_counts = np.where(widths > 0, counts - widths + 1, 0)
    ids = items["item_id"].combine_chunks()
    ngram_hashes = _hash_ngrams(words)
    return _EncodedBenchmark(
        ids,
        encoded.dictionary,
        words,
        ngram_hashes,
        starts,
        window_counts,
        widths,
        blocks,
        window,
    )


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    padded = np.append(words.astype(np.uint32), np.zeros(_GROUP_WORDS, np.uint32))
    shifted = (padded[offset : offset + len(words)] for offset in range(_GROUP_WORDS))
    return reduce(
        lambda hashes, word: ((hashes ^ hashes >> 15) + word) * _HASH_MULTIPLIER,
        shifted,
        0,
    )


def _concat_with_separators(
    word_ids: np.ndarray, word_counts: np.ndarray, separator: int
) -> tuple:
    """Return the word ids with a separator around each text, and each text's start offset."""
    offsets = lengths_to_offsets(word_counts)
    return (
        np.insert(word_ids, offsets, separator),
        offsets[:-1] + np.arange(len(word_counts)) + 1,
    )


def _search_shard(
    texts: pa.Array, items: _EncodedBenchmark, vocabulary: Vocabulary
) -> list:
    tokenized = split_words(texts, ALPHANUMERIC_TABLE.lower())
    vocab_indices = vocabulary.places(tokenized.values)
    word_ids = np.where(vocab_indices < 0, _BARRIER, vocab_indices + _FIRST_WORD)
    words, starts = _concat_with_separators(word_ids, tokenized.per_text, _BARRIER)
    suffix_array = build_suffix_array(words)
    hash_bits = min(len(words).bit_length() + _SPARE_BITS, 28)
    ngram_filter = np.zeros(2**hash_bits, bool)
    ngram_filter[_hash_ngrams(words).take(suffix_array) >> 32 - hash_bits] = True
    candidates = (
        _find_candidate_windows(items, block, ngram_filter) for block in items.blocks
    )
    matches = np.hstack(
        [
            _find_maximal_matches(words, suffix_array, items, *windows)
            for windows in candidates
        ]
    )

    shard_offsets, item_offsets, lengths = matches[:, np.argsort(matches[0])]
    row_indices = np.searchsorted(starts, shard_offsets, "right") - 1
    item_indices = np.searchsorted(items.starts, item_offsets, "right") - 1
    match_lists = struct_lists(
        row_indices,
        len(texts),
        start=shard_offsets - starts[row_indices],
        length=lengths,
        item_id=items.ids.take(item_indices),
        item_start=item_offsets - items.starts[item_indices],
    )
    return [tokenized.per_text, match_lists]


def _find_candidate_windows(
    items: _EncodedBenchmark, block: slice, ngram_filter: np.ndarray
) -> tuple:
    """Return the starts and widths of a block's windows that pass the shard's n-gram filter."""
    suffixes = concat_ranges(items.starts[block], items.windows[block])
    widths = np.repeat(items.widths[block], items.windows[block])
    for offset in range(0, items.window - _GROUP_WORDS + 1, _GROUP_WORDS):
        hashes = items.groups.take(suffixes + offset, mode="clip")
        maybe_present = ngram_filter.take(hashes >> 33 - len(ngram_filter).bit_length())
        candidates = np.flatnonzero(maybe_present | (widths < offset + _GROUP_WORDS))
        suffixes = suffixes.take(candidates)
        widths = widths.take(candidates)
    return suffixes, widths


def _find_maximal_matches(
    words: np.ndarray,
    suffix_array: np.ndarray,
    items: _EncodedBenchmark,
    suffixes: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Return maximal matches as three rows: shard offsets, benchmark offsets and lengths."""
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    for depth in range(widths.max(initial=0)):
        active = np.flatnonzero((low < high) & (depth < widths))
        targets = items.words[suffixes[active] + depth]
        shifted_words = words[depth:]
        low[active] = _batch_lower_bound(
            shifted_words, suffix_array, targets, low[active], high[active]
        )
        high[active] = _batch_lower_bound(
            shifted_words, suffix_array, targets + 1, low[active], high[active]
        )

    short_windows = np.flatnonzero((widths < items.window) & (low < high))
    counts = (high - low)[short_windows]
    whole_item_matches = [
        suffix_array[concat_ranges(low[short_windows], counts)],
        np.repeat(suffixes[short_windows], counts),
        np.repeat(widths[short_windows], counts),
    ]
    full_windows = np.flatnonzero((widths == items.window) & (low < high))
    hits = (
        words,
        suffix_array,
        items.words,
        suffixes[full_windows],
        low[full_windows],
        high[full_windows],
    )
    first, item_offsets = _find_match_boundaries(*hits, beside=-1)
    last, _ = _find_match_boundaries(*hits, beside=items.window)
    return np.concatenate(
        [whole_item_matches, [first, item_offsets, last - first + items.window]], axis=1
    )


def _batch_lower_bound(
    words: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Run vectorized lower-bound searches, each in its own range of ``words[suffix_array]``."""
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = words[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low


def _find_match_boundaries(
    words: np.ndarray,
    suffix_array: np.ndarray,
    item_words: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    beside: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find matching shard and benchmark windows whose words differ at relative offset ``beside``.

    These are the first or last windows of the maximal matches, returned in the same order either
    way. Interior windows are never paired, which keeps the cost low on repetitive text.
    """
    range_starts, first_indices = np.unique(low, return_index=True)
    counts = high[first_indices] - range_starts
    hits = suffix_array[concat_ranges(range_starts, counts)]
    window_keys = np.repeat(range_starts, counts) << 32
    item_keys = low << 32 | item_words[suffixes + beside]
    key_order = np.argsort(item_keys)
    shard_keys = window_keys | words[hits + beside]
    bounds = np.searchsorted(
        item_keys[key_order],
        [window_keys, shard_keys, shard_keys + 1, window_keys + 2**32],
    )
    starts = bounds[::2].ravel()
    sizes = (bounds[1::2] - bounds[::2]).ravel()
    shard_offsets = np.tile(hits, 2)[segment_ids(sizes)]
    item_offsets = suffixes[key_order[concat_ranges(starts, sizes)]]
    diagonal_order = np.lexsort((shard_offsets, shard_offsets - item_offsets))
    return shard_offsets[diagonal_order], item_offsets[diagonal_order]


def _count_covered_words(matches_column: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        newly_covered = end - F.greatest(acc.end, match.start)
        return F.struct(end.alias("end"), (acc.words + newly_covered).alias("words"))

    return F.aggregate(
        matches_column, F.expr("struct(0L AS end, 0L AS words)"), merge_match
    ).words
