"""Test passage deduplication against a reference that indexes every byte window in a dict."""

import random
import re

import numpy as np
import pytest

from creatorloom.llm.repeats import find_first_equal_suffixes, remove_repeated_passages
from tests.llm.prose import (
    sort_rows,
    make_documents_df,
    make_near_duplicate,
    edge_case_rows,
    prose,
)


def reference_removal(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(id_, (text or "").encode()) for id_, text in rows]
    first_doc_ids: dict[bytes, int] = {}
    for id_, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], id_)
    results = []
    for id_, data in texts:
        mask = bytearray(len(data))
        for start in range(0 if id_ is None else len(data) - window + 1):
            if first_doc_ids[data[start : start + window]] < id_:
                mask[start : start + window] = b"\1" * window
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                id_,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, mask) if not removed),
            )
        )
    return results


def run_removal(spark, rows, **options) -> list[tuple]:
    result = remove_repeated_passages(
        make_documents_df(spark, rows), **options
    ).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]


@pytest.mark.parametrize(
    "window, shard_bytes, crowded_count",
    [(50, 2**22, 4096), (50, 3000, 4096), (50, 3000, 3), (8, 9000, 20), (17, 5000, 1)],
)
def test_matches_reference_regardless_of_sharding(
    spread_spark, window, shard_bytes, crowded_count
):
    rng = random.Random(window)
    passage = prose(rng, 15, "cc")
    texts = [prose(rng, rng.randint(0, 80)) for _ in range(40)]
    texts += [make_near_duplicate(rng, rng.choice(texts)) for _ in range(30)] + texts[
        :10
    ]
    texts += [
        prose(rng, 9) + passage[rng.randrange(40) :] + prose(rng, 9) for _ in range(40)
    ]
    texts += [
        "ab" * 300,
        "ba" * 200,
        (passage + "\n") * 9,
        "q" * 49,
        "q" * 50,
        "q" * 51,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    actual = run_removal(
        spread_spark,
        rows,
        window=window,
        shard_bytes=shard_bytes,
        crowded_count=crowded_count,
    )
    assert sort_rows(actual) == sort_rows(reference_removal(rows, window))


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + edge_case_rows(100)
    assert sort_rows(run_removal(spark, rows, shard_bytes=2**18)) == sort_rows(
        reference_removal(rows, 50)
    )


def test_windows_do_not_cross_document_boundaries(spark):
    text = prose(random.Random(0), 40)[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text)]
    assert [spans for _, _, spans, _ in run_removal(spark, rows)] == [[], [], []]


def test_split_multibyte_character_becomes_replacement_character(spark):
    df = make_documents_df(spark, [(1, "a" * 50 + "é"), (2, "a" * 50 + "è!")])
    assert remove_repeated_passages(df).filter("doc_id = 2").first().text == "�!"


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_input_with_no_full_window(spark, rows):
    assert sort_rows(run_removal(spark, rows)) == sort_rows(reference_removal(rows, 50))


def test_suffix_sort_maps_each_window_to_first_occurrence():
    data = np.random.default_rng(0).choice(np.uint8([0, 255]), 5000, p=[0.9, 0.1])
    windows = [data[start : start + 21].tobytes() for start in range(4980)]
    first_indices = find_first_equal_suffixes(data, np.arange(4980), 21)
    assert first_indices.tolist() == [windows.index(window) for window in windows]


def test_texts_are_shuffled_once(spark, sample_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
