"""Test benchmark decontamination against a brute-force comparison of all token positions."""

import random
import re

import numpy as np
import pytest

from creatorloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    build_suffix_array,
)
from creatorloom.operators.staging import staged
from tests.llm.prose import sort_rows, make_documents_df, edge_case_rows, prose
from tests.support.work import work_done


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    words, matches = tokenize(text), set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for doc_start in range(len(words)):
            for item_start in range(len(item_words)):
                if (
                    doc_start
                    and item_start
                    and words[doc_start - 1] == item_words[item_start - 1]
                ):
                    continue
                is_equal = [
                    a == b for a, b in zip(words[doc_start:], item_words[item_start:])
                ]
                if (length := [*is_equal, False].index(False)) >= min(
                    window, len(item_words)
                ):
                    matches.add((doc_start, length, str(item_id), item_start))
    num_matched = len(
        {pos for start, length, _, _ in matches for pos in range(start, start + length)}
    )
    item_ids = sorted({match[2] for match in matches})
    return (
        len(words),
        sorted(matches),
        num_matched,
        item_ids,
        0 < num_matched and 20 * num_matched >= len(words),
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def marks(df) -> list[tuple]:
    return [
        (
            r.doc_id,
            r.n_words,
            list(map(tuple, r.matches)),
            r.n_hit,
            r.item_ids,
            r.contaminated,
        )
        for r in df.collect()
    ]


@pytest.mark.parametrize(
    "window, sizes",
    [(13, {}), (5, {"shard_bytes": 700, "block_bytes": 100}), (3, {"pass_bytes": 500})],
    ids=["one block", "many shards and blocks", "several passes"],
)
def test_matches_are_exact_regardless_of_partitioning(spark, window, sizes):
    rng = random.Random(window)

    def make_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["ja", "Né", "7"], [8, 1, 1], k=num_words))

    texts = [prose(rng, size) for size in (30, 20, 13, 12, 4)] + [
        make_repetitive_text(25),
        "ja " * 20,
        "",
        None,
    ]
    items = [*enumerate(texts, 8), (8, texts[0]), (100, texts[0])]
    corpus = [make_repetitive_text(rng.randrange(50)) for _ in range(15)] + texts
    for text in texts[:5] * 3:
        excerpt = "_, ".join(text.split()[rng.randrange(3) :]).upper()
        corpus.append(
            f"{prose(rng, rng.choice([0, 5, 300]), 'bb')}.{excerpt}\n{prose(rng, 2)}"
        )
    rows = list(enumerate(corpus))
    options = {"window": window, **sizes}
    result_df = find_benchmark_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), **options
    )
    assert sort_rows(marks(result_df)) == sort_rows(
        (id_, *reference_contamination(text, items, window)) for id_, text in rows
    )


def test_scans_corpus_once_regardless_of_block_count(spark):
    rng = random.Random(2)
    items = [(id_, prose(rng, 40)) for id_ in range(8)]
    rows = [
        (id_, f"{prose(rng, 50)} {items[id_ % 8][1] * (id_ % 3)}") for id_ in range(500)
    ]
    df = staged(make_documents_df(spark, rows))
    results = []
    for block_bytes in (2**22, 1):
        with work_done(spark) as metrics:
            result_df = find_benchmark_passages(
                df, make_benchmark_df(spark, items), block_bytes=block_bytes
            )
            results.append(sort_rows(marks(result_df)))
        assert metrics.rows_read == len(rows) and metrics.rows_shuffled < 50
    assert results[0] == results[1] and sum(row[-1] for row in results[0]) == 333


def test_drops_documents_at_five_percent_overlap_and_preserves_others(spark):
    rows = [(1, "secret" + " filler" * 19), (2, "secret" + " filler" * 20), (3, None)]
    df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(df, make_benchmark_df(spark, [(None, "Secret!")]))
    assert clean_df.columns == df.columns
    assert sort_rows(clean_df) == sort_rows(df.filter("doc_id > 1"))


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    rows = edge_case_rows()
    result_df = find_benchmark_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, rows)
    )
    result_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "nvl(array_max(matches.length), 0)"
    )
    assert sort_rows(result_df) == sort_rows(
        (id_, *[len(tokenize(text))] * 3) for id_, text in rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows, empty_rows = [(1, "some words")], []
    assert (
        drop_contaminated(
            make_documents_df(spark, empty_rows), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    result_df = find_benchmark_passages(
        make_documents_df(spark, rows), make_benchmark_df(spark, empty_rows)
    )
    assert marks(result_df) == [(1, 2, [], 0, [], False)]


def test_suffix_array_is_sorted_up_to_next_separator():
    tokens = np.append(
        np.random.default_rng(0).choice([0, 2, 3], 900, p=[0.02, 0.9, 0.08]), 0
    )
    suffix_array = build_suffix_array(tokens).tolist()
    token_list = tokens.tolist()
    suffixes = [
        token_list[start : token_list.index(0, start)] for start in suffix_array
    ]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array) == np.flatnonzero(tokens).tolist()
