"""Test sequence packing against direct tokenization and a brute-force best-fit search."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creatorloom.llm import packing
from tests.llm.prose import sort_rows, make_documents_df, edge_case_rows, prose


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(5)
    fragments = [*"aZé İΣς'sß1.,\t\n\v\x1c\x85 ́　😀", "<|endoftext|>", "'ll", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    rows = list(enumerate(texts)) + edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for id_, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = token_ids[start : start + 64]
            expected.append(
                (id_, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_file(name), capacity=64
    )
    assert sort_rows(pieces_df) == sort_rows(expected)


def test_best_fit_selects_smallest_sufficient_free_space():
    rng = random.Random(6)
    for capacity in (1, 7, 64, 100):
        lengths, free_space = [rng.randint(0, capacity) for _ in range(400)], []
        for length, (sequence, offset) in zip(
            lengths, packing.best_fit(lengths, capacity)
        ):
            if not any(free >= length for free in free_space):
                free_space.append(capacity)
            assert (
                free_space[sequence]
                == capacity - offset
                == min(free for free in free_space if free >= length)
            )
            free_space[sequence] -= length


@pytest.mark.parametrize("shard_rows", [50_000, 400])
def test_sequences_are_contiguous_nearly_full_and_contain_all_pieces(
    spread_spark, shard_rows
):
    rng = random.Random(7)
    rows = [(id_ // 2, prose(rng, int(rng.expovariate(1 / 30)))) for id_ in range(1500)]
    df = make_documents_df(spread_spark, rows + rows[:50] + [(None, None)] * 3)
    pieces_df = packing.tokenize_into_pieces(df, tokenizer_file(), capacity=256)
    packed_df = packing.pack_pieces(pieces_df, 256, shard_rows)
    assert sort_rows(packed_df.select(pieces_df.columns)) == sort_rows(pieces_df)
    sequence_bytes = defaultdict(bytes)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert len(sequence_bytes[row.sequence_id]) == 4 * row.offset
        sequence_bytes[row.sequence_id] += row.ids
    token_counts = [len(ids) // 4 for ids in sequence_bytes.values()]
    assert max(token_counts) <= 256
    assert len(token_counts) <= 1.01 * sum(token_counts) / 256 + 1
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == sequence_bytes


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    rows = [(length, "own", "old") for length in (None, -1, 11, 10)]
    df = spark.createDataFrame(rows, "length int, _row string, offset string")
    expected = [(length, "own", None, None) for length in (None, -1, 11)] + [
        (10, "own", 0, 0)
    ]
    assert sort_rows(packing.pack_pieces(df, capacity=10)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(spark, []), tokenizer_file()
    )
    assert packing.pack_pieces(pieces_df).count() == 0
