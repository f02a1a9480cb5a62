"""Test language identification on held-out texts and against reference kernel ridge regression."""

import random

import numpy as np
import pytest

from creatorloom.llm import language
from tests.llm.prose import (
    SYLLABLES,
    sort_rows,
    make_documents_df,
    edge_case_rows,
    prose,
)


def make_labelled_rows(seed: int, num_rows: int, num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_rows)
    return [
        (id_, prose(rng, num_words, lang), lang) for id_, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        make_labelled_rows(0, 300, 30)
        + [(*row, None) for row in edge_case_rows()]
        + [(1, "123", "zz")]
    )
    train_df = make_documents_df(spark, rows, ", lang string")
    return language.fit_languages(train_df, texts_per_language=40, landmarks=30)


def test_identifies_language_of_held_out_texts(spark, model):
    test_df = make_documents_df(spark, make_labelled_rows(1, 400, 6), ", lang string")
    predictions = language.identify_languages(test_df, model).collect()
    assert model.languages == list(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    def kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
        pairs = [
            [(extract_ngrams(a), extract_ngrams(b)) for b in right_texts]
            for a in left_texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    rng = random.Random(2)
    rows = [
        (id_, prose(rng, 8, lang), lang) for id_, lang in enumerate([*SYLLABLES] * 5)
    ]
    train_texts = [text for _, text, _ in rows]
    mixed_texts = [
        f"{prose(rng, size, 'aa')} {prose(rng, 8 - size, 'bb')}" for size in range(1, 8)
    ]
    dual_coefs = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.5 * np.eye(15), np.tile(np.eye(3), (5, 1))
    )
    outputs = np.maximum(kernel(mixed_texts, train_texts) @ dual_coefs, 0)
    fitted_model = language.fit_languages(
        make_documents_df(spark, rows, ", lang string"), ridge=0.5
    )
    result_df = language.identify_languages(
        make_documents_df(spark, list(enumerate(mixed_texts))), fitted_model
    )
    scores = [row.score for row in result_df.orderBy("doc_id").collect()]
    # The tolerance allows for a few n-gram hash collisions.
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1), abs=0.02)


def test_handles_edge_case_rows(spark, model):
    rows = edge_case_rows() + [(1, "12 + 34 😀")]
    predictions = language.identify_languages(
        make_documents_df(spark, rows), model
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(rows)
    for row in predictions:
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    assert len({(row.text, round(row.score, 9)) for row in predictions}) == len(
        {r[1] for r in rows}
    )


def test_filter_drops_unidentified_texts_and_preserves_others(spark, model):
    df = make_documents_df(
        spark, [(1, prose(random.Random(3), 20)), (2, "42"), (3, None)]
    )
    assert sort_rows(language.filter_identified_languages(df, model)) == sort_rows(
        df.filter("doc_id = 1")
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [], ", lang string")
    assert language.identify_languages(empty_df, model).count() == 0
    empty_model = language.fit_languages(empty_df)
    result_df = language.identify_languages(
        make_documents_df(spark, [(1, "words")]), empty_model
    )
    assert sort_rows(result_df.select("lang_pred", "score")) == [("und", 0.0)]


def test_fit_raises_on_too_many_languages(spark):
    rows = [(i, "word", str(i)) for i in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than 512"):
        language.fit_languages(make_documents_df(spark, rows, ", lang string"))
