"""Test toxicity detection on held-out texts and against reference implementations."""

import math
import random
from collections import Counter

import pytest

from creatorloom.llm import toxicity
from tests.llm.prose import (
    sort_rows,
    make_documents_df,
    make_near_duplicate,
    edge_case_rows,
    prose,
)

# Made-up insults.
INSULTS = "grobnik snarfle dwèzel vexwit".split()


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([10, 80, 400])) for _ in range(count)]
    return [
        (id_, text, 0) if id_ % 6 else (id_, insert_insults(rng, text), 1)
        for id_, text in enumerate(texts)
    ]


def fit(spark, rows, **options):
    df = make_documents_df(spark, rows, ", toxic int")
    return toxicity.fit_toxicity(df, df, **options)


def extract_lexicon(model, view: int = toxicity.WHOLE_VIEW) -> dict[str, float]:
    terms = model.lexicon.terms.collect()
    return {word.decode(): scores[view] for word, scores in terms if scores[view]}


def forms(word: str) -> set[str]:
    return {word, f"{word[:5]}*" if len(word) > 5 else word}


def reference_lexicon(rows: list) -> tuple[dict[str, float], float]:
    clean, toxic = counts = Counter(), Counter()
    for row in rows:
        terms = set().union(*map(forms, row.text.split()))
        counts[row.toxic].update(dict.fromkeys(terms, row.weight))
    totals = [clean.total(), toxic.total()]
    scores = {}
    priors = [total / sum(totals) for total in totals]
    candidates = [
        w
        for w, count in toxic.items()
        if count > max(1, (count + clean[w]) * priors[1])
    ]
    for word in candidates:
        class_stats = list(zip((clean[word], toxic[word]), totals, priors))
        odds = [(n + prior) / (total - n + prior) for n, total, prior in class_stats]
        doc_freq = clean[word] + toxic[word]
        g_stat = 2 * sum(
            n * math.log(n / doc_freq / prior) for n, _, prior in class_stats if n
        )
        if odds[1] / odds[0] >= math.e and g_stat >= max(
            10.83, 2 * math.log(len(candidates) + 1)
        ):
            scores[word] = math.log(odds[1] / odds[0])
    background_probs = [
        1 - sum(c[word] for word in scores) / (c.total() + 1) for c in counts
    ]
    return scores, min(math.log(background_probs[1] / background_probs[0]), -0.001)


def reference_segment_scores(
    text: str, scores: dict[str, float], background: float
) -> list[float]:
    word_scores = [
        max(scores.get(form, 0) for form in forms(word)) for word in text.split()
    ]
    hits = {position: score for position, score in enumerate(word_scores) if score}
    segments = toxicity.find_maximal_segments(
        list(hits), list(hits.values()), background
    )
    return [score for _, _, score in segments]


def test_log_odds_calibration_and_scores_match_reference(spark):
    # Add label noise so that some clean texts have segments and some toxic texts have none.
    rows = [
        (id_, text, toxic ^ (id_ % 25 == 0))
        for id_, text, toxic in make_labelled_rows(4, 600)
    ]
    df = make_documents_df(spark, rows, ", toxic int")
    model = fit(spark, rows)
    sample = toxicity.build_weighted_examples(df, df, "doc_id", "text", 600).collect()
    views = [
        reference_lexicon([row for row in sample if row.fold != view])
        for view in range(6)
    ]
    for view, (scores, background) in enumerate(views):
        assert extract_lexicon(model, view) == pytest.approx(scores)
        assert model.lexicon.backgrounds[view] == pytest.approx(background)

    clean = [row for row in sample if not row.toxic]
    segments = [
        (r.weight, score)
        for r in clean
        for score in reference_segment_scores(r.text, *views[r.fold])
    ]
    count = sum(weight for weight, _ in segments) + 1
    rate = count / (sum(row.weight * len(row.text.split()) for row in clean) + 1000)
    decay = count / (sum(weight * (score - 1) for weight, score in segments) + 1)

    def compute_evidence(text: str, view: int) -> float:
        scores = reference_segment_scores(text, *views[view])
        num_words = len(text.split())
        p_values = [
            -math.expm1(-rate * num_words * math.exp(-decay * (s - 1))) for s in scores
        ]
        passage_p_values = [p for p in p_values if p <= 0.01] or [
            min(p_values, default=1)
        ]
        return math.log1p(-sum(map(math.log, passage_p_values)))

    _, _, intercept, slope, floor = model.calibration
    points = [
        (row.weight, compute_evidence(row.text, row.fold), row.toxic) for row in sample
    ]
    no_evidence = [(weight, toxic) for weight, x, toxic in points if not x]
    assert model.calibration[:2] == pytest.approx((rate, decay)) and count > 2
    expected_floor = sum(w * y for w, y in no_evidence) / (
        sum(w for w, _ in no_evidence) + 1
    )
    assert 0 < floor == pytest.approx(expected_floor)

    def predict(x: float) -> float:
        return 1 / (1 + math.exp(-intercept - slope * x)) if x else 0

    # At the optimum, the log-likelihood gradient equals the gradient of the prior's L2 penalty.
    gradient = [
        sum(w * (y - predict(x)) * x**power for w, x, y in points if x)
        for power in (0, 1)
    ]
    assert gradient == pytest.approx(
        [0.1 * (intercept + 4), 0.1 * (slope - 2)], abs=1e-6
    )
    held_out_df = make_documents_df(spark, make_labelled_rows(5, 100), ", toxic int")
    for row in toxicity.score_toxicity(held_out_df, model).collect():
        assert row.score == pytest.approx(
            floor + (1 - floor) * predict(compute_evidence(row.text, 5))
        )


def test_large_lexicon_is_not_truncated(spark):
    rng = random.Random(6)
    insults = [f"{i:05x}" for i in range(101_000)]
    clean_words = [f"z{i:04x}" for i in range(20_000)]
    rows = [(id_, " ".join(rng.sample(insults, len(insults))), 1) for id_ in range(14)]
    rows += [
        (id_, " ".join(rng.sample(clean_words, len(clean_words))), 0)
        for id_ in range(14, 114)
    ]
    assert set(extract_lexicon(fit(spark, rows))) == set(insults)


def test_joined_and_broadcast_lexicons_give_same_results(spread_spark):
    models = [
        fit(spread_spark, make_labelled_rows(1, 300), max_broadcast_bytes=size)
        for size in (0, 2**20)
    ]
    assert [model.lexicon.is_small for model in models] == [False, True]
    assert models[0].calibration == pytest.approx(models[1].calibration)
    models[1] = models[0]._replace(lexicon=models[0].lexicon._replace(is_small=True))
    df = make_documents_df(
        spread_spark,
        [*(row[:2] for row in make_labelled_rows(2, 60)), *edge_case_rows()],
    )
    joined, broadcast = (
        toxicity.score_toxicity(df, model).collect() for model in models
    )
    assert (
        sort_rows(joined) == sort_rows(broadcast)
        and sum(row.score >= 0.3 for row in joined) == 10
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    viral_text = insert_insults(rng, prose(rng, 200))
    near_duplicates = [
        (1000 + i, make_near_duplicate(rng, viral_text), 1) for i in range(300)
    ]
    edge_cases = [
        (*row, label) for row, label in zip(edge_case_rows(), [0, 1, None] * 5)
    ]
    return fit(spark, make_labelled_rows(1, 600) + near_duplicates + edge_cases)


def test_classifies_held_out_texts(spark, model):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, make_labelled_rows(2, 600), ", toxic int"), model
    )
    assert scored_df.filter("(score >= 0.3) != (toxic = 1)").count() <= 3


def test_near_duplicates_do_not_inflate_clean_word_scores(model):
    high_scoring_terms = {
        word for word, score in extract_lexicon(model).items() if score > 4
    }
    assert high_scoring_terms == {*INSULTS, *(f"{word[:5]}*" for word in INSULTS)}


def test_finds_all_passages_with_correct_character_offsets(spark, model):
    filler = "üß " * 20_000
    first = "GROBNIK, du «Dwèzel"
    second = "vexwit and snarfle"
    text = f"İ😀 {first}» {filler}{second}. {filler}"
    df = make_documents_df(spark, [(1, "é" * 9), (2, text)]).coalesce(1)
    row = toxicity.score_toxicity(df, model).filter("doc_id = 2").first()
    assert [text[p.start : p.start + p.length] for p in row.passages] == [first, second]
    assert row.score > 0.5


def test_maximal_segments_match_brute_force():
    def brute_force(scores: list[float], start: int, stop: int) -> list[tuple]:
        spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
        a, b = max(
            spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
        )
        if sum(scores[a:b]) <= 0:
            return []
        best = (a, b - 1, sum(scores[a:b]))
        return [*brute_force(scores, start, a), best, *brute_force(scores, b, stop)]

    rng = random.Random(3)
    for _ in range(300):
        scores = [
            rng.choice([-1, -1, -1, -1, -1, 0.5, 2, 3])
            for _ in range(rng.randrange(40))
        ]
        positions = [i for i, score in enumerate(scores) if score > 0]
        segments = toxicity.find_maximal_segments(
            positions, [scores[i] for i in positions], -1
        )
        assert segments == brute_force(scores, 0, len(scores))


def test_scores_edge_case_rows(spark, model):
    rows = edge_case_rows() + [(1, "grobnik " * 100_000)]
    results = toxicity.score_toxicity(make_documents_df(spark, rows), model).collect()
    assert sort_rows(row[:2] for row in results) == sort_rows(rows)
    assert all(0 <= row.score <= 1 for row in results)
    assert [row.doc_id for row in results if row.score >= 0.3] == [1]


def test_respects_max_examples(spark):
    assert not extract_lexicon(fit(spark, make_labelled_rows(1, 600), max_examples=4))


@pytest.mark.parametrize("rows", [[], [(1, "grobnik", 1)], [(1, None, 0), (2, "", 1)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, rows):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, rows, ", toxic int"), fit(spark, rows)
    )
    assert [row.score < 0.3 and not row.passages for row in scored_df.collect()] == [
        True
    ] * len(rows)
