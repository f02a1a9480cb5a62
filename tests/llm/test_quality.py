"""Test text metrics against a Python reference, and weak supervision against ground truth."""

import math
import random
import re
from collections import Counter

import pytest

from creatorloom.llm import quality
from creatorloom.llm.quality import QualityModel, Rule, fit_quality, score_quality
from creatorloom.llm.text_measures import TEXT_METRICS, add_text_metrics
from creatorloom.operators.staging import staged
from tests.llm.prose import sort_rows, make_documents_df, edge_case_rows, prose
from tests.support.tables import final_plan

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def article(rng: random.Random, language: str = "aa") -> str:
    lines = range(rng.randint(6, 20))
    return "\n".join(
        f"{prose(rng, rng.randint(9, 20), language).capitalize()}." for _ in lines
    )


# Transformations that turn clean text into low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: re.sub("[a-z]", lambda match: str(ord(match[0]) % 10), text),
)


def fit_and_score(spark, texts: list[str]) -> list:
    metrics_df = add_text_metrics(make_documents_df(spark, list(enumerate(texts))))
    metrics_df = staged(metrics_df.select("doc_id", *TEXT_METRICS))
    return sorted(score_quality(metrics_df, fit_quality(metrics_df)).collect())


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#&|",
        "<b>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", "a b c\na b c\n\n \n \na b c "]),
        *edge_case_rows(),
    ]
    result_df = add_text_metrics(make_documents_df(spark, rows)).select(
        "doc_id", *BASE_METRICS
    )
    assert sort_rows(result_df) == sort_rows(
        (id_, *reference_metrics(text)) for id_, text in rows
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    text = " ".join(map(str, range(300_000))) + " 7 8 9"
    assert (
        add_text_metrics(make_documents_df(spark, [(1, text)])).first().n_repeat_words
        == 6
    )


def test_computes_extended_metrics(spark):
    text = "Élan, 12 -- vital!\r\nsays “so” \n\nno end \x01\n3.5"
    row = add_text_metrics(make_documents_df(spark, [(1, text)])).first()
    assert (row.n_lines, row.n_ended_lines, row.n_letters, row.n_capitals) == (
        4,
        2,
        20,
        1,
    )
    assert (row.n_exclamations, row.n_broken, row.n_letterless_words) == (1, 1, 4)
    assert row["_result"] == row["a.b"] == "own"


def test_metrics_and_scoring_use_no_python_udf_or_shuffle(spark, sample_dir):
    metrics_df = add_text_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = final_plan(
        score_quality(metrics_df, fit_quality(metrics_df.limit(0))).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    # Each text is tokenized once, then sorted once by hash and once by phrase.
    assert (plan.count("array_remove"), plan.count("sort_array")) == (1, 2)


def reference_fit(
    pattern_counts: Counter, prior: QualityModel, rounds: int
) -> list[tuple]:
    """Estimate each class's proportion and per-rule rejection rates with EM.

    A vote is True (good), False (bad) or None (abstain).
    """
    classes, prior_weight = list(prior.classes), 20 + 0.05 * pattern_counts.total()
    for _ in range(rounds):
        class_counts = [Counter() for _ in classes]
        for votes, count in pattern_counts.items():
            rule_votes = [
                (rule, vote) for rule, vote in enumerate(votes) if vote is not None
            ]
            joint_probs = [
                share
                * math.prod(
                    1 - rates[rule] if vote else rates[rule]
                    for rule, vote in rule_votes
                )
                for share, rates in classes
            ]
            for counts, prob in zip(class_counts, joint_probs):
                counts.update(
                    dict.fromkeys([*rule_votes, "all"], count * prob / sum(joint_probs))
                )
        classes = []
        for counts, (share, prior_rates) in zip(class_counts, prior.classes):
            rates = [
                (counts[rule, False] + prior_rate * share * prior_weight)
                / (counts[rule, False] + counts[rule, True] + share * prior_weight)
                for rule, prior_rate in enumerate(prior_rates)
            ]
            rates = list(map(max, rates, classes[0][1] if classes else rates))
            classes.append(
                (
                    (counts["all"] + share * prior_weight)
                    / (pattern_counts.total() + prior_weight),
                    rates,
                )
            )
    return classes


def test_fit_recovers_accuracies_without_labels_and_matches_reference_em(spark):
    rng = random.Random(2)
    true_accuracies = [(0.98, 0.9), (0.9, 0.8), (0.95, 0.5), (0.7, 0.7), (0.99, 0.3)]

    def sample_votes(is_good: bool) -> list:
        outcomes = (
            rng.random() < (acc_good if is_good else acc_bad)
            for acc_good, acc_bad in true_accuracies
        )
        return [
            is_good == is_correct if rng.random() < 0.8 else None
            for is_correct in outcomes
        ]

    vote_matrix = [sample_votes(rng.random() < 0.7) for _ in range(20_000)]
    rules = [
        Rule(f"rule{i}", f"NOT says[{i}]", f"says[{i}]")
        for i in range(len(true_accuracies))
    ]
    votes_df = spark.createDataFrame(
        enumerate(vote_matrix), "text_hash long, says array<boolean>"
    )
    unbiased = fit_quality(votes_df, rules, prior_share=0)
    assert unbiased.classes[0].share == pytest.approx(0.7, abs=0.03)
    assert sum(unbiased.accuracies().values(), ()) == pytest.approx(
        sum(true_accuracies, ()), abs=0.05
    )
    model = fit_quality(votes_df, rules, max_rounds=5, tolerance=0)
    expected = reference_fit(
        Counter(map(tuple, vote_matrix)), QualityModel.prior(rules), rounds=5
    )
    for actual, (share, rates) in zip(model.classes, expected, strict=True):
        assert [actual.share, *actual.objections] == pytest.approx([share, *rates])


def test_drops_corrupted_text_but_keeps_single_rule_failures_and_duplicates(spark):
    rng = random.Random(3)
    clean = [article(rng, language) for language in ["aa", "bb", "cc"] * 80]
    unpunctuated = [article(rng).replace(".", "") for _ in range(10)]
    corrupted = [corrupt(article(rng)) for corrupt in TEXT_CORRUPTIONS * 10]
    good = [*clean, *unpunctuated, *unpunctuated[:1] * 150]
    rows = fit_and_score(spark, good + corrupted)
    assert [row.kept for row in rows] == [True] * len(good) + [False] * len(corrupted)
    assert rows[len(clean)].objections == ["unended_lines"]
    assert not any(row.base_failed for row in rows)


def test_homogeneous_corpus_is_classified_uniformly(spark):
    rng = random.Random(4)
    texts = [article(rng, language) for language in ["aa", "bb"] * 50]
    assert all(row.kept for row in fit_and_score(spark, texts))
    assert not any(
        row.kept
        for row in fit_and_score(spark, [TEXT_CORRUPTIONS[1](text) for text in texts])
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    metrics_df = add_text_metrics(make_documents_df(spark, edge_case_rows()))
    model = fit_quality(metrics_df.limit(0))
    assert model.classes[0] == (0.8, (0.05,) * len(quality.RULES))
    assert score_quality(metrics_df.limit(0), model).collect() == []
    rows = score_quality(metrics_df, fit_quality(metrics_df)).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(edge_case_rows())
    assert all(0 <= row.quality <= 1 and row.kept != row.base_failed for row in rows)
    assert [row.doc_id for row in rows if row.kept] == [9008]


def test_rule_report_counts_failures_and_overrides(spark):
    rng = random.Random(5)
    unpunctuated = [article(rng).replace(".", "") for _ in range(5)]
    texts = [
        *(article(rng) for _ in range(120)),
        *unpunctuated,
        *(corrupt(article(rng)) for corrupt in TEXT_CORRUPTIONS),
    ]
    metrics_df = staged(
        add_text_metrics(
            make_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
        )
    )
    model = fit_quality(metrics_df)
    scored_docs = score_quality(metrics_df, model).collect()
    report = {row.rule: row for row in quality.rule_report(metrics_df, model).collect()}
    assert {name: row[-2:] for name, row in report.items()} == model.accuracies()
    for name, row in report.items():
        flagged_docs = [doc for doc in scored_docs if name in doc.objections]
        assert row.objected == len(flagged_docs)
        assert row.objected_alone == sum(
            doc.objections == [name] for doc in flagged_docs
        )
        assert row.overruled == sum(doc.kept for doc in flagged_docs)
    assert report["broken_characters"].voted >= len(texts)
    assert report["unended_lines"].overruled >= len(unpunctuated)
    assert quality.rule_report(metrics_df.limit(0), model).collect() == []
