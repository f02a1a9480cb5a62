"""Score document quality with weak supervision, using only DataFrame functions.

Each rule votes that a text is good or bad, or abstains. There are no ground-truth labels, but
accurate rules flag the same texts, whereas false positives occur in isolation. Expectation-
maximisation (EM) can therefore estimate the accuracies (Dawid and Skene, 1979). A text is scored by
its probability of being good, so a single bad vote doesn't necessarily remove it.

There are several types of junk, and each rule detects only some. With a single junk class, the type
detected by the most rules would dominate it and the others would be classified as good. The model
therefore has one good class and several junk classes, one initialised from each rule, and every
rule has a separate accuracy per class.

Fitting operates on counts of distinct vote patterns. The number of patterns is bounded by the
rules, not by corpus size, and only per-class, per-rule sums are collected to the driver.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorloom.functions.expressions import apply_sql, let_sql
from creatorloom.operators.staging import staged, staging_scope

BAD, ABSTAIN, GOOD = 0, 1, 2


class Rule(NamedTuple):
    """Two SQL predicates on a text's metrics. If neither holds, the rule abstains."""

    name: str
    is_bad: str
    is_good: str


def _max_ratio_rule(
    name: str, numerator: str, denominator: str, good: float, bad: float
) -> Rule:
    """Build a rule that votes good for ratios up to ``good`` and bad for ratios above ``bad``."""
    ratio = f"try_divide({numerator}, {denominator})"
    return Rule(name, f"{ratio} > {bad}", f"{ratio} <= {good}")


# The thresholds for bad texts mostly follow Rae et al. (2021) and Penedo et al. (2024).
RULES = (
    _max_ratio_rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    _max_ratio_rule(
        "non_letters", "word_chars - n_letters", "word_chars", good=0.15, bad=0.25
    ),
    _max_ratio_rule(
        "letterless_words", "n_letterless_words", "n_words", good=0.08, bad=0.2
    ),
    _max_ratio_rule("capitals", "n_capitals", "n_letters", good=0.15, bad=0.4),
    _max_ratio_rule("exclamations", "n_exclamations", "n_words", good=0.02, bad=0.1),
    _max_ratio_rule("broken_characters", "n_broken", "word_chars", good=0, bad=0.01),
    _max_ratio_rule(
        "repeated_lines", "n_dup_lines", "nullif(n_lines, 1)", good=0.1, bad=0.3
    ),
    _max_ratio_rule(
        "repeated_phrases", "n_repeat_words", "n_words", good=0.15, bad=0.35
    ),
    _max_ratio_rule(
        "unended_lines",
        "n_lines - n_ended_lines",
        "nullif(n_lines, 1)",
        good=0.5,
        bad=0.88,
    ),
    Rule(
        "word_length",
        is_bad="try_divide(word_chars, n_words) NOT BETWEEN 3 AND 10",
        is_good="try_divide(word_chars, n_words) BETWEEN 4 AND 8",
    ),
)

# Texts that are too short to score or mostly repetition are rejected regardless of the votes.
BASELINE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Priors: the fraction of good texts, and a rule's accuracy on good texts, on its own junk class
# and on the other junk classes.
_GOOD_SHARE = 0.8
_ON_GOOD = 0.95
_ON_OWN_JUNK = 0.9
_ON_OTHER_JUNK = 0.3
_PRIOR_SAMPLE_SIZE = 20


class TextClass(NamedTuple):
    """A latent class's ``share`` of all texts, and each rule's bad-vote rate when not abstaining."""

    share: float
    objections: tuple[float, ...]


class QualityModel(NamedTuple):
    """Latent class model. ``classes`` holds the good class first, followed by the junk classes."""

    rules: tuple[Rule, ...]
    classes: tuple[TextClass, ...]

    @classmethod
    def prior(cls, rules: Sequence[Rule]) -> "QualityModel":
        junk_classes = (
            TextClass(
                (1 - _GOOD_SHARE) / len(rules),
                tuple(
                    _ON_OWN_JUNK if rule is seed_rule else _ON_OTHER_JUNK
                    for rule in rules
                ),
            )
            for seed_rule in rules
        )
        return cls(
            tuple(rules),
            (TextClass(_GOOD_SHARE, (1 - _ON_GOOD,) * len(rules)), *junk_classes),
        )

    def accuracies(self) -> dict[str, tuple[float, float]]:
        """Return each rule's accuracy on good texts and across all junk classes."""
        good_class, *junk_classes = self.classes
        return {
            rule.name: (
                1 - good_class.objections[rule_idx],
                sum(junk.share * junk.objections[rule_idx] for junk in junk_classes)
                / (1 - good_class.share),
            )
            for rule_idx, rule in enumerate(self.rules)
        }

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability of each class given a text's votes."""
        class_params = [
            {
                "share": text_class.share,
                "chances": [[rate, 1, 1 - rate] for rate in text_class.objections],
            }
            for text_class in self.classes
        ]
        schema = "array<struct<share: double, chances: array<array<double>>>>"
        joint_sql = f"""transform(from_json('{json.dumps(class_params)}', '{schema}'), own -> aggregate(
            zip_with(own.chances, votes, (chances, vote) -> chances[vote]),
            own.share,
            (product, chance) -> product * chance))"""
        total_sql = "aggregate(joint, 0D, (total, own) -> total + own)"
        posterior_sql = let_sql(
            "total", total_sql, "transform(joint, own -> own / total)"
        )
        return apply_sql(
            f"votes -> {let_sql('joint', joint_sql, posterior_sql)}", votes
        )


def rule_votes(rules: Sequence[Rule]) -> Column:
    """Return an array of each rule's vote on a text's metrics: ``BAD``, ``ABSTAIN`` or ``GOOD``."""
    cases = (
        f"CASE WHEN {rule.is_bad} THEN {BAD} WHEN {rule.is_good} THEN {GOOD} ELSE {ABSTAIN} END"
        for rule in rules
    )
    return F.expr(f"array({', '.join(cases)})")


@staging_scope()
def fit_quality(
    measured: DataFrame,
    rules: Sequence[Rule] = RULES,
    prior_share: float = 0.05,
    max_rounds: int = 100,
    tolerance: float = 2e-4,
) -> QualityModel:
    """Estimate the rules' accuracies from their votes on the output of ``add_text_metrics``.

    The prior's effective sample size is a few texts plus ``prior_share`` of the corpus. This
    shrinks the estimates slightly towards the prior at any corpus size, but prevents a corpus
    without junk from being split on an irrelevant difference.

    Texts are deduplicated so that a heavily duplicated one can't form its own class. Iteration
    stops when the good class's parameters change by less than ``tolerance``. Empty input returns
    the prior.
    """
    text_count = F.count_distinct("text_hash").alias("texts")
    pattern_counts = staged(
        measured.groupBy(rule_votes(rules).alias("votes")).agg(text_count)
    )
    model = prior = QualityModel.prior(rules)
    for _ in range(max_rounds):
        previous = model
        model = _estimate_parameters(
            _expected_vote_counts(pattern_counts, model), prior, prior_share
        )
        good_classes = previous.classes[0], model.classes[0]
        if (
            math.dist(*((good.share, *good.objections) for good in good_classes))
            < tolerance
        ):
            break
    return model


def score_quality(
    measured: DataFrame, model: QualityModel, min_quality: float = 0.5
) -> DataFrame:
    """Add score columns to the output of ``add_text_metrics``, overwriting any of the same name.

    ``quality`` is the probability that the text is good, and ``objections`` lists the rules that
    voted bad. ``kept`` is true if ``quality`` is at least ``min_quality`` and ``base_failed`` is
    false. Null and empty texts get no votes and fail the baseline check. Duplicate rows get
    identical results, and empty input returns no rows.
    """
    failed_rules_sql = ", ".join(
        f"IF({rule.is_bad}, '{rule.name}', NULL)" for rule in model.rules
    )
    score_columns = {
        "base_failed": F.expr(BASELINE_FAILURE_CONDITION),
        "quality": model.posterior(rule_votes(model.rules))[0],
        "objections": F.expr(f"array_compact(array({failed_rules_sql}))"),
    }
    is_kept = ~F.col("base_failed") & (F.col("quality") >= min_quality)
    return measured.withColumns(score_columns).withColumn("kept", is_kept)


def rule_report(
    measured: DataFrame, model: QualityModel, min_quality: float = 0.5
) -> DataFrame:
    """Report each rule's effectiveness on the output of ``add_text_metrics``, one row per ``rule``.

    Counts the texts on which the rule ``voted``, voted bad (``objected``), cast the only bad vote
    (``objected_alone``), and voted bad although the text was kept (``overruled``). A filter that
    requires every rule to pass would drop the last group. Also includes the model's
    ``accuracy_on_good`` and ``accuracy_on_junk``. Rows are not deduplicated, and empty input
    returns no rows.
    """
    rule_names = [rule.name for rule in model.rules]
    accuracy_on_good, accuracy_on_junk = map(
        list, zip(*map(model.accuracies().get, rule_names))
    )
    scored = score_quality(measured, model, min_quality)
    pattern_counts = scored.groupBy(
        rule_votes(model.rules).alias("votes"), "kept"
    ).count()
    conditions = {
        "voted": f"vote != {ABSTAIN}",
        "objected": f"vote = {BAD}",
        "objected_alone": f"vote = {BAD} AND size(array_remove(votes, {BAD})) = size(votes) - 1",
        "overruled": f"vote = {BAD} AND kept",
    }
    return (
        pattern_counts.select("*", F.posexplode("votes").alias("place", "vote"))
        .groupBy("place")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .select(
            F.get(F.lit(rule_names), "place").alias("rule"),
            *conditions,
            F.get(F.lit(accuracy_on_good), "place").alias("accuracy_on_good"),
            F.get(F.lit(accuracy_on_junk), "place").alias("accuracy_on_junk"),
        )
    )


def _expected_vote_counts(pattern_counts: DataFrame, model: QualityModel) -> Counter:
    """E-step: compute the expected number of texts per class, rule and vote."""
    expected_counts = (
        pattern_counts.select(
            "*", F.posexplode(model.posterior(F.col("votes"))).alias("class", "chance")
        )
        .select("*", F.posexplode("votes").alias("rule", "vote"))
        .groupBy("class", "rule", "vote")
        .agg(F.expr("sum(texts * chance)"))
    )
    return Counter({row[:3]: row[3] for row in expected_counts.collect()})


def _estimate_parameters(
    expected_counts: Counter, prior: QualityModel, prior_share: float
) -> QualityModel:
    """M-step: estimate the model parameters from the expected vote counts and the prior."""

    def smoothed_rate(
        successes: float, trials: float, prior_rate: float, prior_weight: float
    ) -> float:
        # Round so that the result doesn't depend on Spark's floating-point summation order.
        return round(
            (successes + prior_rate * prior_weight) / (trials + prior_weight), 9
        )

    text_count = expected_counts.total() / len(prior.rules)
    prior_weight = _PRIOR_SAMPLE_SIZE + prior_share * text_count
    classes = []
    for class_idx, class_prior in enumerate(prior.classes):
        bad_vote_rates = []
        for rule_idx, prior_rate in enumerate(class_prior.objections):
            n_bad = expected_counts[class_idx, rule_idx, BAD]
            n_good = expected_counts[class_idx, rule_idx, GOOD]
            bad_vote_rates.append(
                smoothed_rate(
                    n_bad, n_bad + n_good, prior_rate, prior_weight * class_prior.share
                )
            )
        # A rule may miss a junk class, but a bad vote must never be evidence that a text is good.
        min_rates = classes[0].objections if classes else bad_vote_rates
        class_size = sum(
            expected_counts[class_idx, 0, vote] for vote in (BAD, ABSTAIN, GOOD)
        )
        share = smoothed_rate(class_size, text_count, class_prior.share, prior_weight)
        classes.append(TextClass(share, tuple(map(max, bad_vote_rates, min_rates))))
    return QualityModel(prior.rules, tuple(classes))
