"""Rule-based quality filtering with weak supervision, using only built-in Spark functions.

Each rule votes to keep or reject a document, or abstains. Expectation-maximisation uses the agreement between
rules to estimate each rule's accuracy on good and bad documents without labels (Dawid and Skene, 1979). Documents
are then classified by their posterior probability of being good rather than by any single vote.

Spark computes the text metrics once and counts the vote patterns across the corpus. Fitting needs only these
counts, and there are at most ``3 ** len(rules)`` distinct patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    join_on_key,
    keep,
    to_keyed_rows,
    evaluate_once,
    from_keyed_rows,
    words,
)

KEEP, ABSTAIN, REJECT = 1, 0, -1
MAX_RULES = 12
REPEAT_WINDOW = 5
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Text is mostly runs of lowercase words, so collapsing each run to one letter leaves much less to scan.
LOWERCASE_RUN_PATTERN = r"\p{Ll}[\p{Ll} ]*\p{Ll}"
# Metrics that count regex matches in the collapsed text. Java's \s is ASCII whitespace, as in word splitting.
COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_capitals": r"\p{Lu}",
    "n_sentences": r"[.!?。！？।؟](?![\p{Ll}\p{Lu}\p{N}.!?])",
    "n_mark_runs": r"([!?#*$%&|<>=~_])\1++",
    "n_lone_marks": r"\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule with reject and keep SQL predicates over the text metrics. Abstains if neither matches."""

    name: str
    reject: str
    keep: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.reject), REJECT)
            .when(F.expr(self.keep), KEEP)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 10", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        "word_chars BETWEEN 4.5 * n_words AND 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 2 + 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.07 * word_chars",
    ),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "sentences",
        "n_words > 30 + 150 * n_sentences",
        "n_words BETWEEN 4 * n_sentences AND 40 * n_sentences",
    ),
    Rule(
        "decoration",
        "n_mark_runs + n_lone_marks > 2 + 0.2 * n_words",
        "n_mark_runs + n_lone_marks < 0.03 * n_words",
    ),
    Rule("menu", "n_lone_marks > 2 + 0.15 * n_words", "n_lone_marks < 0.03 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.85)",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_dup_lines = 0 AND n_lines > 1",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.02 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the fraction of good documents and each rule's accuracy on good and bad documents."""

    share_good: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def prior(cls, n_rules: int) -> LabelModel:
        """Return the prior: a rule rarely rejects good documents, but checks one defect and so misses many bad ones."""
        return cls(0.8, (0.99,) * n_rules, (0.4,) * n_rules)

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        max_steps: int = 200,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the document count of each vote pattern.

        The prior is weighted at about 1% of the corpus. Without it, a corpus with no bad documents would still
        be split into two classes on some irrelevant difference.
        """
        model = prior = cls.prior(n_rules)
        n_docs = sum(pattern_counts.values())
        prior_weight = 10 + n_docs / 100

        def estimate_rate(successes: float, total: float, prior_rate: float) -> float:
            return (successes + prior_weight * prior_rate) / (total + prior_weight)

        def estimate_accuracies(
            counts: list[float], correct_vote: int, prior_rates: tuple[float, ...]
        ) -> tuple[float, ...]:
            return tuple(
                estimate_rate(
                    math.fsum(
                        count
                        for votes, count in zip(pattern_counts, counts)
                        if votes[rule_idx] == correct_vote
                    ),
                    math.fsum(
                        count
                        for votes, count in zip(pattern_counts, counts)
                        if votes[rule_idx] != ABSTAIN
                    ),
                    prior_rate,
                )
                for rule_idx, prior_rate in enumerate(prior_rates)
            )

        for _ in range(max_steps):
            expected_good = [
                count * model.probability(votes)
                for votes, count in pattern_counts.items()
            ]
            expected_bad = [
                count - n_good
                for count, n_good in zip(pattern_counts.values(), expected_good)
            ]
            previous, model = model, cls(
                estimate_rate(math.fsum(expected_good), n_docs, prior.share_good),
                estimate_accuracies(expected_good, KEEP, prior.right_on_good),
                estimate_accuracies(expected_bad, REJECT, prior.right_on_bad),
            )
            if (
                math.dist(
                    previous.right_on_good + previous.right_on_bad,
                    model.right_on_good + model.right_on_bad,
                )
                < 1e-7
            ):
                break
        return model

    def evidence(self, rule_idx: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds that a document is good."""
        sensitivity = self.right_on_good[rule_idx]
        specificity = self.right_on_bad[rule_idx]
        return (
            0.0
            if vote == ABSTAIN
            else math.log(
                sensitivity / (1 - specificity)
                if vote == KEEP
                else (1 - sensitivity) / specificity
            )
        )

    def probability(self, votes: Sequence[int]) -> float:
        evidence = sum(
            self.evidence(rule_idx, vote) for rule_idx, vote in enumerate(votes)
        )
        return self.share_good / (
            self.share_good + (1 - self.share_good) * math.exp(-evidence)
        )

    def posterior(self, votes: Column) -> Column:
        """Compute ``probability`` as a Spark expression over an array column of votes."""
        evidence = sum(
            F.lit([self.evidence(rule_idx, vote) for vote in (REJECT, ABSTAIN, KEEP)])[
                votes[rule_idx] - REJECT
            ]
            for rule_idx in range(len(self.right_on_good))
        )
        return self.share_good / (
            self.share_good + (1 - self.share_good) * F.exp(-evidence)
        )


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``base_failed``, ``kept``, ``probability`` and ``rejected_by``.

    A document always fails if it has fewer than 10 words (including null and empty text) or more than 20% of its
    words are in 5-grams repeated within it. Otherwise it is kept if its probability is at least ``threshold``.
    Duplicate rows and rows with a null ``doc_id`` are assessed normally, and other columns are ignored.
    """
    return _apply_rules(to_keyed_rows(docs), rules, threshold).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    rows = to_keyed_rows(docs)
    return from_keyed_rows(
        join_on_key(
            rows, _apply_rules(rows, rules, threshold).filter("NOT kept"), "left_anti"
        )
    )


def _apply_rules(rows: DataFrame, rules: Sequence[Rule], threshold: float) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules, so that their patterns of votes fit into memory."
        )
    metrics = keep(_compute_metrics(rows))
    with_votes = metrics.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = LabelModel.fit(
        {tuple(votes): n for votes, n in with_votes.groupBy("votes").count().collect()},
        len(rules),
    )
    probability = model.posterior(F.col("votes"))
    rule_names = F.lit([rule.name for rule in rules])
    return with_votes.select(
        *metrics.columns,
        F.expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        (~F.expr(BASE_FAILURE_CONDITION) & (probability >= threshold)).alias("kept"),
        probability.alias("probability"),
        F.concat_ws(
            ",", F.filter(rule_names, lambda _, i: F.col("votes")[i] == REJECT)
        ).alias("rejected_by"),
    )


def _compute_metrics(rows: DataFrame) -> DataFrame:
    texts = rows.select(
        "key", "row.doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    split_texts = texts.withColumns(
        {
            "words": words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "rest": F.regexp_replace("text", LOWERCASE_RUN_PATTERN, "a"),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    } | {
        name: F.regexp_count("rest", F.lit(pattern))
        for name, pattern in COUNT_PATTERNS.items()
    }
    return split_texts.select(
        "key",
        "doc_id",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated n-grams. Skips the sort in the common case that all hashes are distinct."""
    starts = F.sequence(F.lit(0), F.size(word_array) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [word_array[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                F.get(sorted_ngrams, i - 1)["phrase"],
                F.get(sorted_ngrams, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = F.transform(
            duplicate_starts, lambda start, i: start - F.get(duplicate_starts, i - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(F.size(word_array) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(word_array) - REPEAT_WINDOW, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
