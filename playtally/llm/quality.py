"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Two base rules are fixed. For the others, every combination of cutoffs is a hypothesis, tested per
stratum on labelled documents with an exact binomial test. A weighted Bonferroni correction controls
the family-wise error rate, so any combination that passes may be chosen (Angelopoulos et al., "Learn
then test", 2021). The candidate cutoffs are fixed in advance, so all labels serve as holdout data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arrays import array_sum, let
from playtally.functions.statistics import binomial_lower_tail
from playtally.llm.documents import (
    WORD_PATTERN,
    nest_rows,
    row_key,
    text_or_empty,
    unnest_rows,
    split_words,
)
from playtally.operators.skew import LookupTable
from playtally.storage.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ratio of two signals exceeds a cutoff. `cutoffs` are ordered from lenient to strict."""

    name: str
    numerator: str
    denominator: str
    cutoffs: Sequence[float]

    def exceeds(self, cutoff: Column | float) -> Column:
        """Return whether the ratio exceeds `cutoff`; false if the cutoff is null or the ratio is undefined."""
        return F.coalesce(
            F.try_divide(self.numerator, self.denominator) > cutoff, F.lit(False)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", (1.0, 0.3, 0.1, 0.03)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.7, 0.5, 0.3)),
    Rule("non_letters", "n_non_letters", "word_chars", (0.6, 0.45, 0.3, 0.2)),
    Rule("long_words", "word_chars", "n_words", (15.0, 10.0, 8.0)),
    Rule("short_words", "n_words", "word_chars", (1 / 2, 1 / 3, 1 / 4)),
)


@dataclass(frozen=True)
class RiskPolicy:
    """The false rejection bound that `rules` must meet on good documents that pass the base rules.

    With probability `confidence`, the false rejection rate is at most `max_false_rejection` in all
    strata simultaneously. Each value of the column `stratum`, including null, is a stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Sequence[Rule] = RULES


def _words_in_repeated_windows(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda pos, i: F.least(
                    pos - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def find_repeated_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(entries, i - 1).window) | (
                entry.window == F.get(entries, i + 1).window
            )

        return F.sort_array(F.filter(entries, is_duplicate).start)

    def count_repeated_words(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        n_covered = let(
            let(F.sort_array(indexed), find_repeated_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_covered
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(windows, count_repeated_words)
    ).otherwise(0)


def quality_signals(text: Column) -> Column:
    """Return a struct of counts computed over the full text, which must not be null.

    `word_chars` counts code points in words, and `n_lines` counts lines containing a word.
    `n_dup_lines` counts those lines that duplicate an earlier one. `n_repeat_words` counts words in
    any eight-word window that occurs more than once, including its first occurrence.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in signals.items()]
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_signals(words, lines)),
    )


def measure(docs: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Return doc_id, `key`, `stratum`, the `quality_signals` fields and base_failed for each document."""
    signals = docs.select(
        "doc_id",
        row_key("text", policy.stratum).alias("key"),
        # Wrap the stratum in a struct for null-safe equality.
        F.struct(F.col(policy.stratum).alias("value")).alias("stratum"),
        F.inline(F.array(quality_signals(text_or_empty()))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _holdout_outcomes(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the good and bad texts kept per stratum and combination of cutoff levels. Level 0 disables a rule."""
    binary_labels = labels.filter(F.isnotnull("quality")).select(
        "doc_id", (F.col("quality") > 0).alias("is_good")
    )
    max_levels = {
        rule.name: sum((~rule.exceeds(cutoff)).cast("int") for cutoff in rule.cutoffs)
        for rule in rules
    }
    labelled = (
        signals.filter(~F.col("base_failed"))
        .withColumns(max_levels)
        .join(binary_labels, "doc_id")
    )
    # Deduplicate by content, since copies of a text are not independent trials.
    texts = labelled.groupBy("stratum", "key.content", *max_levels).agg(
        F.max("is_good").alias("is_good")
    )
    counts = texts.groupBy("stratum", *max_levels).agg(
        F.count_if("is_good").alias("good"), F.count("*").alias("texts")
    )
    for name in max_levels:
        counts = counts.withColumn(name, F.explode(F.sequence(F.lit(0), name)))
    return counts.groupBy("stratum", *max_levels).agg(
        F.sum("good").alias("good_kept"),
        F.sum(F.col("texts") - F.col("good")).alias("bad_kept"),
    )


def calibrate(
    signals: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Select the rule cutoffs for each stratum.

    Returns `cutoffs` by rule (null for a disabled rule), n_good, good_rejected, bad_kept and p_value.
    Among the combinations that pass the test, the one with the fewest errors on the labels is chosen,
    with ties going to the most lenient. Strata with too few good labels for any to pass are omitted.
    """
    rules = policy.rules
    levels = [F.col(rule.name) for rule in policy.rules]
    outcomes = materialize(
        _holdout_outcomes(signals, labels, rules), "holdout-outcomes"
    )
    outcomes = outcomes.withColumn(
        "n_good", F.max("good_kept").over(Window.partitionBy("stratum"))
    )
    outcomes = outcomes.withColumn(
        "good_rejected", F.col("n_good") - F.col("good_kept")
    )
    tested = outcomes.withColumn(
        "p_value",
        binomial_lower_tail("good_rejected", "n_good", policy.max_false_rejection),
    )

    # The Bonferroni weights sum to 1 within each stratum and favour combinations with fewer rules enabled.
    weight = math.prod(
        F.when(F.col(rule.name) == 0, 0.5).otherwise(0.5 / len(rule.cutoffs))
        for rule in rules
    )
    n_strata = outcomes.select(F.count_distinct("stratum")).scalar()
    passing = tested.filter(
        F.col("p_value") * n_strata <= (1 - policy.confidence) * weight
    )

    cutoffs = F.struct(
        *[
            F.get(F.lit(list(rule.cutoffs)), F.col(rule.name) - 1).alias(rule.name)
            for rule in rules
        ]
    )
    choice = F.struct(
        cutoffs.alias("cutoffs"), "n_good", "good_rejected", "bad_kept", "p_value"
    )
    sort_key = F.struct(
        F.col("good_rejected") + F.col("bad_kept"), sum(levels), *levels
    )
    return (
        passing.groupBy("stratum")
        .agg(F.min_by(choice, sort_key).alias("choice"))
        .select("stratum", "choice.*")
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    signals = materialize(measure(docs, policy), "quality-signals")
    cutoffs = LookupTable(
        calibrate(signals, labels, policy).select("stratum", "cutoffs"), ["stratum"]
    )
    failed = [
        F.when(rule.exceeds(F.col("cutoffs")[rule.name]), rule.name)
        for rule in policy.rules
    ]
    results = cutoffs.attach(signals, spread_by="key", how="left").withColumn(
        "failed_rules", F.concat_ws(",", *failed)
    )
    is_kept = ~F.col("base_failed") & (F.col("failed_rules") == "")
    is_calibrated = F.isnotnull("cutoffs").alias("calibrated")
    return results.select(
        *signals.drop("stratum").columns,
        is_kept.alias("kept"),
        "failed_rules",
        is_calibrated,
    )


def assess_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return doc_id, the `quality_signals` fields, base_failed, kept, failed_rules and calibrated for each document.

    A document fails the base rules if it has fewer than 20 words (including null or empty text), or
    if over 30% of its words are repeats. Otherwise it is kept unless it exceeds a cutoff for its
    stratum; a ratio equal to the cutoff passes. If a stratum is not `calibrated`, only the base rules apply.

    `labels` has a doc_id and a `quality` that is positive for good documents. Null labels are
    ignored. A text with multiple labels is counted once, and is good if any label is positive.
    """
    return _apply_quality_rules(docs, labels, policy).drop("key")


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    rejected = (
        _apply_quality_rules(docs, labels, policy).filter(~F.col("kept")).select("key")
    )
    return unnest_rows(
        nest_rows(docs, key=row_key("text", policy.stratum)).join(
            rejected, "key", "left_anti"
        )
    )
