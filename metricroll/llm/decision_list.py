"""Learn an ordered list of threshold rules by sequential covering, using only DataFrame operations.

As in RIPPER, a rule is grown on two thirds of the examples, one condition at a time by FOIL information gain, and
pruned on the other third. The examples it covers are then removed, and the next rule is learned from the rest.
Each step is a single aggregation that returns a small histogram; examples are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df

# Each histogram bin spans about 4% of its value. Thresholds are midpoints between the values of adjacent bins.
BINS_PER_DOUBLING = 16
# Approximate description length of a feature, direction and threshold. A rule's gain must cover its conditions' cost.
BITS_PER_CONDITION = 10


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``. False for nulls."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        """Return the condition as a boolean column expression."""
        value = F.col(self.feature)
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self) -> Column:
        """Return the rule as a boolean column expression."""
        result = F.lit(True)
        for condition in self.conditions:
            result &= condition.holds()
        return result


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that match the rows whose boolean ``target`` is true. Rows with a null target are ignored.

    Learning stops at the first rule that, on the uncovered rows, has precision below ``min_precision``, is mostly
    wrong on the pruning set, covers under 0.1% of all positives, or gains fewer bits than its description length.
    Random labels therefore produce no rules.
    """
    feature_cols = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in features
    ]
    df = examples.filter(F.col(target).isNotNull()).select(
        *feature_cols, F.col(target).alias("_target")
    )
    df = checkpoint_df(
        df.withColumn("_prunes", F.pmod(F.xxhash64(*features), F.lit(3)) == 0).hint(
            "rebalance"
        )
    )
    n_rows, n_positives = df.agg(F.count("*"), F.count_if("_target")).first()
    min_support = n_positives // 1000 + 1

    rules: list[Rule] = []
    while (
        n_positives >= min_support
        and (grown_rule := _grow_rule(df.filter("NOT _prunes"), features)).conditions
    ):
        rule, counts = _prune_rule(grown_rule, df)
        precision = counts.hits / (counts.hits + counts.misses)
        has_enough_gain = counts.hits * math.log2(
            precision * n_rows / n_positives
        ) >= BITS_PER_CONDITION * len(rule.conditions)
        if (
            not has_enough_gain
            or precision < min_precision
            or counts.hits < min_support
        ):
            break
        if counts.pruning_misses > counts.pruning_hits:
            break
        rules.append(rule)
        df = df.filter(~rule.holds())
        n_rows = n_rows - counts.hits - counts.misses
        n_positives = n_positives - counts.hits
    return rules


def _grow_rule(df: DataFrame, features: Sequence[str]) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no negatives or no condition has positive gain."""
    rule = Rule()
    while splits := list(
        _candidate_splits(_build_feature_histogram(df.filter(rule.holds()), features))
    ):
        _, false_pos, condition = max(splits, key=lambda split: split[0])
        rule = Rule((*rule.conditions, condition))
        if false_pos == 0:
            break
    return rule


def _build_feature_histogram(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return each feature's sorted bins with min, max, and positive and negative counts. Nulls get their own bin."""
    value = F.col("_value")
    bins_df = (
        df.unpivot("_target", list(features), "feature", "_value")
        .groupBy(
            "feature",
            F.signum(value),
            F.floor(F.log2(F.abs(value)) * BINS_PER_DOUBLING),
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count_if("_target").alias("hits"),
            F.count_if(~F.col("_target")).alias("misses"),
        )
    )
    return sorted(bins_df.collect(), key=lambda row: (row.feature, row.low or 0))


def _candidate_splits(
    histogram: list[Row],
) -> Iterator[tuple[tuple[float, float], int, Condition]]:
    """Yield the score, false positive count and condition of each positive-gain split. A wider margin breaks ties."""
    for feature, group in groupby(histogram, lambda row: row.feature):
        bins = list(group)
        base_precision = sum(row.hits for row in bins) / sum(
            row.hits + row.misses for row in bins
        )
        bins = [row for row in bins if row.low is not None]
        for above, ordered_bins in ((False, bins), (True, bins[::-1])):
            true_pos = false_pos = 0
            for current_bin, next_bin in zip(ordered_bins, ordered_bins[1:]):
                true_pos = true_pos + current_bin.hits
                false_pos = false_pos + current_bin.misses
                low, high = (
                    (next_bin.high, current_bin.low)
                    if above
                    else (current_bin.high, next_bin.low)
                )
                if (
                    true_pos / (true_pos + false_pos) > base_precision
                    and low <= (midpoint := (low + high) / 2) < high
                ):
                    gain = true_pos * math.log2(
                        true_pos / (true_pos + false_pos) / base_precision
                    )
                    yield (
                        gain,
                        (high - low) / (abs(high) + abs(low)),
                    ), false_pos, Condition(feature, above, midpoint)


def _prune_rule(grown_rule: Rule, df: DataFrame) -> tuple[Rule, Row]:
    """Return the rule prefix that scores best on the pruning set, with its counts. The shortest wins a full tie."""
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    target = F.col("_target")
    in_prune_set = F.col("_prunes")
    filters = {
        "hits": target,
        "misses": ~target,
        "pruning_hits": in_prune_set & target,
        "pruning_misses": in_prune_set & ~target,
    }

    def count_matches(rule: Rule) -> Column:
        return F.struct(
            *(
                F.count_if(rule.holds() & predicate).alias(name)
                for name, predicate in filters.items()
            )
        )

    def score_candidate(candidate: tuple[Rule, Row]) -> tuple[float, int]:
        _, counts = candidate
        n_covered = counts.pruning_hits + counts.pruning_misses
        return (counts.pruning_hits - counts.pruning_misses) / (
            n_covered + 2
        ), counts.hits - counts.misses

    return max(
        zip(prefixes, df.agg(*map(count_matches, prefixes)).first()),
        key=score_candidate,
    )
