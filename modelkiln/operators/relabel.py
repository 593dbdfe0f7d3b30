"""Filter discovered scrape targets and rewrite their addresses and labels.

Each rule is a filter or a projection, so all of a job's rules run in the scan stage.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.functions.columns import all_of, anchor_pattern, regexp_full_match
from modelkiln.functions.labels import format_label_key, label, label_key, merge_labels

# Scrape endpoint columns. Rules read and set these like labels, but Copy rules cannot change them.
_ENDPOINT_LABEL_COLUMNS = {
    "__address__": "address",
    "__scheme__": "scheme",
    "__metrics_path__": "metrics_path",
}


def _read(name: str) -> Column:
    return (
        F.col(_ENDPOINT_LABEL_COLUMNS[name])
        if name in _ENDPOINT_LABEL_COLUMNS
        else label(F.col("labels"), name)
    )


def _all_match(patterns: Mapping[str, str]) -> Column:
    return all_of(
        regexp_full_match(_read(name), pattern) for name, pattern in patterns.items()
    )


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.regexp_extract(
        text, anchor_pattern(pattern), min(re.compile(pattern).groups, 1)
    )


@dataclass(frozen=True)
class Keep:
    """Keep targets whose labels all match their patterns. Missing labels are treated as empty."""

    match: Mapping[str, str]

    def apply(self, targets: DataFrame) -> DataFrame:
        return targets.filter(_all_match(self.match))


@dataclass(frozen=True)
class Replace:
    """Set ``target`` to ``value`` when all labels match. An empty result removes the label.

    Each ``%s`` in ``value`` is replaced with the next matched label's first capture group, or with
    the full match if the pattern has no groups.
    """

    target: str
    match: Mapping[str, str] = field(default_factory=dict)
    value: str = "%s"

    def apply(self, targets: DataFrame) -> DataFrame:
        captures = [
            _extract_first_group(_read(name), pattern)
            for name, pattern in self.match.items()
        ]
        value = F.when(_all_match(self.match), F.format_string(self.value, *captures))
        value = value.otherwise(_read(self.target))
        if self.target in _ENDPOINT_LABEL_COLUMNS:
            return targets.withColumn(_ENDPOINT_LABEL_COLUMNS[self.target], value)
        other_labels = F.map_filter("labels", lambda name, _: name != self.target)
        updated_labels = F.map_concat(
            other_labels, F.create_map(F.lit(self.target), value)
        )
        return targets.withColumn("labels", updated_labels)


@dataclass(frozen=True)
class Copy:
    """Copy labels whose names match ``names``, using the first capture group as the new name."""

    names: str

    def apply(self, targets: DataFrame) -> DataFrame:
        matched = F.map_filter(
            "labels", lambda name, _: regexp_full_match(name, self.names)
        )
        copies = F.transform_keys(
            matched, lambda name, _: _extract_first_group(name, self.names)
        )
        return targets.withColumn("labels", merge_labels(F.col("labels"), copies))


Rule = Keep | Replace | Copy
ACTIONS = {"keep": Keep, "replace": Replace, "copy": Copy}


def relabel(
    targets: DataFrame, rules_by_job: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Apply each job's rules to its targets in order, then deduplicate the remaining targets.

    Labels prefixed with ``__`` are internal to the rules and are dropped from the output.
    """
    discovered = targets.withColumns(
        {
            "address": label(F.col("labels"), "__address__"),
            "scheme": F.lit("http"),
            "metrics_path": F.lit("/metrics"),
        }
    )
    relabelled_dfs = [
        reduce(
            lambda df, rule: rule.apply(df),
            rules,
            discovered.filter(F.col("job") == job),
        )
        for job, rules in rules_by_job.items()
    ]
    public_labels = F.map_filter("labels", lambda name, _: ~name.startswith("__"))
    return (
        reduce(DataFrame.union, relabelled_dfs)
        .select(
            "target_id",
            "job",
            F.expr("nullif(address, '') AS address"),
            "scheme",
            "metrics_path",
            format_label_key(label_key(public_labels)).alias("labels"),
        )
        .distinct()
    )
