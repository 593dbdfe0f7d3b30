"""Label sets: unordered string maps in which an empty value means the label is absent.

Spark cannot group by a map, so a label set is encoded as a *label key*: its sorted pairs, delimited
by two control characters that labels do not contain. Unlike the display string, a key remains
unambiguous when values contain commas or equals signs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sorts before every other character, so pairs sort by name alone.
_NAME_VALUE_SEPARATOR = "\x00"
_PAIR_SEPARATOR = "\x01"


def _encode_label_pair(name: Column, value: Column) -> Column:
    return F.when(value != "", F.concat(name, F.lit(_NAME_VALUE_SEPARATOR), value))


def label(labels: Column, name: str) -> Column:
    """Return a label's value from a map, or an empty string if absent."""
    return F.coalesce(labels[name], F.lit(""))


def label_key(labels: Column, defaults: Mapping[str, str] = {}) -> Column:
    """Encode a map as a label key, filling missing labels from ``defaults``."""
    pairs = F.zip_with(F.map_keys(labels), F.map_values(labels), _encode_label_pair)
    for name, value in defaults.items():
        pairs = F.array_append(
            pairs,
            F.when(label(labels, name) == "", name + _NAME_VALUE_SEPARATOR + value),
        )
    return F.concat_ws(_PAIR_SEPARATOR, F.sort_array(pairs))


def get_label_value(key: Column, name: str) -> Column:
    """Return a label's value from a label key, or an empty string if absent."""
    marker = _PAIR_SEPARATOR + name + _NAME_VALUE_SEPARATOR
    tail = F.substring_index(F.concat(F.lit(_PAIR_SEPARATOR), key), marker, -1)
    return F.substring_index(tail, _PAIR_SEPARATOR, 1)


def select_labels(key: Column, names: Sequence[str]) -> Column:
    """Return a label key containing only the named labels."""
    pairs = [
        _encode_label_pair(F.lit(name), get_label_value(key, name))
        for name in sorted(names)
    ]
    return F.concat_ws(_PAIR_SEPARATOR, *pairs)


def format_label_key(key: Column | str) -> Column:
    """Format a label key for display as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = F.replace(key, F.lit(_NAME_VALUE_SEPARATOR), F.lit("="))
    return F.replace(pairs, F.lit(_PAIR_SEPARATOR), F.lit(","))


def merge_labels(base: Column, overrides: Column) -> Column:
    """Merge two label maps; non-empty values in ``overrides`` take precedence over ``base``."""
    return F.map_zip_with(
        base, overrides, lambda _, old, new: F.when(new != "", new).otherwise(old)
    )
