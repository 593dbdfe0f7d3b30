"""Small building blocks for column expressions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so it parses as one identifier even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(values: Column | Sequence[Column], body: Callable[..., Column]) -> Column:
    """Evaluate one or more ``values`` once per row and bind them for reuse in ``body``.

    Spark does not eliminate common subexpressions inside array lambdas, so an expensive expression
    referenced there directly would be recomputed for every element.
    """
    if isinstance(values, Column):
        return F.transform(F.array(values), lambda bound: body(bound))[0]
    fields = {f"_{index}": value for index, value in enumerate(values)}
    struct_col = F.struct(*(value.alias(name) for name, value in fields.items()))
    return let(struct_col, lambda bound: body(*(bound[name] for name in fields)))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def switch(key: Column, cases: Mapping) -> Column:
    """Build a CASE expression that looks up ``key`` in ``cases``; null if there is no match."""
    (first_value, result), *remaining_cases = cases.items()
    case_expr = F.when(key == first_value, result)
    for value, result in remaining_cases:
        case_expr = case_expr.when(key == value, result)
    return case_expr


def regexp_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches all of ``text``, including line breaks."""
    return text.rlike(anchor_pattern(pattern))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression so that it must match the entire string."""
    return rf"\A(?s:{pattern})\z"
