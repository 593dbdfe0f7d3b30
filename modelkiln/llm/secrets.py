"""Secret scanning for known credential patterns and high-entropy strings.

The scan is a single column expression of built-in functions, so it needs no shuffle or Python UDF.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.functions.columns import any_of, let
from modelkiln.llm.documents import text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """Regex rule that flags matches of ``pattern`` whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule for runs of ASCII ``characters``.

    A run is flagged if any ``window`` consecutive characters have at least ``min_bits`` of entropy
    per character.
    """

    kind: str
    characters: str
    window: int
    min_bits: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean for random windows of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=24, min_bits=3.1),
    CharacterClass("entropy_upper", "A-Z0-9", window=20, min_bits=3.5),
    CharacterClass("entropy_lower", "a-z0-9", window=20, min_bits=3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, min_bits=3.8),
)

# A single-case string with six consecutive consonants (excluding "h" and "y") is not a word.
_NON_KEY_LOOKAHEAD = r"(?!(?=[a-z0-9]++$|[A-Z0-9]++$).*?(?i:[bcdfgj-np-tvwxz]){6})"

# High-entropy false positives: words and camel-case names, paths and slugs, UUIDs, placeholders,
# and sequential letters or digits.
ALLOW_LIST = (
    "^" + _NON_KEY_LOOKAHEAD + r"(?:[A-Z]?+[a-z]{2,}+|[A-Z]++$)++$",
    "^"
    + _NON_KEY_LOOKAHEAD
    + r"[/_-]*+(?:(?:[A-Z]?+[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}+(?:[/_-]++|$))++$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in log n passes; appending elements one by one would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        )

    return let(numbers, scan)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value`` and ``end`` offset."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            _prefix_sums(segment_lengths),
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(F.size(values) > 0, add_end_offsets(values)).otherwise(
            F.array()
        ),
    )


def max_window_entropy(value: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window.

    ``value`` must be an ASCII string of at least ``window`` characters.

    With character counts c, the entropy is log2(window) - sum(c log2 c) / window. Each step removes
    one character and adds one, so only two counts and two terms of that sum change.
    """

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(symbols: Column) -> Column:
        def update_state(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            is_same_symbol = incoming.eqNullSafe(outgoing).cast("int")
            n_incoming = acc["counts"][incoming] - is_same_symbol
            n_outgoing = acc["counts"][outgoing]
            total = (
                acc["total"]
                + F.zeroifnull(entropy_term(n_outgoing - 1) - entropy_term(n_outgoing))
                + (entropy_term(n_incoming + 1) - entropy_term(n_incoming))
            )
            counts = F.transform(
                acc["counts"],
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            return build_state(
                counts, total, F.least(acc["least"], F.when(i >= window - 1, total))
            )

        zeros = F.array_repeat(F.lit(0), F.array_max(symbols) + 1)
        initial_state = build_state(zeros, F.lit(0.0), F.lit(math.inf))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, update_state
        )["least"]

    def dictionary_encode(characters: Column) -> Column:
        return let(
            F.array_distinct(characters),
            lambda alphabet: F.transform(
                characters,
                lambda character: F.array_position(alphabet, character).cast("int"),
            ),
        )

    return (
        math.log2(window)
        - let(let(F.split(value, ""), dictionary_encode), find_min_total) / window
    )


def _spans(matches: Column, order: int, kind: str) -> Column:
    return F.transform(
        matches,
        lambda match: F.struct(
            (match["end"] - F.length(match["value"])).alias("start"),
            F.lit(order).alias("order"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(captured if rule.group else match["value"]) >= rule.min_length

    return F.filter(_find_matches(text, rule.pattern), meets_min_length)


def _find_high_entropy_matches(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_likely_secret(match: Column) -> Column:
        is_allowed = any_of(match["value"].rlike(pattern) for pattern in allow_list)
        return ~is_allowed & (
            max_window_entropy(match["value"], char_class.window) >= char_class.min_bits
        )

    run_pattern = f"(?<![{char_class.characters}])[{char_class.characters}]{{{char_class.window},}}"
    return F.filter(_find_matches(text, run_pattern), is_likely_secret)


def secret_spans(
    text: Column,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in ``text`` as structs of ``start``, exclusive ``end`` and ``kind``.

    Offsets are 0-based and count code points. Spans are sorted by start, then in the order of
    ``rules`` and ``classes``; spans of different kinds may overlap. High-entropy runs that contain
    an ``allow_list`` pattern are excluded. The allow list never suppresses a rule match.
    """
    matches_by_kind = [
        *((rule.kind, _find_rule_matches(text, rule)) for rule in rules),
        *(
            (char_class.kind, _find_high_entropy_matches(text, char_class, allow_list))
            for char_class in classes
        ),
    ]
    spans = [
        _spans(matches, order, kind)
        for order, (kind, matches) in enumerate(matches_by_kind)
    ]
    return F.transform(
        F.sort_array(F.concat(*spans)), lambda span: span.dropFields("order")
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secret_spans`` of its full text, keeping duplicates.

    A null or empty text has no spans. Other columns are ignored.
    """
    spans = secret_spans(text_or_empty(), rules, classes, allow_list)
    return docs.select("doc_id", spans.alias("spans"))
