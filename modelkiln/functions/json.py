"""Strict JSON parsing inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkiln.functions.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def try_decode_utf8(content: Column) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``; null on any parse error.

    On its own, ``from_json`` ignores trailing content and returns partial results. Wrapping the
    text in a JSON envelope detects both cases. Malformed input could close and reopen one envelope,
    so it must also parse fully in a second envelope that uses the other bracket type.
    """

    def parse_wrapped(prefix: str, suffix: str, fields_ddl: str = "") -> Column:
        document = F.concat(F.lit(prefix), text, F.lit(suffix + ',"complete":true}'))
        return F.from_json(
            document,
            f"{fields_ddl}complete boolean, fault string",
            _STRICT_JSON_OPTIONS,
        )

    def is_valid(parsed: Column) -> Column:
        return parsed["complete"] & parsed["fault"].isNull()

    def extract_single_value(parsed: Column) -> Column:
        is_single = is_valid(parsed) & (F.size(parsed["values"]) == 1)
        return F.when(
            is_single & let(parse_wrapped('{"value":', ""), is_valid),
            parsed["values"][0],
        )

    return let(
        parse_wrapped('{"values":[', "]", f"values array<{data_type}>, "),
        extract_single_value,
    )


def get_variant_number(value: Column, path: str = "$") -> Column:
    """Extract the number at ``path`` in a variant; null for other types, even numeric strings."""
    data_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    is_number = data_type.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, F.try_variant_get(value, path, "double"))


def get_variant_string(value: Column) -> Column:
    """Extract a variant's string value; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
