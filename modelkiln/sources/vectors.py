"""Parse model input vectors from single-line text files and request bodies.

Invalid input never raises: its row is kept with null ``features`` and a rejection ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.functions.columns import let
from modelkiln.functions.json import parse_strict, try_decode_utf8
from modelkiln.functions.numbers import parse_decimal


def _validated_result(value: Column, reason: Column, field_name: str) -> Column:
    fields = F.struct(
        F.when(reason.isNull(), value).alias(field_name), reason.alias("reason")
    )
    return F.array(fields)


def file_vectors(files: DataFrame, size: int) -> DataFrame:
    """Parse each file as a vector of ``size`` comma-separated decimal numbers."""

    def validate(values: Column) -> Column:
        count = F.array_size(values)
        reason = (
            F.when(values.isNull(), "not UTF-8 text")
            .when(
                count != size, F.format_string(f"%d cells instead of {size:d}", count)
            )
            .when(F.exists(values, F.isnull), "a cell is not a finite number")
        )
        return _validated_result(values, reason, "features")

    line = F.regexp_replace(
        try_decode_utf8(F.col("content")), r"(?U)\A\s++|(?<!\s)\s++\z", ""
    )
    numbers = F.transform(F.split(line, ","), parse_decimal)
    return files.select("path", F.inline(let(numbers, validate)))


def request_vectors(requests: DataFrame, size: int) -> DataFrame:
    """Explode each request's JSON ``data`` field into one row per vector of ``size`` numbers.

    ``row_no`` is zero-based. An invalid request yields one row, numbered -1, with its ``body``.
    """

    def is_valid_vector(vector: Column) -> Column:
        return F.array_size(vector).eqNullSafe(size) & F.forall(vector, F.isnotnull)

    def validate(data: Column) -> Column:
        reason = (
            F.when(F.col("body").isNull(), "no body")
            .when(data.isNull(), "not a JSON object whose data are lists of numbers")
            .when(F.size(data) == 0, "no rows")
            .when(
                ~F.forall(data, is_valid_vector),
                f"a row does not have {size:d} numbers",
            )
        )
        return let(
            reason, lambda bound_reason: _validated_result(data, bound_reason, "data")
        )

    data = parse_strict(F.col("body"), "struct<data: array<array<double>>>")["data"]
    return (
        requests.select("*", F.inline(let(data, validate)))
        .withColumn("body", F.expr("nvl2(reason, body, NULL)"))
        .select(
            *requests.columns,
            "reason",
            F.posexplode_outer("data").alias("row_no", "features"),
        )
        .fillna({"row_no": -1})
    )
