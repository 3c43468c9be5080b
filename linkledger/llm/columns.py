"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.naming import unique_column_name

_CHUNK_SIZE = 256


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing existing columns with the same names.

    The struct passes through a generator, so a later filter on a field cannot make Spark compute it twice.
    """
    temp_col = unique_column_name("found", df)
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array. Long arrays are chunked because each append makes a copy."""

    def cumulative_sums(values: Column) -> Column:
        def add_chunk(sums: Column, start: Column) -> Column:
            chunk_sums = F.aggregate(
                F.slice(values, start, _CHUNK_SIZE),
                F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))),
                lambda acc, value: F.concat(
                    acc, F.array(F.element_at(acc, -1) + value)
                ),
            )
            return F.concat(sums, F.slice(chunk_sums, 2, _CHUNK_SIZE))

        chunk_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_CHUNK_SIZE))
        return F.aggregate(chunk_starts, F.array().cast("array<int>"), add_chunk)

    return let(numbers, cumulative_sums)
