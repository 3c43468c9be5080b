"""Strict parsing of sessions exported as JSON Lines.

Spark's JSON parser is lenient in two ways that would let corrupt records through: it ignores trailing content
after the first value, and it coerces any value to a string for a string column. This module rejects both
cases without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from linkledger.sources.schemas import SCHEMAS

_SESSION_SCHEMA = SCHEMAS["web_sessions"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Add a parse ``status`` to each line, and a typed ``session`` struct if the status is ``loaded``.

    Other lines are ``blank``, ``malformed`` (not exactly one JSON object) or ``invalid`` (an object without
    the session key, or with a field of the wrong type).
    """
    variant_schema = _replace_text_types(_SESSION_SCHEMA, VariantType())
    string_schema = _with_corrupt_record_column(
        _replace_text_types(_SESSION_SCHEMA, StringType())
    )
    parsed_df = lines.withColumn(
        "suspect",
        F.col("line_text").rlike(_non_string_prefilter_pattern(_SESSION_SCHEMA)),
    ).withColumns(
        {
            "well_formed": _is_single_json_object("line_text"),
            "fields": F.from_json("line_text", string_schema, _STRICT_JSON_OPTIONS),
            "raw": F.from_json(
                F.expr("IF(suspect, line_text, '{}')"),
                _with_corrupt_record_column(variant_schema),
                _STRICT_JSON_OPTIONS,
            ),
        }
    )
    is_valid_sql = rf"""
        fields._misfit IS NULL AND raw IS NOT NULL AND raw._misfit IS NULL AND {_json_string_condition("raw", variant_schema)}
        AND fields.full_visitor_id IS NOT NULL AND fields.visit_start_time IS NOT NULL
        AND fields.session_date RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d\z'
        AND try_cast(fields.session_date AS DATE) IS NOT NULL
    """
    status_sql = rf"""
        CASE WHEN line_text IS NULL OR line_text NOT RLIKE r'\S' THEN 'blank'
             WHEN well_formed IS NOT TRUE THEN 'malformed'
             WHEN {is_valid_sql} THEN 'loaded'
             ELSE 'invalid' END
    """
    session_sql = f"IF(status = 'loaded', CAST(fields AS {_with_corrupt_record_column(_SESSION_SCHEMA).simpleString()}), NULL)"
    return parsed_df.withColumn("status", F.expr(status_sql)).select(
        *lines.columns,
        "status",
        F.expr(session_sql).dropFields("_misfit").alias("session"),
    )


def _is_single_json_object(column_name: str) -> Column:
    """Check that a line is exactly one JSON object by parsing it in an array followed by a sentinel element.

    Trailing content fails the check. The sentinel holds the line's own checksum, so the line cannot spoof it.
    """
    checksum = F.md5(column_name)
    json_array = F.concat(
        F.lit("["), column_name, F.lit(',{"_end":"'), checksum, F.lit('"}]')
    )
    sentinels = F.from_json(
        json_array, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS
    )["_end"]
    return F.col(column_name).rlike(r"\A\s*\{") & (
        F.slice(sentinels, 2, 2) == F.array(checksum)
    )


def _non_string_prefilter_pattern(schema: StructType) -> str:
    """Build a regex matching the few lines whose string fields need the expensive type check.

    It matches a string field's name followed by neither a string nor null, or a possibly escaped field name.
    """

    def iter_string_fields(name: str, data_type: DataType) -> Iterator[str]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_string_fields(field.name, field.dataType)
        elif isinstance(data_type, ArrayType):
            yield from iter_string_fields(name, data_type.elementType)
        elif isinstance(data_type, StringType):
            yield name

    return rf'"(?:{"|".join(iter_string_fields("", schema))})"\s*:\s*[^\s"n]|\\u0{{2}}[5-7]'


def _with_corrupt_record_column(schema: StructType) -> StructType:
    return StructType([*schema, StructField("_misfit", StringType())])


def _replace_text_types(data_type: DataType, replacement: DataType) -> DataType:
    """Recursively replace the types that JSON encodes as strings (string and date) with ``replacement``."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    field.name, _replace_text_types(field.dataType, replacement)
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_text_types(data_type.elementType, replacement))
    return replacement if isinstance(data_type, (StringType, DateType)) else data_type


def _json_string_condition(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL predicate checking that every variant in ``expr`` is a JSON string, a JSON null or absent."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _json_string_condition(f"{expr}.{field.name}", field.dataType, depth)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element = f"element_{depth}"
        return f"forall({expr}, {element} -> {_json_string_condition(element, data_type.elementType, depth + 1)}) IS NOT FALSE"
    if isinstance(data_type, VariantType):
        return f"(schema_of_variant({expr}) IN ('STRING', 'VOID')) IS NOT FALSE"
    return "true"
