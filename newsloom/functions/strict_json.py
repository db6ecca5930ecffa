"""Strict JSON parsing that rejects surrounding text and performs no type coercion.

``from_json`` alone coerces numbers to strings and can't distinguish a missing field from one of the wrong type, so
these expressions use Spark's variant type, which preserves each value's JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    md5,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from newsloom.functions.text import evaluate_once


def parse_object(json_column: str) -> Column:
    """Parse a column into a struct of its ``members`` map and raw ``text``; null unless it is exactly one JSON object."""
    # Spark's parser stops after the first value. To detect trailing content, wrap the text in an
    # array and append a sentinel that the text can't contain.
    sentinel = md5(json_column)

    def extract_object(array: Column) -> Column:
        is_object = col(json_column).rlike(r"\A\s*\{") & (
            try_variant_get(array, "$[1]", "string") == sentinel
        )
        members = try_variant_get(array, "$[0]", "map<string,variant>")
        return when(
            is_object, struct(members.alias("members"), col(json_column).alias("text"))
        )

    return evaluate_once(
        try_parse_json(concat(lit("["), json_column, lit(',"'), sentinel, lit('"]'))),
        extract_object,
    )


def _member_sql(parsed_column: str, key: str) -> str:
    return f"try_element_at({parsed_column}.members, '{key}')"


def _value_if_type(
    parsed_column: str, key: str, type_pattern: str, value_sql: str
) -> Column:
    return expr(
        f"if(schema_of_variant({_member_sql(parsed_column, key)}) RLIKE '^({type_pattern})', {value_sql}, NULL)"
    )


def get_boolean(parsed_column: str, key: str) -> Column:
    """Return a member of a `parse_object` column if it is a JSON boolean, otherwise null."""
    return _value_if_type(
        parsed_column,
        key,
        "BOOLEAN",
        f"try_cast({_member_sql(parsed_column, key)} AS boolean)",
    )


def number(parsed_column: str, key: str) -> Column:
    """Return a member of a `parse_object` column as a decimal if it is a JSON number below 10,000, otherwise null."""
    return _value_if_type(
        parsed_column,
        key,
        "BIGINT|DECIMAL|DOUBLE",
        f"try_cast({_member_sql(parsed_column, key)} AS decimal(28,24))",
    )


def string(parsed_column: str, key: str) -> Column:
    """Return a member of a `parse_object` column if it is a JSON string, otherwise null."""
    # Use from_json because variant strings are decoded with the JVM's default charset, which corrupts
    # accented characters unless it is UTF-8.
    return _value_if_type(
        parsed_column,
        key,
        "STRING",
        f"from_json({parsed_column}.text, '{key} string').{key}",
    )
