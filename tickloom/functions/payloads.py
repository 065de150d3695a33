"""Strict parsing and validation of JSON payloads.

A payload is *invalid* if it is empty, is not exactly one JSON object, or has a missing or
unparsable required field. Decoders return both valid and invalid messages, distinguished by a
``reason`` column, so that no message is silently dropped.
"""

import uuid
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.columns import ColumnLike, as_column, compute_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_SENTINEL_KEY = f"k{uuid.uuid4().hex[:12]}"
_STRING_VALUES_SQL_BY_TYPE = {"STRING": "{}", "ARRAY<ARRAY<STRING>>": "flatten({})"}
_NUMBER_PATTERN = r"\A[+-]?(?:\d{1,99}+(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d\d?)?\z"


def with_parsed_body(messages: DataFrame, fields: str) -> DataFrame:
    """Parse ``fields`` from ``payload`` into ``body``; null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect such content,
    the payload is wrapped in an array whose second element must be a sentinel. The array and the
    sentinel use a random key, so a payload cannot close the wrapper early or reopen it.
    """
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":true}}]}}'
    wrapped_payload = concat(lit(prefix), "payload", lit(suffix))
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, flawed string"
    parsed = compute_once(
        messages, body=from_json(wrapped_payload, schema, _STRICT_JSON_OPTIONS)
    )

    items = col("body")[_SENTINEL_KEY]
    is_single_object = (
        (size(items) == 2) & isnotnull(get(items, 0)) & get(items, 1)[_SENTINEL_KEY]
    )
    # The parser continues after both type mismatches and syntax errors, so recheck corrupt records.
    is_valid_json = isnull("body.flawed") | isnotnull(json_object_keys("body.flawed"))
    return parsed.withColumn(
        "body", when(is_single_object & is_valid_json, expr(_typed_fields_sql(fields)))
    )


@cache
def _typed_fields_sql(fields: str) -> str:
    """Build SQL for the parsed payload, nulling objects and arrays that Spark coerced to strings.

    A payload is reparsed to check its actual types only if a string field has a bracket or brace.
    """
    items = f"body.{_SENTINEL_KEY}"
    string_exprs, field_exprs = [], []
    for field in StructType.fromDDL(fields):
        name = field.name
        expected_type = field.dataType.simpleString().upper()
        value = f"item.{name}"
        if expected_type in _STRING_VALUES_SQL_BY_TYPE:
            string_exprs.append(
                _STRING_VALUES_SQL_BY_TYPE[expected_type].format(f"{items}[0].{name}")
            )
            actual_type = (
                f"schema_of_variant(variant_get(try_parse_json(payload), '$.{name}'))"
            )
            has_no_bracket = f"NOT {_has_bracket_sql(_STRING_VALUES_SQL_BY_TYPE[expected_type].format(value))}"
            value = f"if({has_no_bracket} OR {actual_type} = '{expected_type}', {value}, NULL)"
        field_exprs.append(f"{value} AS {name}")
    validated_items = f"transform({items}, item -> struct({', '.join(field_exprs)}, true AS {_SENTINEL_KEY}))"
    return f"if({_has_bracket_sql(*string_exprs)}, {validated_items}, {items})[0]"


def _has_bracket_sql(*string_exprs: str) -> str:
    return f"contains(replace(concat_ws({', '.join([repr(''), *string_exprs])}), '{{', '['), '[')"


def decode(
    messages: DataFrame, fields: str, is_complete: Column, **columns: Column
) -> DataFrame:
    """Decode payloads into ``columns``, which are expressions over the parsed ``body``.

    ``reason`` is null for valid messages. Otherwise it is 'empty', 'not_json', or 'bad_field' when
    the columns fail ``is_complete``. Only invalid messages retain their ``payload``.
    """
    decoded = compute_once(
        with_parsed_body(messages, fields), body=isnotnull("body"), **columns
    )
    reason = (
        when(isnull("payload") | (col("payload") == ""), "empty")
        .when(~col("body"), "not_json")
        .when(~coalesce(is_complete, lit(False)), "bad_field")
    )
    decoded = compute_once(decoded, reason=reason).drop("body")
    return decoded.withColumn("payload", when(isnotnull("reason"), col("payload")))


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages, without the ``reason`` and ``payload`` columns."""
    return decoded.where(isnull("reason")).drop("reason", "payload")


def broken(decoded: DataFrame, *columns: str) -> DataFrame:
    """Return the invalid messages with their offset, rejection reason and raw payload."""
    return decoded.where(isnotnull("reason")).select(
        "seq", *columns, "reason", "payload"
    )


def all_not_null(*values: ColumnLike) -> Column:
    """Return whether all values are non-null."""
    return reduce(lambda left, right: left & right, map(isnotnull, values))


def entries_have_fields(entries: ColumnLike, *fields: str) -> Column:
    """Return whether the given fields are non-null in every array element."""
    return forall(
        entries, lambda entry: all_not_null(*[entry[field] for field in fields])
    )


def finite_or_null(number: ColumnLike) -> Column:
    """Return the number if it is finite, or null otherwise (e.g. after overflowing a double)."""
    return when(F.abs(number) < float("inf"), as_column(number))


def parse_number(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a decimal string. Unlike a cast, this returns null for values such as 'NaN' or '1d'."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
