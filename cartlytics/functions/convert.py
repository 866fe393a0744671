"""Conversion rules for raw order values.

Raw orders arrive in two forms:

* **text** (the order feed): every scalar is a string or null;
* **JSON values** (API bodies and lake files): a scalar may be a number, a
  quoted number, a boolean, a string or JSON null. These are read as Spark
  ``VARIANT`` values so that the JSON type of each scalar stays visible:
  the number ``3.7`` truncates to 3, while the text ``"3.7"`` is not an integer.

Every converter returns a column that is **null exactly when the value cannot
be converted**; callers count those nulls to reject a batch or a response
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlytics.functions.text import strip

# Optionally signed run of ASCII digits.
INT_TEXT = r"^[+-]?[0-9]+$"
# Optionally signed decimal number: digits with an optional fraction, or a bare
# fraction, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INTEGER_JSON_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_JSON_TYPES = ["FLOAT", "DOUBLE"]


# ---------------------------------------------------------------- text values


def int_from_text(value: Column, sql_type: str = "bigint", checked: bool = False) -> Column:
    """Integer from text: null or "" give 0; signed digits with edge white space give
    their value; anything else (or a value out of range) gives null.

    ``checked=True`` skips the digit pattern for input already validated with
    :func:`int_text_is_bad` (a plain cast would also accept "5.0")."""
    stripped = strip(value)
    parsed = stripped.try_cast(sql_type) if checked else F.when(stripped.rlike(INT_TEXT), stripped.try_cast(sql_type))
    return F.when(value.isNull() | (value == F.lit("")), F.lit(0).cast(sql_type)).otherwise(parsed)


def int_text_is_bad(value: Column, sql_type: str = "bigint") -> Column:
    """True when ``int_from_text`` cannot convert the value."""
    return int_from_text(value, sql_type).isNull()


def gap_from_text(value: Column) -> Column:
    """Days since the prior order from text: null gives 0.0; decimal number text its
    value; anything else, including "", gives null."""
    stripped = strip(value)
    parsed = F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))
    return F.when(value.isNull(), F.lit(0.0)).otherwise(parsed)


def gap_text_is_bad(value: Column) -> Column:
    """True when ``gap_from_text`` cannot convert the value."""
    return gap_from_text(value).isNull()


# ---------------------------------------------------------------- JSON values


def json_type(value: Column) -> Column:
    """Upper-case JSON type name of a variant (``STRING``, ``BIGINT``, ``DECIMAL(2,1)``,
    ``BOOLEAN``, ``VOID`` for JSON null, ``OBJECT<...>``, ``ARRAY<...>``); null when absent."""
    return F.schema_of_variant(value)


def json_is_missing(value: Column) -> Column:
    """True when the key is absent or holds JSON null."""
    return value.isNull() | F.is_variant_null(value)


def _json_kind_and_text(value: Column) -> tuple[Column, Column, Column]:
    """The JSON type of a value, its text (numbers and booleans in their JSON
    spelling) and whether it is missing (absent or JSON null). Each value is
    inspected twice only, which matters inside array lambdas, where Spark does
    not share repeated subexpressions."""
    kind = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    missing = value.isNull() | (kind == F.lit("VOID"))
    return kind, text, missing


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_JSON_TYPES, *_FLOAT_JSON_TYPES) | kind.startswith("DECIMAL")


def int_from_json(value: Column, sql_type: str = "bigint") -> Column:
    """Integer from a JSON value, following Python's ``int(x or 0)``: absent, null,
    "", 0 and false give 0; numbers truncate toward zero; true gives 1; text of
    signed digits (edge white space allowed) gives its value; anything else null."""
    kind, text, missing = _json_kind_and_text(value)
    from_text = F.when(text == F.lit(""), F.lit(0).cast(sql_type)).otherwise(int_from_text(text, sql_type))
    # Decimal to integer casts truncate toward zero; out of range gives null.
    number = text.try_cast("decimal(38,10)").try_cast("bigint").try_cast(sql_type)
    return (
        F.when(missing, F.lit(0).cast(sql_type))
        .when(kind == F.lit("BOOLEAN"), F.when(text == F.lit("true"), 1).otherwise(0).cast(sql_type))
        .when(kind == F.lit("STRING"), from_text)
        .when(_is_number(kind), number)
    )


def gap_from_json(value: Column, falsy_is_zero: bool = False) -> Column:
    """Days since the prior order from a JSON value: absent or null give 0.0;
    numbers and decimal number text their value; booleans 1.0 or 0.0; anything
    else (including "") null. With ``falsy_is_zero`` (the loader's rule) "" and
    false give 0.0 as well."""
    kind, text, missing = _json_kind_and_text(value)
    stripped = strip(text)
    from_text = F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))
    if falsy_is_zero:
        from_text = F.when(text == F.lit(""), F.lit(0.0)).otherwise(from_text)
    return (
        F.when(missing, F.lit(0.0))
        .when(kind == F.lit("BOOLEAN"), F.when(text == F.lit("true"), 1.0).otherwise(0.0))
        .when(kind == F.lit("STRING"), from_text)
        .when(_is_number(kind), text.try_cast("double"))
    )


def text_from_json(value: Column) -> Column:
    """Text of a JSON scalar (numbers in their JSON spelling); null when absent or null."""
    return F.when(~json_is_missing(value), F.try_variant_get(value, "$", "string"))


def json_field(value: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as a variant; null when absent."""
    return F.try_variant_get(value, f"$.{name}", "variant")
