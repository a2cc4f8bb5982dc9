"""Strict JSON parsing using Spark's VARIANT type.

``from_json`` is too permissive for validation: it accepts single quotes, coerces numbers to strings
and conflates missing keys with explicit nulls. A variant distinguishes them: a missing key is
SQL null, while an explicit null is a variant null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import once
from footfall.session import prepare, spread

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def parse_json_fields(df: DataFrame, text: str, **keys: str) -> DataFrame:
    """Parse column ``text`` as a single JSON object, adding ``is_malformed`` and a variant column for each key.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the
    text is wrapped in an array with its own hash as a sentinel second element, which the parser finds in
    that position only if nothing else follows the first value.
    """
    prepare(df.sparkSession)
    parsed_array = (
        f"try_parse_json(concat('[', {text}, ',', string(xxhash64({text})), ']'))"
    )
    is_fully_parsed = f"try_variant_get(_listed, '$[1]', 'bigint') = xxhash64({text})"
    is_object = rf"(startswith({text}, '{{') OR {text} RLIKE r'^[ \t\r\n]*[{{]')"
    field_exprs = {
        name: f"variant_get(_listed, '$[0].{key}')" for name, key in keys.items()
    }
    return (
        spread(df)
        .selectExpr("*", f"{parsed_array} AS _listed")
        .selectExpr(
            *df.columns,
            once(
                is_malformed=f"({is_fully_parsed} AND {is_object}) IS NOT TRUE",
                **field_exprs,
            ),
        )
    )


def field(value: str, key: str) -> str:
    """Extract the variant at a case-sensitive key; SQL null if the key is missing."""
    return f"variant_get({value}, '$.{key}')"


def items(value: str) -> str:
    """Cast a JSON array to ``array<variant>``; null for any other type."""
    return f"try_cast({value} AS array<variant>)"


def is_long(value: str) -> str:
    """Check whether the value is a 64-bit integer, written without a fraction or exponent."""
    return f"(schema_of_variant({value}) <=> 'BIGINT')"


def is_int(value: str) -> str:
    """Check whether the value satisfies :func:`is_long` and fits in 32 bits."""
    long_value = f"try_cast({value} AS bigint)"
    return f"({is_long(value)} AND {long_value} >= {INT32_MIN} AND {long_value} <= {INT32_MAX})"


def is_number(value: str) -> str:
    """Check whether the value is numeric. Like all type checks here, it is false, not null, for a missing key."""
    return f"((substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')) IS TRUE)"


def is_string(value: str) -> str:
    """Check whether the value is a JSON string."""
    return f"(schema_of_variant({value}) <=> 'STRING')"


def is_list_of(value: str, item_var: str, predicate: str) -> str:
    """Check whether the value is an array whose elements, each bound to ``item_var``, all satisfy ``predicate``."""
    return f"(forall({items(value)}, {item_var} -> {predicate}) IS TRUE)"


def is_missing_or_null(value: str) -> str:
    """Check for a missing key or an explicit JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def cast_variant(value: str, sql_type: str, default: str | None = None) -> str:
    """Cast a validated variant to ``sql_type``. ``default`` applies only to a missing key, not an explicit null."""
    cast_expr = f"try_cast({value} AS {sql_type})"
    return (
        cast_expr if default is None else f"IF({value} IS NULL, {default}, {cast_expr})"
    )
