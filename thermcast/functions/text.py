"""String helpers: lookups, number parsing and formatting, and strict JSON parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    inline,
    isnull,
    lit,
    map_keys,
    map_values,
    when,
    xxhash64,
)

from thermcast.functions.measures import finite_or_null

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Return the value mapped to ``key``, or null if the key is not in ``mapping``."""
    return coalesce(
        *[when(key == map_key, value) for map_key, value in mapping.items()]
    )


def recode(key: Column, labels: Mapping[str, str]) -> Column:
    """Return the label mapped to ``key``, leaving unmapped keys unchanged."""
    return coalesce(lookup(key, labels), key)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and space padding, else null."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def format_decimal(value: Column, places: int, grouped: bool = False) -> Column:
    """Format a number with exactly ``places`` decimals. Nulls propagate."""
    pattern = f"%{',' if grouped else ''}.{places}f"
    return when(value.isNotNull(), format_string(pattern, value + 0.0))


def with_strict_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` as JSON into ``output_col``, or null unless it fully matches ``schema``.

    On its own, ``from_json`` ignores trailing text, accepts an object as a one-element array
    and returns partial results for corrupt records. Wrapping the text in a JSON envelope makes
    each of these detectable. The envelope's keys contain a hash of the text, which the text cannot
    reproduce, so the input cannot close the envelope and inject another. The ``inline`` generator
    blocks predicate pushdown, which would otherwise parse the JSON twice.
    """
    text_hash = xxhash64(text).cast("string")
    envelope = from_json(
        concat(
            lit('{"_values":{"'),
            text_hash,
            lit('":'),
            text,
            lit(',"/'),
            text_hash,
            lit('":null}}'),
        ),
        f"_values map<string, {schema}>, _damaged string",
        _STRICT_JSON_OPTIONS,
    )
    has_expected_keys = map_keys("_values") == array(
        text_hash, concat(lit("/"), text_hash)
    )
    parsed = when(has_expected_keys & isnull("_damaged"), map_values("_values")[0])
    return df.select("*", inline(array(envelope))).select(
        *df.columns, parsed.alias(output_col)
    )
