"""Typing rules for values taken out of parsed JSON (Spark VARIANT columns).

Exchange frames are untrusted: a decimal may arrive as a string, as a bare
JSON number, as junk, or not at all.  These helpers turn one VARIANT value into
a typed column without ever failing the query; anything that does not follow
the rule becomes null.  They are plain Catalyst expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(36,18)"

# A signed plain or exponent decimal literal, ASCII digits only.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
# Decimals that fit DECIMAL(36,18) as they are written.
PLAIN_DECIMAL = r"\A-?[0-9]{1,18}(\.[0-9]{1,18})?\z"
# Variant type names of JSON numbers.
NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
INTEGER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def _variant_get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def kind(v: Column) -> Column:
    """Variant type name of a scalar (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ...)."""
    return F.schema_of_variant(v)


def trim_ws(s: Column) -> Column:
    """Strip surrounding ASCII white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def is_json_string(v: Column) -> Column:
    """True when the value is present and a JSON string (an empty string counts)."""
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def json_text(v: Column) -> Column:
    """String content of a JSON string, or the JSON text of any other value; null for null/absent."""
    return _variant_get(v, "$", "string")


def decimal_rule(v: Column) -> Column:
    """Lenient decimal: DECIMAL(36,18) or null.

    A JSON string whose trimmed text is a decimal literal, or a JSON number, an
    integer exactly and a fraction through its nearest double, rounded half up to 18 places.  Junk, NaN,
    Infinity, underscores, grouping commas, booleans, objects and values of
    10^18 or more give null.
    """
    k = kind(v)
    text = trim_ws(_variant_get(v, "$", "string"))
    from_text = F.when(text.rlike(DECIMAL_LITERAL), text.try_cast(DECIMAL_TYPE))
    from_number = _variant_get(v, "$", "double").try_cast(DECIMAL_TYPE)
    return (
        F.when(k == F.lit("STRING"), from_text)
        .when(k.rlike(INTEGER_KINDS), _variant_get(v, "$", DECIMAL_TYPE))
        .when(k.rlike(NUMBER_KINDS), from_number)
        .otherwise(F.lit(None).cast(DECIMAL_TYPE))
    )


def decimal_from_text(text: Column) -> Column:
    """The decimal rule on a value already rendered as text (a JSON string's content or a number's text).

    Numbers render as their decimal or double spelling and pass the literal
    check; ``Infinity``, ``NaN``, booleans and JSON objects do not.
    """
    t = trim_ws(text)
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast(DECIMAL_TYPE))


def is_decimal_text(text: Column) -> Column:
    """Whether ``decimal_from_text`` gives a value; plainly written decimals are settled by their shape alone."""
    return F.when(text.rlike(PLAIN_DECIMAL), F.lit(True)).otherwise(decimal_from_text(text).isNotNull())


def bigint_rule(v: Column) -> Column:
    """A JSON integer, or integer text, that fits a BIGINT; otherwise null."""
    k = kind(v)
    text = trim_ws(_variant_get(v, "$", "string"))
    return (
        F.when(k.rlike(INTEGER_KINDS), _variant_get(v, "$", "bigint"))
        .when((k == F.lit("STRING")) & text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def number_text(v: Column) -> Column:
    """Text of a value in which a bare number with a fraction is spelled as its nearest double."""
    fraction = kind(v).rlike(r"^DECIMAL\([0-9]+,[1-9][0-9]*\)$")
    return F.when(fraction, _variant_get(v, "$", "double").cast("string")).otherwise(json_text(v))


def quote_numbers(text: Column, keys: list[str]) -> Column:
    """JSON text with the bare numbers of ``keys``, at any depth, put in quotes.

    Spark keeps numbers by value, so ``100.50`` would come back as ``100.5``; as
    strings they keep their spelling.  Only complete JSON numbers are quoted,
    so malformed text stays malformed.
    """
    names = "|".join(keys)
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'("(?:{names})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')
