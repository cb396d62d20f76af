"""Strict JSON field access on top of Spark's VARIANT type.

``try_parse_json`` parses a message once into a binary variant; fields are then
read without re-parsing.  The variant keeps the JSON type of every value, which
the strict checks below need: an integer token is stored as an integer
(``BIGINT``), a token with a fraction or exponent as ``DECIMAL``/``DOUBLE``, and a
JSON ``null`` as a variant null (``VOID``), distinct from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def parse_once(text: Column) -> Column:
    """A generator of one variant of ``text``, or NULL when it is not exactly one JSON value.

    The parser ignores what follows the first value.  Inside brackets, with a hash of the text
    after it, a lone value is followed by that hash and by nothing else.  Catalyst pushes filters
    below projections by copying expressions; it cannot copy a generator, so the text is parsed
    once however many checks read the variant later.
    """
    own = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]")))
    return F.explode(F.transform(F.array(array), lambda a: F.when(
        F.try_variant_get(a, "$[1]", "bigint") == own, F.variant_get(a, "$[0]", "variant"))))


def number_text(text: Column, key: str) -> Column:
    """The text of the number under ``key`` of the JSON object ``text``, such as ``36.0`` or ``1e2``.

    Other keys, strings and nested values are cut away first; a parsed number would lose its form.
    """
    bare = F.regexp_replace(text, rf'("{key}"\s*:)|"(?:[^"\\]|\\.)*"(?:\s*:)?', "$1")
    inside = F.regexp_extract(bare, r"(?s)^\s*\{(.*)\}\s*$", 1)
    depth = F.length(F.regexp_replace(inside, r"[^\[{]", ""))
    flat = F.reduce(F.array_repeat(F.lit(0), depth), inside,
                    lambda left, _: F.regexp_replace(left, r"[\[{][^\[\]{}]*[\]}]", ""))
    return F.regexp_extract(flat, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)


def field(variant: Column, name: str) -> Column:
    """The raw variant value of key ``name``; NULL when the key is absent."""
    return F.variant_get(variant, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(value)


def object_or_null(variant: Column, text: Column) -> Column:
    """``OBJECT`` when ``text`` parsed (``variant`` not NULL) into a JSON object.

    A valid JSON text is an object exactly when its first non-blank character is
    ``{``; testing that avoids building the type name of a large object.
    """
    first = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    return F.when(variant.isNotNull(),
                  F.when(first == F.lit("{"), F.lit("OBJECT")).otherwise(F.lit("OTHER")))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_int(value: Column) -> Column:
    return F.try_variant_get(value, "$", "int")


def ascii_lower(text: Column) -> Column:
    """Fold only ASCII letters to lower case; other characters are untouched."""
    return F.translate(text, _UPPER, _LOWER)


# Checks on a type name computed once per field by :func:`json_type`, so a
# field's type is derived once however many checks read it.

def name_absent_or_null(type_name: Column) -> Column:
    """An absent key has no type; a JSON ``null`` has type ``VOID``."""
    return type_name.isNull() | (type_name == F.lit("VOID"))


def name_is_string(type_name: Column) -> Column:
    return type_name == F.lit("STRING")


def name_is_integer(type_name: Column) -> Column:
    return type_name == F.lit("BIGINT")


def name_is_number(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def name_is_object(type_name: Column) -> Column:
    return type_name.startswith("OBJECT")
