"""JSON helpers built on Spark's VARIANT type.

``from_json`` alone converts silently between JSON types (a number read into a
string field becomes its text), so fields whose JSON type matters are decoded
as VARIANT and their type is read back with ``schema_of_variant``.  Everything
stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options that make Spark's JSON parser as strict as a standard decoder:
# no single quotes, no NaN/Infinity literals, bad records kept for inspection.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

JSON_WS = "[ \\t\\n\\r]*"
_NUMBER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# First characters of the texts of numbers, true, false, arrays and objects.  No number goes on with a minus after its first
# digits, as dates do.
_OTHER_STARTS = [ord(c) for c in '-0123456789tf[{"']
_INTEGER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\([0-9]+,0\\))$"


def first_value_fields(text: Column, fields: list[str]) -> Column:
    """Decode the first JSON value of ``text`` into a struct of VARIANT fields.

    Text after the first value is ignored.  The struct carries
    ``_corrupt_record`` when the value is incomplete or not an object.
    """
    ddl = ", ".join(f"`{name}` VARIANT" for name in fields) + ", _corrupt_record STRING"
    return F.from_json(text, ddl, STRICT_JSON_OPTIONS)


def surely_string(text: Column) -> Column:
    """Whether a field that ``from_json`` read as STRING held a string, or nothing; false where it may have been another value."""
    return text.isNull() | ~F.ascii(text).isin(_OTHER_STARTS) | text.rlike("^[0-9]+-")


def starts_with_object(text: Column) -> Column:
    return text.rlike("^" + JSON_WS + "\\{")


def starts_with_null(text: Column) -> Column:
    return text.rlike("^" + JSON_WS + "null")


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT value (STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID ...)."""
    return F.schema_of_variant(v)


def is_absent(v: Column) -> Column:
    """True when the key is missing or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_NUMBER_KINDS), F.lit(False))


def is_integer_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_INTEGER_KINDS), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def string_or_absent(v: Column) -> Column:
    return is_absent(v) | is_string(v)


def number_or_absent(v: Column) -> Column:
    return is_absent(v) | is_number(v)


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_int(v: Column) -> Column:
    return F.try_variant_get(v, "$", "int")


def field(v: Column, name: str) -> Column:
    """A member of a VARIANT object, as VARIANT (null when missing)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def either_field(v: Column, camel: str, snake: str) -> Column:
    """A member named in camelCase, or in snake_case when the camelCase key is absent.

    A camelCase key that is present wins even when it holds null.
    """
    return F.coalesce(field(v, camel), field(v, snake))


def whole_document(text: Column) -> Column:
    """The JSON value that is all of ``text``, as VARIANT; null when anything else stands beside it.

    The parser ignores what follows the first value.  So the text is put into an
    array before a mark made from the text itself: only a text that is one value
    leaves the mark in second place.
    """
    mark = F.hex(F.xxhash64(text))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def lax_double(v: Column) -> Column:
    """A number, or a string holding a number, as double; null otherwise."""
    text = F.trim(as_string(v))
    return (F.when(is_number(v), as_double(v))
            .when(is_string(v) & text.rlike(_NUMBER_TEXT), text.try_cast("double")))


def int_of_double(d: Column) -> Column:
    """An integral, in-range double as int; null otherwise (pass a column reference)."""
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) <= 2147483647) & (F.floor(d) == d), d.cast("int"))


def lax_int(v: Column) -> Column:
    """An integral number, or a string of digits, as int; null otherwise."""
    text = F.trim(as_string(v))
    from_text = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("double"))
    return int_of_double(F.when(is_number(v), as_double(v)).when(is_string(v), from_text))


def let(value: Column, body) -> Column:
    """Evaluate ``body(x)`` with ``x`` bound to ``value``, computing ``value`` once.

    Written as ``transform(array(value), x -> body(x))[0]``.  Inside the body
    ``x`` is a lambda variable, so using it many times does not copy the
    (possibly expensive) ``value`` expression, and the optimizer cannot
    multiply it when it pushes filters through projections.
    """
    return F.transform(F.array(value), body).getItem(0)


def unpack(struct_col: Column) -> Column:
    """Unpack a struct into top-level columns through a generator (``inline``).

    The struct is computed once per row by the generator, and later filters
    on its fields cannot be pushed below it, so the optimizer never copies
    the (expensive) expression that built the struct into other operators.
    """
    return F.inline(F.array(struct_col))
