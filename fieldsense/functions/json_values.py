"""Reading typed values out of JSON payloads.

Payloads are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every field. That lets a reading accept a JSON number or a
string holding a decimal literal, while a date field can tell an integer
(epoch milliseconds) from text (ISO-8601). All of it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# ISO-8601 instant with a UTC offset (Z or +hh:mm), optional fraction.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


WHITE_SPACE = " \t\n\r\f\v"

# Epoch milliseconds of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def parse(payload: Column) -> Column:
    """VARIANT of the payload, null when it is not one valid JSON value.

    The parser ignores what follows a value. So the payload is read as the
    first element of an array whose second one is the payload's own digest:
    whatever closes the array early, or adds an element, hides the digest.
    """
    digest = F.sha2(payload.cast("binary"), 256)
    listed = F.call_function("try_parse_json", F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]')))

    def whole(x: Column) -> Column:
        second = F.call_function("try_variant_get", x["listed"], F.lit("$[1]"), F.lit("string"))
        return F.when(second == x["digest"], F.call_function("variant_get", x["listed"], F.lit("$[0]")))

    # as an array's element the parsed text is a value; otherwise it would be parsed for every use
    return F.transform(F.array(F.struct(listed.alias("listed"), digest.alias("digest"))), whole)[0]


def computed_once(value: Column) -> Column:
    """``value`` as a column of its own, also for filters on it.

    Filters move below a plain column and repeat its expression wherever
    they read it; they stay above an exploded one.
    """
    return F.explode(F.array(value))


def parsed_once(payload: Column) -> Column:
    """:func:`parse`, computed once however many fields are read."""
    return computed_once(parse(payload))


def trimmed(s: Column) -> Column:
    """Text without white space at its ends."""
    return F.trim(s, F.lit(WHITE_SPACE))


def millis_instant(s: Column) -> Column:
    """Epoch milliseconds, as text, as a timestamp; null outside the years 1 to 9999."""
    n = s.try_cast("bigint")
    return F.when(n.between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(n))


def is_object(v: Column) -> Column:
    return F.coalesce(F.call_function("schema_of_variant", v).startswith("OBJECT"), F.lit(False))


def object_text(payload: Column, v: Column) -> Column:
    """:func:`is_object` for ``v`` parsed from ``payload``, told by the first character."""
    return F.coalesce(v.isNotNull() & F.ltrim(payload, F.lit(" \t\n\r")).startswith("{"), F.lit(False))


def field(v: Column, name: str) -> Column:
    return F.call_function("variant_get", v, F.lit(f"$.{name}"))


def json_type(v: Column, name: str) -> Column:
    """Type name of a field (``BIGINT``, ``DECIMAL(4,2)``, ``DOUBLE``, ``STRING``, ``VOID``...)."""
    return F.call_function("schema_of_variant", field(v, name))


def _get(v: Column, name: str, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{name}"), F.lit(type_name))


def is_number(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_integer(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$")


def is_string(v: Column, name: str) -> Column:
    return json_type(v, name) == "STRING"


def text(v: Column, name: str) -> Column:
    """A JSON string field as text; null for any other JSON type."""
    return F.when(is_string(v, name), _get(v, name, "string"))


def integer(v: Column, name: str) -> Column:
    """A JSON integer as a long, else null."""
    return F.when(is_integer(v, name), _get(v, name, "bigint"))


def raw_text(v: Column, name: str) -> Column:
    """The field rendered as text: a string's content, a number's digits, else JSON text."""
    return _get(v, name, "string")


def number_from_text(text: Column) -> Column:
    """A finite double from text that, trimmed, is a decimal literal; else null.

    Applied to ``raw_text`` this accepts JSON numbers (whose text is always
    a decimal literal) and numeric strings alike, with one value extraction
    per field.
    """
    s = trimmed(text)
    x = F.when(s.rlike(DECIMAL_LITERAL), s.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def is_integer_type(type_name: Column) -> Column:
    """Whether a ``json_type`` names a JSON integer."""
    return type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | type_name.rlike(r"^DECIMAL\([0-9]+,0\)$")


def iso_instant(s: Column) -> Column:
    """ISO-8601 text with a UTC offset as a timestamp, else null."""
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(s))
