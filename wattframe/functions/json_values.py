"""JSON checks on text and variant columns.

Messages arrive as bytes.  They are decoded, trimmed and parsed into Spark's
VARIANT type, whose parser is strict: NaN, Infinity and repeated object keys
make a document invalid.  Field types are then read with ``schema_of_variant``
so that, for example, the number 5 and the text "5" stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a payload: the characters Python's str.strip()
# removes, i.e. ASCII tab, line feed, vertical tab, form feed, carriage
# return, the separators 0x1c-0x1f, space, 0x85, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Variant type names of JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def trim_space(text: Column) -> Column:
    """Remove white space (including Unicode separators) around ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def utf8_text(payload: Column) -> Column:
    """Decode a binary payload as UTF-8 text; null when the bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# Closing element of the wrapper array used by strict_parse_json (an escaped
# control character, so it cannot be confused with message text).
_END_TEXT = "\\u0001eod"
_END_VALUE = "\u0001eod"


def strict_parse_json(text: Column) -> Column:
    """Parse ``text`` as exactly one strict JSON value, or return null.

    Spark's parser stops after the first complete value and ignores what
    follows (``null,`` or ``{"a":1}}`` parse).  The text is therefore parsed
    as the first element of an array closed by a known second element; it is
    one JSON value exactly when that array has two elements and the second
    is the closing one.  NaN, Infinity and repeated keys stay invalid.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_TEXT}"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_VALUE)) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def message_doc(text: Column) -> Column:
    """Variant of trimmed message text: the JSON value if it is strict JSON, else the text as a JSON string."""
    return F.coalesce(strict_parse_json(text), text.cast("variant"))


def field_type(doc: Column, path: str) -> Column:
    """Variant type name of the field at ``path``: 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def is_number_type(type_name: Column) -> Column:
    return F.coalesce(type_name.rlike(_NUMBER_TYPE), F.lit(False))


def is_integer_type(type_name: Column) -> Column:
    return F.coalesce(type_name.rlike(_INTEGER_TYPE), F.lit(False))


def is_present(type_name: Column) -> Column:
    """A field that exists and is not JSON null."""
    return type_name.isNotNull() & (type_name != F.lit("VOID"))


def json_number(doc: Column, path: str) -> Column:
    """The field at ``path`` as double when it is a JSON number, else null."""
    return F.when(is_number_type(field_type(doc, path)), F.try_variant_get(doc, path, "double"))


def json_text(doc: Column, path: str) -> Column:
    """The field at ``path`` when it is JSON text, else null."""
    return F.when(field_type(doc, path) == F.lit("STRING"), F.try_variant_get(doc, path, "string"))
