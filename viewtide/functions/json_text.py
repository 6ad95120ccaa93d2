"""Strict reading of text that should be one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# A fraction or exponent that a JSON parser would write in another way.
_REWRITTEN_NUMBER = r"[:\[,]\s*-?[0-9]+[.eE]"
# Everything before a number, strings as a whole, and then a complete JSON
# number.  Behind anything else that begins like one nothing is replaced, so
# the parser gets to see what is wrong.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,\]}])"
)
_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the text"


def numbers_as_text(json: Column) -> Column:
    """JSON whose numbers are put in quotes where parsing would change their
    text, such as 1.10 or 1e5."""
    return F.when(json.rlike(_REWRITTEN_NUMBER), F.regexp_replace(json, _NUMBER, '$1"$2"')).otherwise(json)


def json_values(text: Column, schema: T.StructType, all_text: bool = False) -> Column:
    """The values in ``text`` with a mark behind them, for ``is_object`` and ``object_of``.

    ``all_text`` says that the schema has only text fields; numbers then keep their digits.

    The text is read as the start of a JSON list whose last element is a hash of
    the text.  Whatever stands behind an object is an error, a further value
    or, where it closes the list, hides the mark.  A field of another type than
    declared is null and doesn't spoil the rest.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    listed = F.concat(F.lit("["), numbers_as_text(text) if all_text else text, F.lit(f',{{"{_END}":"'), F.xxhash64(text).cast("string"), F.lit('"}]'))
    return F.from_json(listed, T.ArrayType(marked), _OPTIONS)


def is_object(values: Column, text: Column) -> Column:
    """Whether ``json_values`` found exactly one JSON object in ``text``."""
    mark = F.get(values, F.lit(1))[_END] == F.xxhash64(text).cast("string")
    return F.coalesce((F.size(values) == 2) & F.get(values, F.lit(0)).isNotNull() & mark, F.lit(False))


def object_of(values: Column) -> Column:
    return F.get(values, F.lit(0))
