"""Text decoding and splitting."""

from pyspark.sql import Column, functions as F


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def fields_without_trailing_empties(line: Column, sep: str = ",") -> Column:
    """Split at every separator, then drop empty fields at the end of the list.

    ``"p,"`` gives one field, ``"p,,x"`` three and a blank line none, as a
    Java ``String.split`` would.
    """
    parts = F.split(line, sep, -1)
    # Position of the last non-empty field, 0 when all are empty.
    last = F.aggregate(
        F.transform(parts, lambda p, i: F.when(F.length(p) > 0, i + 1).otherwise(F.lit(0))),
        F.lit(0),
        lambda acc, x: F.greatest(acc, x),
    )
    return F.slice(parts, 1, last)
