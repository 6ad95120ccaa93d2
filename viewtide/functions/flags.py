"""The product-view flag."""

from pyspark.sql import Column, functions as F

VIEW_FLAG = "1"


def is_view(flag: Column) -> Column:
    """A product view has the flag exactly equal to the string "1".

    "true", "01", " 1", "1 " and "0" are not views; a null flag is not a view.
    """
    return F.coalesce(flag == F.lit(VIEW_FLAG), F.lit(False))
