"""JSON renderings of result rows and flat events."""

from pyspark.sql import Column, functions as F

from viewtide.schemas import FLAT_EVENT_FIELDS


def stats_message(genre_id: str = "genreId", genre: str = "genre", products: str = "products",
                  cnt: str = "cnt", location: str = "location") -> Column:
    """The five-field message consumers receive.  The count is written as a
    decimal string; null fields are left out of the object."""
    return F.to_json(
        F.struct(
            F.col(genre_id).alias("genreId"),
            F.col(genre).alias("genre"),
            F.col(products).alias("products"),
            F.col(cnt).cast("string").alias("count"),
            F.col(location).alias("location"),
        )
    )


def flat_event_json() -> Column:
    """One flat event as a JSON object of its sixteen fields; nulls left out,
    ``serverTimestamp`` a number."""
    return F.to_json(F.struct(*[F.col(n) for n in FLAT_EVENT_FIELDS]))
