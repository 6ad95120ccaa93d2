"""Successive loads of the product-location file.

Each load (rows with one ``loaded_at``) is a whole file that replaces the one
before it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from viewtide.operators.joins import bounded_broadcast
from viewtide.operators.stats import usable_location
from viewtide.operators.windows import SLIDE_S, expand_ticks
from viewtide.schemas import STAT_KEYS
from viewtide.sources.locations import locations_from_lines


def file_loads(lines: DataFrame) -> DataFrame:
    """``loaded_at, load, replaced_at``: every file, numbered in order; one row per load, whatever its lines hold."""
    order = Window.orderBy("loaded_at")
    return lines.select("loaded_at").distinct().select(
        "loaded_at", F.row_number().over(order).alias("load"), F.lead("loaded_at").over(order).alias("replaced_at")
    )


def location_history(lines: DataFrame) -> DataFrame:
    """From when until when each product was listed at each location, one row per unbroken run of files."""
    listed = locations_from_lines(lines, ["loaded_at"]).distinct().join(bounded_broadcast(file_loads(lines)), "loaded_at")
    # Inside a run of successive files, both numbers grow by one.
    place_in_order = F.row_number().over(Window.partitionBy("product", "location").orderBy("load"))
    return (
        listed.withColumn("run", F.col("load") - place_in_order)
        .groupBy("product", "location", "run")
        .agg(F.min("loaded_at").alias("listed_from"), F.max_by("replaced_at", "load").alias("listed_until"))
        .drop("run")
    )


def first_tick_from(ts: Column, slide_s: int = SLIDE_S) -> Column:
    """The first tick (epoch s) that isn't before ``ts``."""
    return F.ceil(F.unix_micros(ts) / F.lit(slide_s * 1_000_000)) * F.lit(slide_s)


def located_at_the_time(levels: DataFrame, lines: DataFrame) -> DataFrame:
    """Every tick of ``levels`` joined to the file in force at that tick.

    ``levels`` are segments of constant count (see ``windows.sliding_levels``).
    They are cut where a new file takes over, then joined on file and product,
    so a product's segments meet only the lines in force, not its whole history.
    """
    loads = file_loads(lines).select(
        first_tick_from(F.col("loaded_at")).alias("since"),
        F.coalesce(first_tick_from(F.col("replaced_at")), F.lit(2**62)).alias("until"),
        "loaded_at",
    )
    # One small struct per load of the file, whatever the number of its lines.
    files = loads.agg(F.collect_list(F.struct("since", "until", "loaded_at"))).scalar()
    in_force = F.filter("files", lambda f: (f["since"] < F.col("next_t")) & (f["until"] > F.col("t")))
    cut = (
        levels.where(F.col("products").isNotNull())
        .withColumn("files", files)
        .select(*STAT_KEYS, "level", "t", "next_t", F.explode(in_force).alias("file"))
        .select(*STAT_KEYS, "level", F.greatest("t", "file.since").alias("t"), F.least("next_t", "file.until").alias("next_t"),
                F.col("file.loaded_at").alias("loaded_at"))
        .where(F.col("t") < F.col("next_t"))
    )
    places = locations_from_lines(lines, ["loaded_at"]).where(usable_location()).withColumnRenamed("product", "products")
    return expand_ticks(cut.join(places, ["loaded_at", "products"]), STAT_KEYS, carry=("location", "loaded_at"))


def _spelling(code: Column) -> Column:
    """A product code without ASCII letter case and without spaces around it."""
    return F.btrim(F.translate(code, ascii_lowercase, ascii_uppercase), F.lit(" "))


def unlocated_causes(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """``products, views, cause, meant`` for every viewed value without a usable location.

    ``counts``: (products, views), each value once; ``lines``: the location
    file.  ``meant`` lists the located products that the value names but for
    letter case, spaces around a code, or several codes in one value.
    """
    usable = locations_from_lines(lines).where(usable_location()).select(F.col("product").alias("products")).distinct()
    rows = counts.join(usable, "products", "left_anti")
    spelled = usable.select(_spelling(F.col("products")).alias("spelling"), F.col("products").alias("product"))
    parts = rows.select("products", F.explode(F.split("products", ",")).alias("part"))
    meant = (
        parts.select("products", _spelling(F.col("part")).alias("spelling")).where("spelling != ''").join(spelled, "spelling")
        .groupBy("products").agg(F.array_sort(F.collect_set("product")).alias("meant"))
    )
    listed = lines.select(F.substring_index("line", ",", 1).alias("products"), F.lit(True).alias("listed")).distinct()
    cause = (
        F.when(F.coalesce(F.btrim("products", F.lit(" ")), F.lit("")) == "", "missing")
        .when(F.col("listed"), "no_location")
        .when(F.contains("products", F.lit(",")), "several_codes")
        .when(F.size("meant") > 0, "spelling")
        .otherwise("unknown")
    )
    found = rows.join(meant, "products", "left").join(listed, "products", "left")
    return found.select("products", "views", cause.alias("cause"), F.coalesce("meant", F.array().cast("array<string>")).alias("meant"))
