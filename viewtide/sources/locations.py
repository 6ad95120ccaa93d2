"""The product-location file: headerless ``product,location`` lines.

Each line is split at every comma and empty trailing fields are dropped;
the first two fields are kept.  No CSV quoting, no
trimming and no case change, so ``"p, Lima"`` gives ``" Lima"`` and
``"p,Quinvorstad, KV"`` gives ``"Quinvorstad"``.  Lines left with fewer than
two fields are not rows; they go to a rejects output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.text import fields_without_trailing_empties
from viewtide.session import delete_folder, run_folder
from viewtide.sources.tables import file_versions, read_table


def read_location_lines(spark: SparkSession, data_dir: str, table: str = "location_lines") -> DataFrame:
    """The location file as a table of lines (column ``line``)."""
    return read_table(spark, data_dir, table).select("line")


def read_location_text(spark: SparkSession, path: str) -> DataFrame:
    """The location file read as plain text, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


class LocationFile:
    """The location table of a text file or folder, parsed again only after it changed.

    Call it with a session.  The parsed table replaces that of the version before.
    """

    def __init__(self, path: str):
        self.path = path
        self._version: list[tuple[str, int, int]] | None = None
        self._table: tuple[str, DataFrame] | None = None

    def __call__(self, spark: SparkSession) -> DataFrame:
        version = file_versions(spark, self.path)
        if self._table is None or version != self._version:
            folder = run_folder(spark, "locations")
            locations_from_lines(read_location_text(spark, self.path)).write.parquet(folder)
            if self._table is not None:
                delete_folder(spark, self._table[0])
            self._version, self._table = version, (folder, spark.read.parquet(folder))
        return self._table[1]


def read_location_loads(spark: SparkSession, data_dir: str, table: str = "location_file_loads") -> DataFrame:
    """Every load of the location file: its lines with ``loaded_at``."""
    return read_table(spark, data_dir, table).select("loaded_at", "line")


def _split(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return lines.select(*(keep or []), "line", fields_without_trailing_empties(F.col("line")).alias("fields"))


def locations_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``product, location`` rows from location lines; repeated lines give
    repeated rows and a product may have several rows.  ``keep`` names further
    columns to carry."""
    return (
        _split(lines, keep)
        .where(F.size("fields") >= 2)
        .select(*(keep or []), F.get("fields", 0).alias("product"), F.get("fields", 1).alias("location"))
    )


def location_rejects(lines: DataFrame) -> DataFrame:
    """Lines that give no row: one row per distinct line text with the
    reason (``blank`` when nothing but commas, else ``no_location``) and
    how many times the line occurs."""
    return (
        _split(lines)
        .where(F.size("fields") < 2)
        .groupBy("line")
        .agg(
            F.when(F.size(F.first("fields")) == 0, F.lit("blank")).otherwise(F.lit("no_location")).alias("reason"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Products placed more than once, with their distinct locations sorted
    in binary order."""
    return (
        locations.groupBy("product")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("location")).alias("locations"))
        .where(F.col("rows") >= 2)
    )
