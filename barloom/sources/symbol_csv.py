"""Read and write CSV exports with exactly one date-sorted ``<symbol>.csv`` file per symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import ENRICHED_FIELDS
from barloom.runtime.files import Location
from barloom.sources.named_files import read_lines, write_files

_SUFFIX = ".csv"


def write_by_symbol(
    df: DataFrame, folder: str, fields: Sequence[str] = ENRICHED_FIELDS
) -> tuple[int, int]:
    """Write a new export and return its symbol count and row count.

    Each file has a header and contains ``date`` and the fields at full precision, with nulls as
    empty cells. Rows with the same date are sorted by ``arrival``, so a reader that deduplicates
    by keeping the first line gets the first bar received.
    """
    cells = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("trade_date", *fields)
    )
    export_df = df.withColumn("file_name", F.concat("symbol", F.lit(_SUFFIX)))
    header = ",".join(["date", *fields])
    return write_files(
        export_df, folder, ["trade_date", "arrival"], F.concat_ws(",", *cells), header
    )


def read_by_symbol(
    spark: SparkSession, folder: str, fields: Sequence[str] = ENRICHED_FIELDS
) -> DataFrame:
    """Read an export, taking each ``symbol`` verbatim from its file name."""
    root, _, name = Location(spark, folder).full_path.rpartition("/")
    file_name = F.substring_index("file_path", "/", -1)
    lines = read_lines(spark, root, [name]).filter(~F.col("is_first"))
    return lines.withColumn("cells", F.split("line", ",")).select(
        F.left(file_name, F.length(file_name) - len(_SUFFIX)).alias("symbol"),
        F.get("cells", 0).try_cast("date").alias("trade_date"),
        *(
            F.nullif(F.get("cells", position), F.lit("")).cast("double").alias(field)
            for position, field in enumerate(fields, start=1)
        ),
    )
