"""Read population by council and year from a spreadsheet with one column per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, trim, upper

from kerbline.functions import parsing
from kerbline.sources.csv_files import read_csv_cells

TITLE_ROWS = 6
SHEET_YEARS = range(2001, 2026)
# The area codes of this state's councils; the sheet also lists other states and totals.
COUNCIL_CODE_RANGE = (20000, 28999)
# Council name prefixes and suffixes that appear in the sheet but not in the crash data.
NAME_AFFIXES = (" (Sth.)", "Greater ")

SHEET_TABLE = "population_sheet"
_CELL_COLUMNS = [f"column_{position}" for position in range(1, len(SHEET_YEARS) + 3)]
_CELL_SCHEMA = ", ".join(f"{name} string" for name in _CELL_COLUMNS)


def read_population_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged sheet: ``sheet_row``, area code, area name and one column per year."""
    reader = spark.read.schema(f"sheet_row bigint, {_CELL_SCHEMA}")
    return reader.parquet(f"{folder}/{SHEET_TABLE}.parquet")


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet's CSV export with the staged schema. Title rows may be short or blank."""
    return read_csv_cells(spark, path, _CELL_SCHEMA, "sheet_row")


def parse_council_populations(sheet_df: DataFrame) -> DataFrame:
    """Unpivot council rows by year, drop null populations and match names to the crash data."""
    years = [str(year) for year in SHEET_YEARS]
    council_name = col("source_name")
    for affix in NAME_AFFIXES:
        council_name = replace(council_name, lit(affix))
    return (
        sheet_df.toDF("sheet_row", "lga_code", "source_name", *years)
        .withColumn("lga_code", parsing.number("lga_code"))
        .filter(
            (col("sheet_row") > TITLE_ROWS)
            & col("lga_code").between(*COUNCIL_CODE_RANGE)
        )
        .unpivot(["sheet_row", "lga_code", "source_name"], years, "year", "cell")
        .select(
            "sheet_row",
            col("year").cast("int"),
            "lga_code",
            "source_name",
            upper(trim(council_name)).alias("lga_name"),
            parsing.number("cell").cast("bigint").alias("population"),
        )
        .filter("population IS NOT NULL")
    )
