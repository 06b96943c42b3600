"""Read the landing zone, where each row holds the full content of one small downloaded file.

Rows with the same ``file_id`` are duplicates. All processing runs in the JVM, one file per row, so
it scales with the number of files. Snapshot files too large for a row are read by ``csv_files``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    from_csv,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from kerbline.functions.categories import first_match
from kerbline.operators.ordering import with_previous_row
from kerbline.sources.files import Folder, read_whole_files
from kerbline.sources.schemas import (
    CSV_DIALECT,
    CSV_FIELD_PATTERN,
    HEADER_SEPARATOR_PATTERN,
    ROW_NUMBER,
    STAGED_COLUMNS,
    require_columns,
    build_text_schema,
)

LANDING_TABLE = "landing_file.parquet"
LANDING_SCHEMA = (
    "file_id bigint, file_name string, url string, listed_bytes bigint,"
    " source_last_modified timestamp_ntz, downloaded_at timestamp_ntz, content string"
)
LandingSource = str | DataFrame

# Spark parses one CSV record at a time, so these RFC 4180 patterns split a file into records.
# All quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED_PATTERN = '"[^"]*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN})++'
_HEADER_FIELD_PATTERN = rf'\G(?:[^",]++|{_QUOTED_PATTERN})*+,'
_FILE_START_PATTERN = r"\A\x{FEFF}?+"


def open_landing(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Return landing rows from a DataFrame, a folder with a landing table, or a download folder."""
    if is_download_folder(spark, source):
        return read_landing_folder(spark, source)
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{source}/{LANDING_TABLE}")


def is_download_folder(spark: SparkSession, source: LandingSource) -> bool:
    """Return whether ``source`` holds raw files, and therefore only the latest version of each."""
    return not isinstance(source, DataFrame) and not Folder(spark, source).has(
        LANDING_TABLE
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as landing rows. A modified file gets a new ID."""
    epoch = "TIMESTAMP_NTZ'1970-01-01'"
    modified_at_sql = (
        f"{epoch} + unix_millis(modificationTime) * INTERVAL '0.001' SECOND"
    )
    return read_whole_files(spark, folder).selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "path AS url",
        "length AS listed_bytes",
        f"{modified_at_sql} AS source_last_modified",
        f"{modified_at_sql} AS downloaded_at",
        "string(content) AS content",
    )


def build_manifest(
    files_df: DataFrame, previous_manifest_df: DataFrame | None = None
) -> DataFrame:
    """Return each file's size, checksum and whether a size check would have skipped its download.

    ``content_changed`` detects edits that the size check misses. Content is hashed map-side and
    never shuffled. ``previous_manifest_df`` supplies earlier versions that are no longer present.
    """
    metadata_df = files_df.selectExpr(
        "* EXCEPT (content)",
        "bigint(octet_length(content)) AS bytes",
        "sha2(content, 256) AS sha256",
    ).distinct()
    versions_df = metadata_df.withColumn("is_current", lit(True))
    if previous_manifest_df is not None:
        versions_df = versions_df.union(
            previous_manifest_df.select(*metadata_df.columns, lit(False))
        )
    order_by = ["is_current", "downloaded_at", "file_id"]
    current_df = with_previous_row(
        versions_df, "url", order_by, ["bytes", "sha256"]
    ).filter("is_current")
    cases = [
        ("predecessor IS NULL", "new"),
        ("listed_bytes = predecessor.bytes", "skipped"),
    ]
    status = first_match(cases, otherwise="replaced")
    content_changed = expr("sha256 <> predecessor.sha256")
    return current_df.select(
        *metadata_df.columns,
        status.alias("status"),
        content_changed.alias("content_changed"),
    )


def schema_drift_check(
    spark: SparkSession, source: LandingSource, strict: bool = False
) -> DataFrame:
    """Compare each incoming CSV file's header with the declared columns of its table.

    With ``strict``, schema drift raises an error reporting new, missing or reordered columns.
    """
    status_df = _with_schema_drift_status(open_landing(spark, source))
    if strict:
        drifted_df = status_df.filter("names <> declared").select(
            "file_id", "table_name", "names"
        )
        if first_drifted := drifted_df.orderBy("file_id").first():
            file_id, table, actual_columns = first_drifted
            require_columns(
                f"file {file_id}: {table}", actual_columns, STAGED_COLUMNS[table]
            )
    columns = ("file_id", "table_name", "status", "new_columns", "missing_columns")
    return status_df.select(*columns).distinct()


def split_into_records(files_df: DataFrame) -> DataFrame:
    """Explode valid CSV files into one row per data ``record``, plus one row for every file.

    The file-level row has record number 0. A rejected file has only that row, with the reason in
    ``refusal`` and the full content in ``record``. The entire file is rejected if its header has
    drifted or any record has the wrong number of fields.
    """
    status_df = _with_schema_drift_status(files_df.dropDuplicates(["file_id"]))
    records = when(
        col("refusal").isNull(), regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    ).otherwise(array("content"))
    return (
        status_df.withColumn("refusal", _get_rejection_reason())
        .select(
            "file_id",
            "table_name",
            "source_last_modified",
            "downloaded_at",
            "refusal",
            posexplode(records).alias(ROW_NUMBER, "record"),
        )
        .withColumn(ROW_NUMBER, col(ROW_NUMBER).cast("bigint"))
    )


def get_rejected_files(records_df: DataFrame) -> DataFrame:
    """Return the rejected files in ``split_into_records`` output, with their reason and content."""
    rejected_df = records_df.filter("refusal IS NOT NULL")
    return rejected_df.selectExpr(
        "file_id", "table_name", "refusal AS reason", "record AS content"
    )


def parse_staged_records(
    records_df: DataFrame, table: str, *passthrough_columns: str
) -> DataFrame:
    """Parse one table's records into its declared string columns. Empty fields become null."""
    fields = from_csv("record", build_text_schema(table).simpleString(), CSV_DIALECT)
    table_df = records_df.filter(f"table_name = '{table}' AND {ROW_NUMBER} > 0")
    # The generator blocks predicate pushdown, which would reparse the record for each filter.
    return table_df.select(
        "file_id", ROW_NUMBER, *passthrough_columns, inline(array(fields))
    )


def _with_schema_drift_status(files_df: DataFrame) -> DataFrame:
    """Filter to CSV files and add ``table_name``, drift ``status``, and new and missing columns."""

    def normalize_header(header: Column) -> Column:
        return btrim(
            regexp_replace(lower(header), HEADER_SEPARATOR_PATTERN, "_"), lit("_")
        )

    headers = regexp_extract_all(
        expr("IF(header = '', '', header || ',')"), lit(_HEADER_FIELD_PATTERN), 0
    )
    names = transform(headers, normalize_header)
    status = first_match(
        [
            ("declared IS NULL", "unknown_table"),
            ("names = declared", "ok"),
            ("size(new_columns) + size(missing_columns) = 0", "order_changed"),
        ],
        "columns_changed",
    )
    array_diff_sql = "coalesce(sort_array(array_except({}, {})), array())".format
    return (
        files_df.filter("endswith(file_name, '.csv')")
        .withColumns(
            {
                "table_name": expr("left(file_name, length(file_name) - 4)"),
                "header": regexp_extract(
                    "content", f"{_FILE_START_PATTERN}({_RECORD_PATTERN})", 1
                ),
            }
        )
        .withColumns(
            {
                "names": names,
                "declared": _build_per_table_expr(lambda c: expr(f"array{c}")),
            }
        )
        .withColumns(
            {
                "new_columns": expr(array_diff_sql("names", "declared")),
                "missing_columns": expr(array_diff_sql("declared", "names")),
            }
        )
        .withColumn("status", status)
    )


def _get_rejection_reason() -> Column:
    """Return an expression for a file's rejection reason, which is null for a valid file."""

    def all_records_match(quantifier: str) -> Column:
        record = f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){quantifier}+"
        return col("content").rlike(
            rf"{_FILE_START_PATTERN}{record}(?:\r?\n{record})*+(?:\r?\n)?\z"
        )

    is_valid_csv = _build_per_table_expr(
        lambda columns: all_records_match(f"{{{len(columns) - 1}}}")
    )
    drift_sql = "concat('new columns ', string(new_columns), ', missing ', string(missing_columns))"
    return first_match(
        [
            ("status = 'unknown_table'", "the file is named after no staged table"),
            ("status = 'order_changed'", expr("'reordered columns ' || string(names)")),
            ("status = 'columns_changed'", expr(drift_sql)),
        ],
        when(is_valid_csv, lit(None))
        .when(
            all_records_match("*"),
            "a record has another number of fields than the header",
        )
        .otherwise("quotes or line breaks are malformed"),
    )


def _build_per_table_expr(build_expr: Callable[[tuple[str, ...]], Column]) -> Column:
    """Build a CASE on ``table_name``, applying ``build_expr`` to each table's declared columns."""
    cases = (
        (f"table_name = '{t}'", build_expr(columns))
        for t, columns in STAGED_COLUMNS.items()
    )
    return first_match(cases)
