"""Jobs that run a subset of the data quality checks and append the results to the audit trail.

Each run appends under its own id; ``RunStore(spark, output_dir).history(table)`` reads all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.quality import checks, constraints
from kerbline.quality.report import CORE_TABLES, report_store, write_quality_report
from kerbline.quality.rules import crash_rules, detail_rules
from kerbline.session import run_concurrently
from kerbline.sources.runs import RunStore, publish_run
from kerbline.sources.schemas import DETAIL_KEYS
from kerbline.warehouse.access import (
    Source,
    Warehouse,
    building,
    open_warehouse,
    open_with_tables,
)
from kerbline.warehouse.tables import STAR_TABLES


def crash_rule_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count failures for each of the nine validation rules on the crash file."""
    warehouse = open_warehouse(spark, source)
    results = checks.rule_results(warehouse, crash_rules(warehouse.staged.run_date))
    return _append_audit_rows(results, output_dir, checks.RESULTS_TABLE).drop(
        "table_name", "description"
    )


def detail_rule_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count failures for each of the eighteen validation rules on the location and detail files."""
    warehouse = open_warehouse(spark, source).screened_once("crash_id")
    results = checks.rule_results(warehouse, detail_rules(warehouse.staged.run_date))
    return _append_audit_rows(results, output_dir, checks.RESULTS_TABLE).drop(
        "description"
    )


def core_flag_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count the cleaned rows with each of the twelve data quality flags."""
    results = checks.flag_results(open_warehouse(spark, source))
    audit_rows = _append_audit_rows(results, output_dir, checks.RESULTS_TABLE)
    return audit_rows.select("table_name", "rule_id", "rows_checked", "rows_failed")


def crash_quality_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid crash's flags and the underlying raw person and vehicle row counts."""
    return open_warehouse(spark, source).table("crash_flag").drop("crash_id")


def rejected_records(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that fails a reject rule, once per rule, with its raw values."""
    rejected = checks.rejected_rows(open_warehouse(spark, source))
    return _append_audit_rows(rejected, output_dir, checks.QUARANTINE_TABLE)


def constraint_audit(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check all core and star table constraints; return results for those raw data can violate.

    With ``strict``, a violation among the accepted rows raises an error after the results are
    written, as it does in a full load.
    """
    warehouse = open_with_tables(spark, source, *STAR_TABLES, *constraints.PRIMARY_KEYS)
    with publish_run(spark, output_dir, "audit") as run:
        source_results, table_results = run_concurrently(
            spark,
            lambda: constraints.audit_source(warehouse, run),
            lambda: constraints.audit_tables(warehouse, run),
        )
    if strict:
        constraints.require_no_violations(source_results, table_results)
    return source_results


def quality_report_summary(
    spark: SparkSession, source: Source, run_id: int | None = None
) -> DataFrame:
    """Return the summary counts from a load's quality report, writing the report first if missing.

    ``run_id`` selects a load of the warehouse ``source`` and defaults to the latest successful one.
    Raises an error if no such load exists. For staged files, only the report's dependencies are
    built first: the core tables and the audit trail.
    """
    if run_id is None:
        warehouse = open_warehouse(spark, source).as_loaded()
    else:
        warehouse = Warehouse.of_run(RunStore(spark, source).open(run_id)).as_loaded()
    if warehouse.run is None:
        with building(spark, warehouse.staged, None, "quality") as warehouse:
            warehouse.find_unusable_keys(*DETAIL_KEYS)
            warehouse.store("valid_crash", "crash_flag", *CORE_TABLES.values())
            checks.write_audit_trail(warehouse)
    report = report_store(warehouse.run).latest() or write_quality_report(warehouse)
    return report.read("summary")


def _append_audit_rows(
    df: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    with publish_run(df.sparkSession, output_dir, "audit") as run:
        return run.write_audit(table_name, df)
