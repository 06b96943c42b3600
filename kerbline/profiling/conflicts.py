"""Profile conflicting and multi-valued crash attributes and their most common combinations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kerbline.operators.combinations import (
    build_combination_signature,
    find_most_common_combination,
)
from kerbline.operators.keys import join_many_to_one
from kerbline.operators.summaries import create_literal_df, explode_into_rows, union_all
from kerbline.sources.files import materialise
from kerbline.sources.schemas import STAGED_COLUMNS
from kerbline.sources.staged import StagedSource, open_staged
from kerbline.warehouse.conditions import CONDITIONS, SEPARATOR

CONFLICT_SEPARATOR = " / "


def node_conflict_profile(spark: SparkSession, source: StagedSource) -> DataFrame:
    """Count crashes with conflicting values per node column, and find the most common conflict.

    A null conflicts with any non-null value. Conflicts are detected from each column's min and
    max, and individual values are collected only for the conflicting cells.
    """
    columns = STAGED_COLUMNS["accident_node"][1:]
    nodes = open_staged(spark, source)["accident_node"].filter(
        "accident_no IS NOT NULL"
    )
    distinct_nodes = nodes.selectExpr("accident_no AS owner", *columns).distinct()
    format_conflict_expr = (
        "min({0}) <> max({0}) OR count({0}) NOT IN (0, count(*)) AS {0}_differs".format
    )
    conflicts = (
        distinct_nodes.groupBy("owner")
        .agg(*(expr(format_conflict_expr(name)) for name in columns))
        .filter(" OR ".join(f"{name}_differs" for name in columns))
    )
    unpivoted = explode_into_rows(
        join_many_to_one(distinct_nodes, conflicts, ["owner"]),
        ("subject", "differs", "value"),
        [(name, expr(f"{name}_differs"), expr(name)) for name in columns],
        keep=["owner"],
    )
    conflicting_values = (
        unpivoted.filter("differs AND value IS NOT NULL").drop("differs").distinct()
    )
    value_counts = materialise(conflicting_values, "conflicts").withColumn(
        "times", lit(1)
    )
    signatures = value_counts.groupBy("subject", "owner").agg(
        *build_combination_signature(CONFLICT_SEPARATOR)
    )
    return _merge_findings_by_subject(
        columns,
        signatures.groupBy("subject").count(),
        find_most_common_combination(value_counts, signatures, CONFLICT_SEPARATOR),
    ).toDF(
        "column_name",
        "conflicting_crashes",
        "commonest_conflict",
        "commonest_conflict_crashes",
    )


def multi_valued_condition_profile(
    spark: SparkSession, source: StagedSource
) -> DataFrame:
    """Count crashes with multiple weather, surface or movement codes; find the top combinations."""
    staged = open_staged(spark, source)
    condition_values = union_all(
        staged[condition.source].selectExpr(
            f"'{condition.source}' AS subject",
            "accident_no AS owner",
            f"{condition.description} AS value",
        )
        for condition in CONDITIONS
    )
    value_counts = (
        condition_values.filter("owner IS NOT NULL")
        .groupBy("subject", "owner", "value")
        .agg(expr("count(*) AS times"))
    )
    signatures = value_counts.groupBy("subject", "owner").agg(
        expr("sum(times) AS listed"), *build_combination_signature(SEPARATOR)
    )
    totals = signatures.groupBy("subject").agg(
        expr("count(*) AS crashes"),
        expr("count_if(listed > 1) AS crashes_with_several"),
        expr("max(listed) AS max_values_per_crash"),
    )
    most_common = find_most_common_combination(
        value_counts, signatures.filter("listed > 1"), SEPARATOR
    )
    renames = {
        "subject": "table_name",
        "combination": "commonest_combination",
        "owners": "commonest_combination_crashes",
    }
    tables = [condition.source for condition in CONDITIONS]
    return _merge_findings_by_subject(tables, totals, most_common).withColumnsRenamed(
        renames
    )


def _merge_findings_by_subject(
    subjects: Sequence[str], *findings: DataFrame
) -> DataFrame:
    """Merge the columns of all ``findings`` into one row per subject; counts default to zero."""
    subject_rows = [{"subject": subject} for subject in subjects]
    combined = union_all(
        [
            create_literal_df(
                findings[0].sparkSession, subject_rows, "struct<subject string>"
            ),
            *findings,
        ]
    )
    agg_exprs = (expr(f"max({name}) AS {name}") for name in combined.columns[1:])
    return combined.groupBy("subject").agg(*agg_exprs).fillna(0)
