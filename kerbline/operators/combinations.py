"""Aggregate a group's values into a single delimited string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from kerbline.operators.keys import join_many_to_one


def concat_sorted_values(
    value_col: str, separator: str, count_col: str | None = None
) -> Column:
    """Return an aggregate that concatenates a group's non-null values in code point order.

    If ``count_col`` is given, each row's value is repeated that many times.
    """
    if count_col is None:
        return array_join(sort_array(collect_list(value_col)), separator)
    value_counts = sort_array(
        collect_list(when(col(value_col).isNotNull(), struct(value_col, count_col)))
    )
    repeated_values = transform(
        value_counts,
        lambda row: array_repeat(row[value_col], row[count_col].cast("int")),
    )
    return array_join(flatten(repeated_values), separator)


def build_combination_signature(separator: str) -> list[Column]:
    """Return aggregates for a combination's length and fingerprint without building its string.

    The input must have one row per owner and distinct ``value``, with its count in ``times``.
    """
    return [
        expr(
            f"coalesce(sum((length(value) + {len(separator)}) * times), 0) AS text_length"
        ),
        expr("bit_xor(xxhash64(value, times)) AS fingerprint"),
    ]


def find_most_common_combination(
    value_counts: DataFrame, signatures: DataFrame, separator: str
) -> DataFrame:
    """Return the ``combination`` with the most owners per ``subject``, breaking ties lexically.

    ``value_counts`` has one row per ``subject``, ``owner`` and distinct ``value``, with its count
    in ``times``. ``signatures`` lists the subjects and owners to consider, with the columns from
    ``build_combination_signature``.

    A heavily skewed owner would produce a huge string, so candidates are pruned before strings are
    built. Equal strings have equal lengths, so a length is pruned if it has fewer owners than the
    most common signature.
    """
    clamped_signatures = signatures.withColumn(
        "text_length", greatest("text_length", lit(len(separator)))
    )
    candidate_lengths = (
        clamped_signatures.groupBy("subject", "text_length", "fingerprint")
        .count()
        .groupBy("subject", "text_length")
        .agg(F.sum("count").alias("at_most"), F.max("count").alias("at_least"))
        .withColumn("needed", F.max("at_least").over(Window.partitionBy("subject")))
        .filter("at_most >= needed")
    )
    candidate_owners = clamped_signatures.join(
        candidate_lengths, ["subject", "text_length"], "left_semi"
    )
    return (
        join_many_to_one(
            value_counts, candidate_owners, ["subject", "owner"], "left_semi"
        )
        .groupBy("subject", "owner")
        .agg(concat_sorted_values("value", separator, "times").alias("combination"))
        .groupBy("subject", "combination")
        .count()
        .groupBy("subject")
        .agg(
            expr("min_by(combination, struct(-count, combination)) AS combination"),
            F.max("count").alias("owners"),
        )
    )
