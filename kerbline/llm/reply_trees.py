"""Select conversation paths from reply trees using only Spark SQL.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered by the parent
links (2nd, 4th, 8th ancestor and so on). Messages with no ancestor at that distance are dropped, so
the data shrinks with each iteration and the iteration count is logarithmic in the thread depth.
The traversal uses only ids; texts are joined to the selected paths afterwards.

The texts of a normal-sized tree are shuffled once, to the partition that assembles its paths. For
a large tree, texts are first joined by message key, and the result is partitioned by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, row_number, struct

from kerbline.llm.documents import stored
from kerbline.operators.keys import join_many_to_one, count_rows_by_key

# The message id comes first because ``join_many_to_one`` handles skew on the first join key.
_MESSAGE_KEY = ["message_id", "conv_id"]
_PATH_KEY = ["leaf_id", "conv_id"]

# Partition key of the ``select_best_paths`` output. A path is never split across bundles.
BUNDLE_KEY = ["conv_id", "bundle"]


def select_best_paths(
    messages: DataFrame,
    branches: int | None = 1,
    replies: DataFrame | None = None,
    large_tree: int = 10_000,
) -> DataFrame:
    """Return the turns of each conversation's top ``branches`` root-to-leaf paths (all if None).

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``.
    Parents and scores may instead come from a separate ``replies`` table keyed by both ids.
    Paths are ranked by the mean of their non-null scores, with unscored paths last. Ties are broken
    by longer path, then by lower leaf id. The output columns are ``conv_id``, ``branch`` (1-based
    rank), ``path_score``, ``turn`` (0-based), ``message_id``, ``role``, ``text`` and ``bundle``.

    A message with a null or missing parent is a root. Rows missing either id, and messages whose
    ancestors form a cycle, are excluded. Duplicate messages are merged by taking the maximum
    parent, score and (role, text) pair independently. A tree is split across tasks if its message
    count plus selected turn count exceeds ``large_tree``; this does not affect the selected paths.
    """
    by_message = (
        (messages if replies is None else replies)
        .dropna(subset=_MESSAGE_KEY)
        .groupBy(_MESSAGE_KEY)
    )
    links = by_message.agg(
        F.max("parent_id").alias("parent_id"), F.max("score").alias("score")
    )
    links = stored(links, "reply-links")
    path_nodes = stored(_expand_leaf_paths(links), "paths")

    paths = (
        join_many_to_one(path_nodes, links.drop("parent_id"), _MESSAGE_KEY)
        .groupBy(_PATH_KEY)
        .agg(avg("score").alias("path_score"), count("*").alias("turns"))
    )
    rank_order = (desc("path_score"), desc("turns"), "leaf_id")
    rank_window = Window.partitionBy("conv_id").orderBy(*rank_order)
    ranked_paths = paths.withColumn("branch", row_number().over(rank_window))
    if branches is not None:
        ranked_paths = ranked_paths.filter(col("branch") <= branches)

    numbered_turns = join_many_to_one(path_nodes, ranked_paths, _PATH_KEY).selectExpr(
        "conv_id", "branch", "path_score", "turns - 1 - height AS turn", "message_id"
    )
    turns = stored(numbered_turns, "turns")
    tree_sizes = count_rows_by_key(
        links.select("conv_id").union(turns.select("conv_id")), ["conv_id"]
    )
    large_trees = stored(
        tree_sizes.filter(col("row_count") > large_tree), "large-trees"
    )
    return _join_message_contents(turns, messages, large_trees)


def _join_message_contents(
    turns: DataFrame, messages: DataFrame, large_trees: DataFrame
) -> DataFrame:
    """Add ``role`` and ``text`` to each turn and repartition by ``BUNDLE_KEY``."""
    contents = messages.dropna(subset=_MESSAGE_KEY).select(
        *_MESSAGE_KEY, struct("role", "text").alias("content")
    )
    small_tree_rows = (
        turns.unionByName(contents, allowMissingColumns=True)
        .join(large_trees, "conv_id", "left_anti")
        .withColumn("bundle", lit(0))
    )
    large_tree_contents = (
        contents.join(large_trees, "conv_id", "left_semi")
        .groupBy(_MESSAGE_KEY)
        .agg(F.max("content").alias("content"))
    )
    large_tree_turns = join_many_to_one(
        turns, large_tree_contents, _MESSAGE_KEY
    ).withColumn("bundle", col("branch"))
    return (
        small_tree_rows.unionByName(large_tree_turns)
        .repartition(*BUNDLE_KEY)
        .withColumn(
            "content",
            F.max("content").over(Window.partitionBy(*BUNDLE_KEY, "message_id")),
        )
        .filter("branch IS NOT NULL")
        .select(*turns.columns, "content.*", "bundle")
    )


def _expand_leaf_paths(links: DataFrame) -> DataFrame:
    """Return a row per ``leaf_id`` and message on its path, with the ``height`` above the leaf."""
    messages = links.select(_MESSAGE_KEY)
    parents = links.selectExpr("parent_id AS message_id", "conv_id").distinct()
    jump_tables, cyclic_messages = _build_ancestor_jump_tables(links)
    leaves = messages.join(
        parents.union(cyclic_messages.select(_MESSAGE_KEY)), _MESSAGE_KEY, "left_anti"
    )
    path_nodes = leaves.selectExpr(
        "conv_id", "message_id AS leaf_id", "message_id", "0L AS height"
    )
    # Apply the longest jump first so that most row growth happens in the last joins.
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor = f"""filter(array(
            struct(message_id, height),
            struct(ancestor AS message_id, height + {2**power} AS height)
        ), step -> step.message_id IS NOT NULL)"""
        with_ancestors = join_many_to_one(path_nodes, jump_table, _MESSAGE_KEY, "left")
        path_nodes = with_ancestors.selectExpr(
            "conv_id", "leaf_id", f"inline({node_and_ancestor})"
        )
    return path_nodes


def _build_ancestor_jump_tables(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return jump tables to the 1st, 2nd, 4th... ``ancestor``, and messages with cyclic ancestry."""
    ancestor_key = ["ancestor", "conv_id"]
    parents = links.selectExpr(*_MESSAGE_KEY, "parent_id AS ancestor")
    existing_messages = links.selectExpr("message_id AS ancestor", "conv_id")
    jump_tables = []
    jump_table = stored(
        join_many_to_one(parents, existing_messages, ancestor_key), "jumps"
    )
    num_messages = links.count()
    while 2 ** len(jump_tables) < num_messages and not jump_table.isEmpty():
        jump_tables.append(jump_table)
        next_hops = jump_table.selectExpr(
            "message_id AS ancestor", "conv_id", "ancestor AS further"
        )
        next_table = join_many_to_one(jump_table, next_hops, ancestor_key).selectExpr(
            *_MESSAGE_KEY, "further AS ancestor"
        )
        jump_table = stored(next_table, "jumps")
    return jump_tables, jump_table
