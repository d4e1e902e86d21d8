"""Reply trees: parent resolution, depth and root, and reply counts.

Comments form a forest through ``parent_id``: ``t1_X`` names comment X and
``t3_...`` marks a top-level comment. Trees can be hundreds of levels deep
with long single chains, and one post can hold a large share of all
comments, so nothing here walks a tree in one task. Both algorithms use
pointer doubling: every iteration is one distributed join that doubles the
distance each node has covered, so a tree of depth d needs about log2(d)
iterations. Each iteration is checkpointed to the shared checkpoint folder to
cut lineage (the plans would otherwise grow exponentially), and a run that
takes more iterations than any acyclic forest could need raises, because
only a cycle can cause that.

``scope`` columns split the forest into independent forests (for example a
run date); ids only link within the same scope.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.session import settled


class CycleError(ValueError):
    """Raised when the parent links of a comment forest contain a cycle."""


def _named_parent():
    return F.when(F.col("parent_id").startswith("t1_"), F.substring(F.col("parent_id"), 4, 1 << 30))


def comment_links(comments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One node per (scope, id) with the parent comment that it names, present or not.

    This is all that ``reply_counts`` needs, and takes no join.
    """
    return comments.select(*scope, "id", "post_id", _named_parent().alias("parent"))


def comment_nodes(comments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One node per (scope, id): its parent comment id, top-level flag, post.

    ``comments`` must already hold one row per (scope, id). The parent is the
    id named by a ``t1_`` parent_id when that comment exists in the same
    scope; otherwise the chain ends at this node. ``top_level`` is true when
    parent_id starts with ``t3_``.
    """
    scope = list(scope)
    named = comments.select(
        *scope, "id", "post_id",
        _named_parent().alias("named_parent"),
        F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).alias("top_level"))
    ids = comments.select(*scope, F.col("id").alias("named_parent"), F.lit(True).alias("__present"))
    linked = named.join(ids, scope + ["named_parent"], "left")
    return linked.select(
        *scope, "id", "post_id",
        F.when(F.col("__present"), F.col("named_parent")).alias("parent"),
        "top_level")


def _checkpoint(df: DataFrame) -> DataFrame:
    return settled(df, "threads")


def _iteration_limit(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 1) + 1))) + 2


def depth_and_root(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Depth (1 for a chain's top) and the top node reached from each node.

    Pointer jumping: each node keeps ``top`` (the farthest ancestor found),
    ``dist`` (edges to it) and ``nxt`` (the parent of ``top``). A node whose
    ``nxt`` is set takes over the state of ``nxt`` in one join, doubling its
    reach. Returns scope, id, post_id, depth, root_id and complete, where
    complete means the chain ends at a top-level comment rather than at an
    absent parent.
    """
    scope = list(scope)
    state = nodes.select(*scope, "id", F.col("id").alias("top"), F.lit(0).cast("long").alias("dist"),
                         F.col("parent").alias("nxt"))
    state = _checkpoint(state)
    n = state.count()
    limit = _iteration_limit(n)
    it = 0
    while True:
        active = state.where(F.col("nxt").isNotNull())
        if active.isEmpty():
            break
        it += 1
        if it > limit:
            raise CycleError("reply links contain a cycle")
        look = state.select(*scope, F.col("id").alias("nxt"), F.col("top").alias("t2"),
                            F.col("dist").alias("d2"), F.col("nxt").alias("n2"))
        jumped = active.join(look, scope + ["nxt"], "inner").select(
            *scope, "id", F.col("t2").alias("top"), (F.col("dist") + 1 + F.col("d2")).alias("dist"),
            F.col("n2").alias("nxt"))
        state = _checkpoint(state.where(F.col("nxt").isNull()).unionByName(jumped))
    tops = nodes.select(*scope, F.col("id").alias("top"), F.col("top_level").alias("complete"))
    return (state.join(nodes.select(*scope, "id", "post_id"), scope + ["id"])
            .join(tops, scope + ["top"])
            .select(*scope, "id", "post_id", (F.col("dist") + 1).alias("depth"),
                    F.col("top").alias("root_id"), "complete"))


def reply_counts(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Replies at every depth for each node: scope, id, post_id, num_replies.

    A parent that is not among the nodes counts as none. ``size`` counts a node and
    the replies found so far, ``waiting`` its direct replies whose own size is open.
    Each pass hands the sizes of finished nodes to their parents and goes on with the
    unfinished ones. Few comments have replies, so a pass is much smaller than the one
    before. Once it is not, long chains are left, and these are counted by doubling.
    """
    scope = list(scope)
    nodes = _checkpoint(nodes.select(*scope, "id", "post_id", "parent").dropna(subset=scope + ["id"]))
    children = nodes.where("parent is not null").groupBy(*scope, F.col("parent").alias("id")).agg(F.count("*").alias("waiting"))
    state = _checkpoint(nodes.join(children, scope + ["id"], "left").select(
        *scope, "id", "post_id", "parent", F.lit(1).cast("long").alias("size"), F.coalesce("waiting", F.lit(0)).alias("waiting")))
    found, before, left = [], state.count(), state.where("waiting > 0").count()
    while left and 3 * left <= 2 * before:
        finished = state.where("waiting = 0")
        found.append(finished)
        handed = finished.where("parent is not null").groupBy(*scope, F.col("parent").alias("id")).agg(F.sum("size").alias("gained"), F.count("*").alias("n"))
        state = _checkpoint(state.where("waiting > 0").join(handed, scope + ["id"], "left").select(
            *scope, "id", "post_id", "parent", (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size"),
            (F.col("waiting") - F.coalesce("n", F.lit(0))).alias("waiting")))
        before, left = left, state.where("waiting > 0").count()
    found.append(_doubled(state, scope) if left else state)
    return reduce(DataFrame.unionByName, [f.select(*scope, "id", "post_id", (F.col("size") - 1).alias("num_replies")) for f in found])


def _doubled(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """Nodes with the sizes of all nodes below them added to their own.

    Each node keeps one row: ``size`` covers itself and its descendants closer
    than the distance of ``jump``, its farthest known ancestor. An iteration adds
    to every node the sizes of the nodes that jump to it, then doubles the jumps.
    The sums are partial (map-side) aggregations, so a node with very many
    replies does not overload one task.
    """
    state = nodes.select(*scope, "id", "post_id", F.col("parent").alias("jump"), "size")
    # A chain has at most one edge per node, so the edge count bounds depth.
    limit = _iteration_limit(state.where("jump is not null").count() + 1)
    it = 0
    while not state.where("jump is not null").isEmpty():
        it += 1
        if it > limit:
            raise CycleError("reply links contain a cycle")
        jumping = state.where("jump is not null")
        gained = jumping.groupBy(*scope, F.col("jump").alias("id")).agg(F.sum("size").alias("gained"))
        grown = state.join(gained, scope + ["id"], "left").select(
            *scope, "id", "post_id", "jump", (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size"))
        further = jumping.select(*scope, F.col("id").alias("jump"), F.col("jump").alias("next"))
        state = _checkpoint(grown.join(further, scope + ["jump"], "left").select(
            *scope, "id", "post_id", F.col("next").alias("jump"), "size"))
    return state
