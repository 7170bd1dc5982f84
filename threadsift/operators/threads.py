"""Thread-level jobs: comment counts per thread and reply-tree depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsift.operators.joins import COMMENT_PREFIX, THREAD_PREFIX, thread_id
from threadsift.operators.versions import latest_versions
from threadsift.sources.catalog import stored


def comments_per_submission(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Distinct comments and comment rows of every submission id, zero for threads without comments.

    Comments are aggregated per thread before the join.  The distinct count is
    planned as a two-level aggregation keyed first on (thread, comment id), so
    the thread holding a large share of all comments is spread over many tasks.
    """
    per_thread = comments.groupBy(thread_id(F.col("link_id")).alias("submission_id")).agg(
        F.count_distinct("id").alias("n_comments"), F.count(F.lit(1)).alias("n_rows")
    )
    threads = submissions.select(F.col("id").alias("submission_id")).distinct()
    out = threads.join(per_thread, "submission_id", "left")
    return out.select(
        "submission_id",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def comment_thread_depth(comments: DataFrame) -> DataFrame:
    """Depth of every comment in its reply tree and the id of its top-level ancestor.

    A comment replying to a thread (``t3_``) has depth 1 and is its own root.  A
    reply (``t1_``) to a comment in the dump has its parent's depth plus one.
    Replies to missing comments, other prefixes, parent cycles and all their
    descendants get null depth and root.

    Depth is found by pointer jumping: every unresolved comment keeps a pointer
    to an ancestor and the distance to it.  A round resolves the comments whose
    ancestor the last round resolved.  Of the others, a pointer moves on to its
    ancestor's own while that one is still unresolved, which doubles the distance
    covered, and waits where it was resolved just now.  A chain of length L takes
    about log2(L) rounds; once a round resolves nothing, only cycles and their
    descendants are left, which stay null.

    Each round reads only the previous round's results and the shrinking working
    set.  Both are stored in the session's checkpoint folder.
    """
    nodes = latest_versions(comments.select("id", "parent_id", "retrieved_on"), "id", "retrieved_on", ["parent_id"])
    nodes = stored(
        nodes.select(
            "id",
            F.when(F.col("parent_id").startswith(THREAD_PREFIX), F.lit("root"))
            .when(F.col("parent_id").startswith(COMMENT_PREFIX), F.lit("reply"))
            .alias("kind"),
            F.substring("parent_id", 4, 1 << 30).alias("parent"),
        )
    )
    roots = nodes.where(F.col("kind") == "root").select("id", F.lit(1).alias("depth"), F.col("id").alias("root_id"))
    parts = [roots]
    active = stored(nodes.where(F.col("kind") == "reply").select("id", F.col("parent").alias("anc"), F.lit(1).alias("dist")))
    while True:
        last = parts[-1].select(F.col("id").alias("anc"), F.col("depth").alias("anc_depth"), "root_id")
        newly = stored(active.join(last, "anc").select("id", (F.col("dist") + F.col("anc_depth")).alias("depth"), "root_id"))
        if newly.isEmpty():
            break
        parts.append(newly)
        rest = active.join(last, "anc", "left_anti")
        further = rest.select(F.col("id").alias("anc"), F.col("anc").alias("next_anc"), F.col("dist").alias("next_dist"))
        moved = rest.join(further, "anc").select("id", F.col("next_anc").alias("anc"), (F.col("dist") + F.col("next_dist")).alias("dist"))
        waiting = rest.join(newly.select(F.col("id").alias("anc")), "anc", "left_semi").select("id", "anc", "dist")
        active = stored(moved.unionByName(waiting))
    resolved = parts[0]
    for part in parts[1:]:
        resolved = resolved.unionByName(part)
    out = nodes.select("id").join(resolved, "id", "left")
    return out.select("id", F.col("depth").cast("int").alias("depth"), "root_id")
