"""Remove what deleted authors wrote from everything that was stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators.versions import latest_by
from threadline.plans.ingest import normalized_exports
from threadline.plans.transform import HistoryStore
from threadline.session import work_path
from threadline.sources import landing, tables
from threadline.sources.folders import ConflictError, FolderTable

#: The values that stay in place of an item's author and words.
CLEARED_POST = {"author": "None", "title": None, "selftext": None, "url": None}
CLEARED_COMMENT = {"author": "None", "body": None}
CLEARED_HISTORY_POST = {"post_author": "None", "title": None, "selftext": None, "url": None}
CLEARED_HISTORY_COMMENT = {"comment_author": "None", "comment_body": None}


def deleted_items(exports: DataFrame) -> DataFrame:
    """Ids of the exported posts or comments that had no author when last fetched."""
    return latest_by(exports, ["id"], "fetched_at", ["author"]).where("author is null").select("id")


def _differs(values: Mapping[str, str | None]) -> Column:
    return reduce(or_, [~F.col(c).eqNullSafe(F.lit(v)) for c, v in values.items()])


def _clear(rows: DataFrame, rules: Sequence[tuple[str, DataFrame, Mapping[str, str | None]]]) -> DataFrame:
    """``rows`` with the values of deleted items replaced; ``cleared`` tells which rows changed."""
    names, changed = rows.columns, F.lit(False)
    for i, (key, ids, values) in enumerate(rules):
        rows = rows.join(ids.select(F.col("id").alias(key), F.lit(True).alias(f"__deleted{i}")), key, "left")
        rows = rows.withColumn(f"__changed{i}", F.coalesce(F.col(f"__deleted{i}") & _differs(values), F.lit(False)))
        rows = rows.withColumns({c: F.when(F.col(f"__changed{i}"), F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})
        changed = changed | F.col(f"__changed{i}")
    return rows.select(*names, changed.alias("cleared"))


def _folders_to_clear(table: FolderTable, rows: DataFrame, rules: Sequence[tuple[str, DataFrame, Mapping[str, str | None]]]) -> list[dict]:
    """The folders that hold values of deleted items. Only ids are joined, no texts."""
    found = [rows.where(_differs(values)).select(*table.columns, F.col(key).alias("id")).join(ids, "id", "left_semi").select(*table.columns)
             for key, ids, values in rules]
    return [r.asDict() for r in reduce(DataFrame.union, found).distinct().collect()]  # one row for each folder


def purge(table: FolderTable, rules: Sequence[tuple[str, DataFrame, Mapping[str, str | None]]]) -> list[str]:
    """Clear the values of deleted items in a table, and delete the files that still hold them.

    A rule names the column with an item's id, the deleted ids (``id``) and the values
    to put in. Only folders with something to clear are written anew, and no row goes.
    Earlier versions expire, as they hold the old values. Returns the paths of
    folders with old values that another run made: their owner must delete them.
    """
    schema = table.schema()
    while schema:
        since = table.version()
        parts = _folders_to_clear(table, table.read(schema, version=since), rules)
        try:
            if parts:
                table.write(_clear(table.read(schema, parts, since), rules).drop("cleared"), parts, since=since)
            break
        except ConflictError:
            continue
    return table.expire(()) + table.outdated()


def purge_deleted_content(spark: SparkSession, root: str) -> DataFrame:
    """Land the exports, then clear deleted posts and comments in the landing and in the history.

    Returns all landed records afterwards.
    """
    posts, comments = tables.read_post_dumps(spark, root), tables.read_comment_dumps(spark, root)
    gone = {}
    for kind, exports in (("post", posts), ("comment", comments)):
        path = work_path(spark, f"deleted-{kind}")
        deleted_items(exports).write.parquet(path)
        gone[kind] = spark.read.schema("id string").parquet(path)

    landed, target = {}, work_path(spark, "landing")
    for kind, rows, values in zip(("post", "comment"), normalized_exports(posts, comments), (CLEARED_POST, CLEARED_COMMENT)):
        landed[kind] = landing.landing_table(spark, target, kind)
        landed[kind].write(rows)
        purge(landed[kind], [("id", gone[kind], values)])

    store = HistoryStore(spark, work_path(spark, "history"), initial=tables.read_history(spark, root))
    store.import_initial()
    purge(store.table, [("post_id", gone["post"], CLEARED_HISTORY_POST), ("comment_id", gone["comment"], CLEARED_HISTORY_COMMENT)])

    none = F.lit(None).cast("string")
    columns = lambda kind, title, url, content: landing.read_landing(spark, target, kind).select(
        F.lit(kind).alias("kind"), "community", "run_date", "id", "author", title.alias("title"), url.alias("url"),
        F.col(content).alias("content"), "score")
    return columns("post", F.col("title"), F.col("url"), "selftext").unionByName(columns("comment", none, none, "body"))


# What the landing holds after all exports were landed and deleted items cleared.
PURGE_DELETED_CONTENT_SQL = """
WITH gone_posts AS (SELECT id FROM post_dumps GROUP BY id HAVING arg_max(author IS NULL, fetched_at)),
gone_comments AS (SELECT id FROM comment_dumps GROUP BY id HAVING arg_max(author IS NULL, fetched_at)),
posts AS (SELECT DISTINCT ON (id, fetched_at) *, id IN (FROM gone_posts) AS gone FROM post_dumps),
comments AS (SELECT DISTINCT ON (id, fetched_at) *, id IN (FROM gone_comments) AS gone FROM comment_dumps)
SELECT 'post' AS kind, community, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS run_date, id,
       CASE WHEN gone THEN 'None' ELSE coalesce(author, 'None') END AS author,
       CASE WHEN NOT gone THEN title END AS title, CASE WHEN NOT gone THEN url END AS url,
       CASE WHEN NOT gone THEN selftext END AS content, score FROM posts
UNION ALL
SELECT 'comment', community, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), id,
       CASE WHEN gone THEN 'None' ELSE coalesce(author, 'None') END, NULL, NULL, CASE WHEN NOT gone THEN body END, score
FROM comments
"""
