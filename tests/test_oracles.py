"""Every job that a DuckDB statement can describe returns what the statement
returns, on the regular tables and on the odd copy (nulls, repeats)."""

import pytest

from helpers import assert_same_rows, duck
from threadline.plans import collection, fields, staging


FIELD_CASES = [
    (staging.daily_transform_job, staging.DAILY_TRANSFORM_FIELDS_SQL,
     ["post_id", "score", "post_author", "post_created_utc", "edited", "comment_id", "comment_author",
      "comment_created_utc", "comment_score", "comment_edited", "comment_parent_id", "permalink",
      "community", "run_date"]),
    (staging.project_wide, collection.PROJECT_WIDE_FIELDS_SQL,
     ["post_id", "comment_id", "post_author", "post_created_utc", "edited", "comment_author",
      "comment_created_utc", "comment_num_replies", "permalink"]),
    (staging.rebuild_history, staging.REBUILD_HISTORY_FIELDS_SQL,
     ["post_id", "score", "title", "post_author", "comment_id", "comment_score", "comment_body",
      "comment_created_utc", "community"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns", FIELD_CASES, ids=[j.__name__ for j, _, _ in FIELD_CASES])
def test_fields_match_duckdb(spark, data_dir, scale, job, sql, columns):
    """Every column except the sentiment ones, which SQL cannot state."""
    folder = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder), sql, columns)
