"""Declared schemas for every table the library reads or writes.

Reading with a declared schema keeps ids such as ``00000025298`` or
``1e000027153`` as strings and gives empty inputs the right column types.
"""

from pyspark.sql import types as T

S, L, D, B, F, TS = (T.StringType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.FloatType(), T.TimestampType())


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 exported post fields, in export order.
POST_FIELDS = ["id", "title", "score", "num_comments", "author", "created_utc", "url",
               "upvote_ratio", "over_18", "edited", "spoiler", "stickied", "selftext"]

# The 11 exported comment fields, in export order (post_id and num_replies
# come before permalink).
COMMENT_FIELDS = ["id", "body", "author", "created_utc", "score", "edited", "stickied",
                  "parent_id", "post_id", "num_replies", "permalink"]

# The 5 run-state fields.
STATE_FIELDS = ["pipeline_run_date", "extraction_start_date", "extraction_end_date",
                "total_posts", "total_comments"]

# Raw post export: 13 fields with ``edited`` as raw text, then the community,
# the position in the listing and the fetch time.
RAW_POSTS = _struct([
    ("id", S), ("title", S), ("score", L), ("num_comments", L), ("author", S),
    ("created_utc", D), ("url", S), ("upvote_ratio", D), ("over_18", B), ("edited", S),
    ("spoiler", B), ("stickied", B), ("selftext", S), ("community", S),
    ("listing_pos", L), ("fetched_at", TS),
])

# Raw comment export (no reply count; ``edited`` as raw text).
RAW_COMMENTS = _struct([
    ("id", S), ("body", S), ("author", S), ("created_utc", D), ("score", L), ("edited", S),
    ("stickied", B), ("parent_id", S), ("post_id", S), ("permalink", S), ("community", S),
    ("fetched_at", TS),
])

# Landed posts: the 13 normalised fields.
LANDED_POSTS = _struct([
    ("id", S), ("title", S), ("score", L), ("num_comments", L), ("author", S),
    ("created_utc", D), ("url", S), ("upvote_ratio", D), ("over_18", B), ("edited", B),
    ("spoiler", B), ("stickied", B), ("selftext", S),
])

# Landed comments: the 11 normalised fields.
LANDED_COMMENTS = _struct([
    ("id", S), ("body", S), ("author", S), ("created_utc", D), ("score", L), ("edited", B),
    ("stickied", B), ("parent_id", S), ("post_id", S), ("num_replies", L), ("permalink", S),
])

# Stored run state, one row per community.
RUN_STATE = _struct([
    ("community", S), ("pipeline_run_date", TS), ("extraction_start_date", TS),
    ("extraction_end_date", TS), ("total_posts", L), ("total_comments", L),
])

# The 27 staging columns, in staging order.
STAGING_27 = _struct([
    ("post_id", S), ("title", S), ("score", L), ("num_comments", L), ("post_author", S),
    ("post_created_utc", TS), ("url", S), ("upvote_ratio", D), ("over_18", B), ("edited", B),
    ("spoiler", B), ("stickied", B), ("selftext", S), ("post_sentiment_score", F),
    ("post_sentiment_label", S), ("comment_id", S), ("comment_body", S),
    ("comment_author", S), ("comment_created_utc", TS), ("comment_score", L),
    ("comment_edited", B), ("comment_stickied", B), ("comment_parent_id", S),
    ("comment_num_replies", L), ("permalink", S), ("comment_sentiment_score", F),
    ("comment_sentiment_label", S),
])

# The consolidated history: the 27 staging columns plus the community.
HISTORY = T.StructType(STAGING_27.fields + [T.StructField("community", S, True)])

# A staged batch: the history columns plus its run date.
STAGED = T.StructType(HISTORY.fields + [T.StructField("run_date", T.DateType(), True)])

POST_SIDE_COLUMNS = [f.name for f in STAGING_27.fields[:15]]
COMMENT_SIDE_COLUMNS = [f.name for f in STAGING_27.fields[15:]]

# Sentiment lexicon: word, kind ('polarity', 'intensifier', 'negator') and
# weight in hundredths.
LEXICON = _struct([("word", S), ("kind", S), ("weight", L)])

# The passenger manifest used by the imputation job.
PASSENGERS = _struct([
    ("PassengerId", L), ("Survived", L), ("Pclass", L), ("Name", S), ("Sex", S),
    ("Age", D), ("SibSp", L), ("Parch", L), ("Ticket", S), ("Fare", D), ("Cabin", S),
    ("Embarked", S),
])

# The six numeric passenger columns that imputation fills, in order.
PASSENGER_NUMERIC = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]

HISTORY_KEY = ["post_id", "comment_id"]
