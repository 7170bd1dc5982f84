"""Schemas of the forum data as it is delivered."""

from __future__ import annotations

from pyspark.sql import types as T

# Hand labels: comment id and stance towards three political targets
# (1 positive, -1 negative, 0 neutral, -99 not applicable).
LABEL_COLUMNS = ("labeldem", "labelgop", "labeldjt")

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("labeldem", T.IntegerType()),
        T.StructField("labelgop", T.IntegerType()),
        T.StructField("labeldjt", T.IntegerType()),
    ]
)

# The comment fields the feature job needs.
COMMENT_FEATURE_COLUMNS = ("id", "body", "created_utc", "link_id", "author_flair_text")

# The ten fields of a comment record as the feed and the typed comment table carry them.
COMMENT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)
COMMENT_RECORD_COLUMNS = tuple(f.name for f in COMMENT_RECORD_SCHEMA.fields)

COMMENT_DUMP_SCHEMA = T.StructType(
    COMMENT_RECORD_SCHEMA.fields[:8]
    + [
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)
COMMENT_DUMP_COLUMNS = tuple(f.name for f in COMMENT_DUMP_SCHEMA.fields)

_SIZE = T.StructType(
    [
        T.StructField("height", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("width", T.LongType()),
    ]
)

PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("enabled", T.BooleanType()),
        T.StructField(
            "images",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("resolutions", T.ArrayType(_SIZE)),
                        T.StructField("source", _SIZE),
                    ]
                )
            ),
        ),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("id", "title", "author", "domain", "url", "permalink", "selftext", "subreddit", "subreddit_id")]
    + [T.StructField(name, T.LongType()) for name in ("created_utc", "retrieved_on", "score", "num_comments", "gilded")]
    + [T.StructField("edited", T.StringType())]
    + [T.StructField(name, T.BooleanType()) for name in ("over_18", "is_self", "stickied", "locked", "archived", "spoiler")]
    + [T.StructField("thumbnail", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in ("thumbnail_height", "thumbnail_width", "num_crossposts")]
    + [T.StructField(name, T.StringType()) for name in ("link_flair_text", "post_hint")]
    + [T.StructField("preview", PREVIEW_SCHEMA)]
)
SUBMISSION_COLUMNS = tuple(f.name for f in SUBMISSION_SCHEMA.fields)

# Labelled comments as the feature job reads them, bound by position.
LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("labeldem", T.IntegerType()),
        T.StructField("labelgop", T.IntegerType()),
        T.StructField("labeldjt", T.IntegerType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)
LABELLED_COLUMNS = tuple(f.name for f in LABELLED_SCHEMA.fields)

# The raw feed: one JSON Lines record per row, with delivery metadata.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
