"""The preparation job: labelled comments with their thread titles, written as CSV.

Reads the hand-label CSV and the comment and submission JSON Lines dumps
under their schemas, keeps the columns the feature job needs, joins labels to
comments and then to thread titles, and writes the ten-column labelled file.
Labels without a comment, comments without a label and comments whose thread
is missing drop out; repeated label rows and repeated copies multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadsift.operators import joins
from threadsift.sources import files


def prepare_labelled_comments(
    spark: SparkSession,
    labels_csv: str,
    comments_json: str,
    submissions_json: str,
    out_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Run the preparation job and return the rows written to ``out_path``.

    Fails, leaving it unchanged, when ``out_path`` already exists.  The result
    is read back under the ten-column schema, ``created_utc`` as its digits.
    """
    labels = files.read_labels_csv(spark, labels_csv)
    comments = joins.project_comments(files.read_comments_json(spark, comments_json))
    submissions = files.read_submissions_json(spark, submissions_json)
    prepared = joins.join_submission_titles(joins.join_labels_comments(labels, comments), submissions)
    files.write_labelled_csv(prepared, out_path, single_file)
    return files.read_labelled_csv(spark, out_path)
