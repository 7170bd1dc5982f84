"""Every query that has expected-result SQL returns the same multiset of rows as DuckDB running it."""

import pytest

from helpers import duck, duck_rows, rows
from conftest import tables
from threadsift.plans import dump_jobs, feed_jobs, label_jobs, sql_functions, text_jobs, vocabulary_jobs

T, L, D, FJ, V = text_jobs, label_jobs, dump_jobs, feed_jobs, vocabulary_jobs

EXPECTED = {
    "flatten_lines": (T.flatten_lines, T.FLATTEN_LINES_SQL),
    "strip_urls": (T.strip_urls, T.STRIP_URLS_SQL),
    "strip_brackets_quotes": (T.strip_brackets_quotes, T.STRIP_BRACKETS_QUOTES_SQL),
    "normalize_space_case": (T.normalize_space_case, T.NORMALIZE_SPACE_CASE_SQL),
    "separate_punctuation": (T.separate_punctuation, T.SEPARATE_PUNCTUATION_SQL),
    "strip_symbols": (T.strip_symbols, T.STRIP_SYMBOLS_SQL),
    "split_phrases": (T.split_phrases, T.SPLIT_PHRASES_SQL),
    "unigrams": (T.unigrams, T.UNIGRAMS_SQL),
    "bigrams": (T.bigrams, T.BIGRAMS_SQL),
    "trigrams": (T.trigrams, T.TRIGRAMS_SQL),
    "trigrams_compat": (T.trigrams_compat, T.TRIGRAMS_COMPAT_SQL),
    "sanitize": (T.sanitize, T.SANITIZE_SQL),
    "sanitize_compat": (T.sanitize_compat, T.SANITIZE_COMPAT_SQL),
    "combine_ngrams": (T.combine_ngrams, T.COMBINE_NGRAMS_SQL),
    "combine_ngrams_compat": (T.combine_ngrams_compat, T.COMBINE_NGRAMS_COMPAT_SQL),
    "sanitize_submission_titles": (T.sanitize_submission_titles, T.SANITIZE_SUBMISSION_TITLES_SQL),
    "token_counts_per_comment": (T.token_counts_per_comment, T.TOKEN_COUNTS_PER_COMMENT_SQL),
    "empty_token_comments": (T.empty_token_comments, T.EMPTY_TOKEN_COMMENTS_SQL),
    "clean_comment_lines": (FJ.clean_comment_lines, T.CLEAN_COMMENT_LINES_SQL),
    "label_positive": (L.label_positive, L.LABEL_POSITIVE_SQL),
    "label_negative": (L.label_negative, L.LABEL_NEGATIVE_SQL),
    "label_flags_all_columns": (L.label_flags_all_columns, L.LABEL_FLAGS_ALL_COLUMNS_SQL),
    "label_value_counts": (L.label_value_counts, L.LABEL_VALUE_COUNTS_SQL),
    "label_conflicts": (L.label_conflicts, L.LABEL_CONFLICTS_SQL),
    "join_labels_comments": (L.join_labels_comments, L.JOIN_LABELS_COMMENTS_SQL),
    "join_submission_titles": (L.join_submission_titles, L.JOIN_SUBMISSION_TITLES_SQL),
    "orphan_labels": (L.orphan_labels, L.ORPHAN_LABELS_SQL),
    "comments_without_submission": (L.comments_without_submission, L.COMMENTS_WITHOUT_SUBMISSION_SQL),
    "join_parent_comments": (L.join_parent_comments, L.JOIN_PARENT_COMMENTS_SQL),
    "labelling_funnel": (L.labelling_funnel, L.LABELLING_FUNNEL_SQL),
    "project_submissions": (D.project_submissions, D.PROJECT_SUBMISSIONS_SQL),
    "project_comments": (D.project_comments, D.PROJECT_COMMENTS_SQL),
    "latest_comment_versions": (D.latest_comment_versions, D.LATEST_COMMENT_VERSIONS_SQL),
    "latest_submission_versions": (D.latest_submission_versions, D.LATEST_SUBMISSION_VERSIONS_SQL),
    "comment_body_changes": (D.comment_body_changes, D.COMMENT_BODY_CHANGES_SQL),
    "comments_per_submission": (D.comments_per_submission, D.COMMENTS_PER_SUBMISSION_SQL),
    "comment_thread_depth": (D.comment_thread_depth, D.COMMENT_THREAD_DEPTH_SQL),
    "submission_preview_images": (D.submission_preview_images, D.SUBMISSION_PREVIEW_IMAGES_SQL),
    "scan_comment_lines": (FJ.scan_comment_lines, FJ.SCAN_COMMENT_LINES_SQL),
    "quarantine_comment_lines": (FJ.quarantine_comment_lines, FJ.QUARANTINE_COMMENT_LINES_SQL),
    "json_key_coverage": (FJ.json_key_coverage, FJ.JSON_KEY_COVERAGE_SQL),
    "feed_file_summary": (FJ.feed_file_summary, FJ.FEED_FILE_SUMMARY_SQL),
    "ingest_comment_feed": (FJ.ingest_comment_feed, FJ.INGEST_COMMENT_FEED_SQL),
    "merge_comment_updates": (FJ.merge_comment_updates, FJ.MERGE_COMMENT_UPDATES_SQL),
    "fit_vocabulary": (V.fit_vocabulary, V.FIT_VOCABULARY_SQL),
    "fit_vocabulary_compat": (V.fit_vocabulary_compat, V.FIT_VOCABULARY_COMPAT_SQL),
    "fit_vocabulary_capped": (V.fit_vocabulary_capped, V.FIT_VOCABULARY_CAPPED_SQL),
    "term_statistics": (V.term_statistics, V.TERM_STATISTICS_SQL),
    "top_terms_by_label": (V.top_terms_by_label, V.TOP_TERMS_BY_LABEL_SQL),
    "terms_by_subreddit": (V.terms_by_subreddit, V.TERMS_BY_SUBREDDIT_SQL),
    "corpus_summary": (V.corpus_summary, V.CORPUS_SUMMARY_SQL),
    "sql_text_functions": (sql_functions.sql_text_functions, sql_functions.SQL_TEXT_FUNCTIONS_SQL),
    "stance_by_subreddit": (L.stance_by_subreddit, L.STANCE_BY_SUBREDDIT_SQL),
    "feed_vocabulary_coverage": (V.feed_vocabulary_coverage, V.FEED_VOCABULARY_COVERAGE_SQL),
    "comment_length_by_label": (V.comment_length_by_label, V.COMMENT_LENGTH_BY_LABEL_SQL),
    "distinctive_terms_by_label": (V.distinctive_terms_by_label, V.DISTINCTIVE_TERMS_BY_LABEL_SQL),
    "sql_term_trends": (sql_functions.sql_term_trends, sql_functions.SQL_TERM_TRENDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_expected_sql(spark, scale, name):
    job, sql = EXPECTED[name]
    folder = tables(scale)
    assert rows(job(spark, folder)) == duck_rows(duck(folder), sql)
