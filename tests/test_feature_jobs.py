"""The feature job, the forum-token bags and the classifiers against direct computations."""

import os

from pyspark.ml.feature import CountVectorizer

from conftest import tables
from threadsift.operators import cleaning
from threadsift.plans import featurize, label_jobs, vocabulary_jobs
from threadsift.sources import files


def _vector_terms(row, vocab):
    return sorted((vocab[int(i)], float(v)) for i, v in zip(row.features.indices, row.features.values))


def test_featurize_job(spark, work_dir):
    prepared = label_jobs.join_submission_titles(spark, tables("sf0.01"))
    csv = os.path.join(work_dir, "prepared_for_features")
    files.write_labelled_csv(prepared, csv)
    out_dir = os.path.join(work_dir, "features_out")
    feats = featurize.featurize(spark, csv, out_dir)
    assert feats.columns == ["id", "labeldjt", "body", "features", "positive", "negative"]
    vocab = [r.term for r in spark.read.parquet(os.path.join(out_dir, "vocabulary")).orderBy("term_index").collect()]

    expected = cleaning.ngram_tokens(prepared.select("id", "labeldjt", "body"), "body", "tokens")
    model = CountVectorizer(inputCol="tokens", outputCol="features", minDF=5, vocabSize=1 << 18).fit(expected)
    assert set(vocab) == set(model.vocabulary)
    want = sorted(
        (r.id, r.labeldjt, tuple(r.tokens), tuple(_vector_terms(r, model.vocabulary)), r.labeldjt == 1, r.labeldjt == -1)
        for r in model.transform(expected).collect()
    )
    got = sorted(
        (r.id, r.labeldjt, tuple(r.body), tuple(_vector_terms(r, vocab)), r.positive, r.negative) for r in feats.collect()
    )
    assert got == want
    assert all(not (r.positive and r.negative) for r in feats.collect())


def test_forum_token_bags(spark):
    out = vocabulary_jobs.featurize_with_subreddit(spark, tables("sf0.001")).collect()
    assert out and all(r.body[-1].startswith("r/") for r in out)
    assert all(r.features.size == out[0].features.size for r in out)
