"""Vocabulary fitting and count vectors against Spark ML's CountVectorizer and hand-made corpora."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from conftest import tables
from threadsift.operators import vocabulary
from threadsift.plans import vocabulary_jobs


def _docs(spark, bags):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(bags)], "id string, tokens array<string>")


def test_cut_off_and_tie_break(spark):
    # b and a tie on counts and are ordered by term; the size limit then cuts d.
    bags = [["b", "a", "c", "c", "c"], ["a", "b", "c"], ["b", "a"], ["d"], ["d"], ["e"], []]
    tf = vocabulary.term_frequencies(_docs(spark, bags), "tokens", [])
    vocab = vocabulary.fit_vocabulary(tf, min_df=2, vocab_size=3)
    got = [(r.term, r.term_index, r.term_count, r.doc_count) for r in vocab.orderBy("term_index").collect()]
    assert got == [("c", 0, 4, 2), ("a", 1, 3, 3), ("b", 2, 3, 3)]


def test_document_frequency_counts_rows(spark):
    # Two rows of the same id count as two documents.
    df = spark.createDataFrame([("x", ["w", "w"]), ("x", ["w"])], "id string, tokens array<string>")
    stats = vocabulary.term_statistics(vocabulary.term_frequencies(df, "tokens", [])).collect()
    assert [(r.term, r.term_count, r.doc_count) for r in stats] == [("w", 3, 2)]


def test_vectors_match_count_vectorizer(spark):
    docs = vocabulary_jobs.labelled_documents(spark, tables("sf0.01")).cache()
    ours = vocabulary_jobs.fit_vocabulary(spark, tables("sf0.01"))
    model = CountVectorizer(inputCol="tokens", outputCol="features", minDF=5, vocabSize=1 << 18).fit(docs)
    assert set(model.vocabulary) == {r.term for r in ours.collect()}
    terms = vocabulary.vocabulary_terms(ours)
    mine = vocabulary.vectorize(docs, terms, "tokens").collect()
    theirs = model.transform(docs).collect()

    def by_term(rows, vocab):
        return sorted(
            (r.id, tuple(sorted((vocab[int(i)], float(v)) for i, v in zip(r.features.indices, r.features.values)))) for r in rows
        )

    assert by_term(mine, terms) == by_term(theirs, model.vocabulary)
    assert all(r.features.size == len(terms) for r in mine)


def test_binary_vectors_have_the_same_indices(spark):
    counts = vocabulary_jobs.vectorize(spark, tables("sf0.001")).collect()
    binary = vocabulary_jobs.vectorize_binary(spark, tables("sf0.001")).collect()
    key = lambda r: (r.id, tuple(r.features.indices))
    assert sorted(map(key, counts)) == sorted(map(key, binary))
    assert all(set(r.features.values) <= {1.0} for r in binary)


def test_long_form_matches_vectors(spark):
    docs = vocabulary_jobs.labelled_documents(spark, tables("sf0.001")).withColumn("doc", F.monotonically_increasing_id()).cache()
    tf = vocabulary.term_frequencies(docs, "tokens", ["doc"])
    vocab = vocabulary.fit_vocabulary(tf)
    long = {(r.doc, r.term_index): r.value for r in vocabulary.vectorize_long(tf, vocab, ["doc"]).collect()}
    wide = {}
    for r in vocabulary.vectorize(docs, vocab, "tokens").collect():
        for i, v in zip(r.features.indices, r.features.values):
            wide[(r.doc, int(i))] = float(v)
    assert long == wide


def test_empty_vocabulary_gives_empty_vectors(spark):
    df = _docs(spark, [["a"], []])
    out = vocabulary.vectorize(df, [], "tokens").collect()
    assert [len(r.features.toArray()) for r in out] == [0, 0]


def test_first_in_order_large_k_matches_sort(spark):
    from threadsift.operators.ordering import first_in_order

    df = spark.range(0, 30_000, numPartitions=7).select(
        (F.col("id") % 97).alias("score"), F.format_string("t%05d", "id").alias("name")
    )
    got = first_in_order(df, [F.desc("score"), F.asc("name")], 12_345, "pos").collect()
    want = sorted(((r.score, r.name) for r in df.collect()), key=lambda x: (-x[0], x[1]))[:12_345]
    assert sorted((r.pos, r.score, r.name) for r in got) == [(i, s, n) for i, (s, n) in enumerate(want)]
