"""The cleaner on hand-traced inputs, its laws, and the shape of its plan."""

import string

import pytest
from pyspark.sql import functions as F

from threadsift.operators import cleaning

# Hand-traced cases: input, then under the legacy rules (compat) the parsed
# text, unigrams, bigrams and trigrams, each array joined by spaces.
GOLDEN_COMPAT = [
    ("The quick brown fox", "the quick brown fox", "the quick brown fox", "the_quick quick_brown brown_fox", "the_quick_brown quick_brow_fox"),
    ("Hello, world! It's 3.14 now.", "hello , world ! it's 3.14 now .", "hello world it's 3 14 now", "it's_3 14_now", ""),
    ("Pi is 3.14. Yes", "pi is 3 . 14 . yes", "pi is 3 14 yes", "pi_is is_3", "pi_i_3"),
    ("Well, 1,000 cats", "well , 1 ,000 cats", "well 1 000 cats", "000_cats", ""),
    ("See [this](https://x.org/a) now", "see this now", "see this now", "see_this this_now", "see_thi_now"),
    ("go HTTP://X.org", "go http://x.org", "go http //x org", "go_http", ""),
    ("the dogs' owner isn't here", "the dogs owner isn t here", "the dogs owner isn t here",
     "the_dogs dogs_owner owner_isn isn_t t_here", "the_dogs_owner dogs_owner_isn owner_isn_t isn__here"),
    ("say 'hi isn't", "say hi isnt", "say hi isnt", "say_hi hi_isnt", "say_h_isnt"),
    ("café au lait", "caf au lait", "caf au lait", "caf_au au_lait", "caf_a_lait"),
    ("naïve idea", "naïve idea", "naïve idea", "naïve_idea", ""),
    ("**bold** text", "bold text", "bold text", "bold_text", ""),
    ("#tag up 50%", "#tag up 50", "#tag up 50", "#tag_up up_50", "#tag_u_50"),
    ("a\tb\nc", "a b c", "a b c", "a_b b_c", "a__c"),
    ("", "", "", "", ""),
    ("Wow", "wow", "wow", "", ""),
    ("Wait... what?!", "wait . . . what? !", "wait what", "", ""),
    ("well-known fact - really", "well known fact really", "well known fact really",
     "well_known known_fact fact_really", "well_known_fact known_fac_really"),
    ("read http://x.org", "read", "read", "", ""),
    ("dont “quote” (me)", "dont quote me", "dont quote me", "dont_quote quote_me", "dont_quot_me"),
    ("ok 😀\xa0go", "ok go", "ok go", "ok_go", ""),
    # URL removal is one pass: the spliced 'http' survives.
    ("hthttp:x tp y", "http y", "http y", "http_y", ""),
]

# Where the default mode differs: whole last trigrams and Unicode word characters.
DEFAULT_TRIGRAMS = {
    "The quick brown fox": "the_quick_brown quick_brown_fox",
    "Pi is 3.14. Yes": "pi_is_3",
    "See [this](https://x.org/a) now": "see_this_now",
    "the dogs' owner isn't here": "the_dogs_owner dogs_owner_isn owner_isn_t isn_t_here",
    "say 'hi isn't": "say_hi_isnt",
    "#tag up 50%": "#tag_up_50",
    "a\tb\nc": "a_b_c",
    "well-known fact - really": "well_known_fact known_fact_really",
    "dont “quote” (me)": "dont_quote_me",
}


def _clean(spark, texts, compat):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    out = cleaning.combine_sanitized(cleaning.sanitize(df, "body", compat=compat), "body", compat=compat)
    return {r.i: r for r in out.collect()}


def test_golden_compat(spark):
    got = _clean(spark, [g[0] for g in GOLDEN_COMPAT], compat=True)
    for i, (text, parsed, uni, bi, tri) in enumerate(GOLDEN_COMPAT):
        r = got[i]
        assert (r.parsed_text, " ".join(r.unigrams), " ".join(r.bigrams), " ".join(r.trigrams)) == (parsed, uni, bi, tri), text


def test_golden_default(spark):
    got = _clean(spark, [g[0] for g in GOLDEN_COMPAT], compat=False)
    for i, (text, parsed, uni, bi, tri) in enumerate(GOLDEN_COMPAT):
        r = got[i]
        if text == "café au lait":
            assert r.parsed_text == "café au lait" and r.trigrams == ["café_au_lait"]
            continue
        assert r.parsed_text == parsed, text
        assert " ".join(r.bigrams) == bi, text
        assert " ".join(r.trigrams) == DEFAULT_TRIGRAMS.get(text, tri), text


def test_token_bags(spark):
    compat = _clean(spark, ["", "Wow", None], compat=True)
    default = _clean(spark, ["", "Wow", None], compat=False)
    assert [compat[i].tokens for i in range(3)] == [["", "", ""], ["wow", "", ""], []]
    assert [default[i].tokens for i in range(3)] == [[], ["wow"], []]


def test_null_text(spark):
    r = _clean(spark, [None], compat=False)[0]
    assert r.parsed_text is None and r.unigrams == [] and r.bigrams == [] and r.trigrams == []


def test_document_wide_punctuation(spark):
    # One apostrophe before a space detaches every apostrophe in the comment.
    r = _clean(spark, ["isn't it, the dogs' bowl"], compat=False)[0]
    assert r.unigrams == ["isn", "t", "it", "the", "dogs", "bowl"]
    r = _clean(spark, ["isn't it"], compat=False)[0]
    assert r.unigrams == ["isn't", "it"]


def test_whitespace_and_case(spark):
    # Ideographic space, no-break space, form feed and a final capital sigma.
    r = _clean(spark, ["ΟΔΟΣ　a \u000cB"], compat=False)[0]
    assert r.parsed_text == "οδος a b"


@pytest.mark.parametrize("compat", [False, True])
def test_ngram_laws(spark, compat):
    df = spark.read.parquet(__import__("conftest").tables("odd") + "/comments.parquet").select("id", "body")
    out = cleaning.sanitize(df, "body", compat=compat, keep_phrases=True)
    sizes = F.transform("phrases", lambda p: F.size(p))
    checked = out.select(
        (F.size("bigrams") == F.aggregate(sizes, F.lit(0), lambda a, k: a + F.greatest(k - 1, F.lit(0)))).alias("bi"),
        (F.size("trigrams") == F.aggregate(sizes, F.lit(0), lambda a, k: a + F.greatest(k - 2, F.lit(0)))).alias("tri"),
        F.exists(F.concat("unigrams", "bigrams"), lambda x: (x == "") | x.contains(" ")).alias("bad"),
        F.col("phrases").isNull().alias("null_text"),
    )
    bad = checked.where(~F.col("null_text") & (~F.col("bi") | ~F.col("tri") | F.col("bad"))).count()
    assert bad == 0


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.read.parquet(__import__("conftest").tables("sf0.001") + "/comments.parquet").select("id", "body")
    a = cleaning.ngram_tokens(df.repartition(1), "body").collect()
    b = cleaning.ngram_tokens(df.repartition(7, "id"), "body").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _copies_of_step4(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("\\x1C-\\x1F")


def test_plan_keeps_one_copy_of_the_cleaner(spark):
    df = spark.createDataFrame([("a", "x y")], "id string, body string")
    tokens = cleaning.ngram_tokens(df, "body")
    assert _copies_of_step4(tokens) == 1
    assert _copies_of_step4(tokens.where(F.size("tokens") > 0)) == 1
    assert _copies_of_step4(tokens.select(F.explode("tokens"))) == 1


def test_plan_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("a", "x y")], "id string, body string")
    plan = cleaning.ngram_tokens(df, "body")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_legacy_word_characters_are_tested_by_one_look_up(spark):
    # A range in a Java character class is a test of its own for every character of every text.
    df = spark.createDataFrame([("a", "x y")], "id string, body string")
    plan = cleaning.ngram_tokens(df, "body", compat=True)._jdf.queryExecution().optimizedPlan().toString()
    assert string.ascii_lowercase in plan and "a-z" not in plan
