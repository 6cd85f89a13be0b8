"""Hand-derived goldens for the text rules (one row per case)."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.functions.cleaning import keyword_text_column, stemmed_text
from crisisflow.functions.stemmer import stem
from crisisflow.functions.stemming import _stem_arrays

CASES = [
    (T.strip_http, "see https://example.com/a now", "see  now"),
    (T.strip_http, "httpd and http and www.example.org", " and http and www.example.org"),
    (T.strip_urls, "httpd www.example.org http://example.com", "httpd  "),
    (T.strip_mentions, "@desk_7 mail a@example.com", " mail a.com"),
    (T.strip_markers, "RT ALERT: #flood R#T R:T", " ALE flood  RT"),
    (T.strip_digits, "M6.5 at ٣ km", "M. at  km"),
    (T.strip_digit_words, "route a1b café2 shut", "route   shut"),
    (T.strip_bracketed, "a[x]b[y\nz]c[p\rq]", "ab[y\nz]c"),
    (T.strip_html, "<b>hot</b>> &amp;", "hot &amp;"),
    (T.strip_punctuation, "it's a_b — ok!", "its ab — ok"),
    (T.strip_newlines, "road\nshut", "roadshut"),
    (T.strip_emoji, "a地震한글\U0001F525\U0001F914é", "a\U0001F914é"),
    (T.clean_social, "RT @desk_7: #Flood ALERT https://example.com/a1", "  Flood ALE "),
    (T.clean_markup, "[Video] <b>Fire</b> on A1!\nRun \U0001F525 www.example.org", " fire on   "),
]


@pytest.mark.parametrize("fn,text,expected", CASES)
def test_regex_cleaners(spark, fn, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(fn("v")).first()[0] == expected


def test_whole_word_rt_keeps_words(spark):
    df = spark.createDataFrame([("RT EARTHQUAKE ALERT RT",)], "v string")
    assert df.select(T.clean_social("v", whole_word_rt=True)).first()[0] == " EARTHQUAKE ALERT "


def test_clean_social_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(T.clean_social("v")).first()[0] is None


def test_word_count(spark):
    df = spark.createDataFrame([("",), ("a  b",), ("a\nb c",)], "v string")
    assert [r[0] for r in df.select(T.word_count("v")).collect()] == [1, 3, 2]


def test_regex_tokens(spark):
    df = spark.createDataFrame([("A,, café_1 b",), ("   ",)], "v string")
    got = [r[0] for r in df.select(T.regex_tokens("v")).collect()]
    assert got == [["a", "caf", "_1", "b"], []]


def test_regex_tokens_are_read_in_one_pass(spark):
    df = spark.createDataFrame([("-Fire-in  the_CITY!",), ("",), ("é地",), (None,), ("a",)], "v string")
    tokens = df.select(T.regex_tokens("v"))
    assert [r[0] for r in tokens.collect()] == [["fire", "in", "the_city"], [], [], None, ["a"]]
    # Splitting compiles the pattern again for every row.
    assert "split(" not in tokens._jdf.queryExecution().optimizedPlan().toString()


def test_index_tokens_keep_apostrophe_and_cr(spark):
    df = spark.createDataFrame([("Don't\tstop.Now\r!",)], "v string")
    assert df.select(T.index_tokens("v")).first()[0] == ["don't", "stop", "now\r"]


def test_bag_terms_unicode_runs(spark):
    df = spark.createDataFrame([("Café a b2 x_y 地震",)], "v string")
    assert df.select(T.bag_terms("v")).first()[0] == ["café", "b2", "x_y", "地震"]


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a b　 C, \n",)], "v string")
    assert df.select(T.whitespace_tokens("v")).first()[0] == ["a", "b", "C,"]


def test_stemmed_cleaner_example(spark):
    df = spark.createDataFrame([("The 2 buildings are burning! http://example.com",)], "v string")
    assert df.select(stemmed_text(F.col("v"))).first()[0] == "the build burn"


def test_stemmed_cleaner_empty(spark):
    df = spark.createDataFrame([("the and 123",)], "v string")
    assert df.select(stemmed_text(F.col("v"))).first()[0] == ""


def test_keyword_text_example(spark):
    df = spark.createDataFrame([("oil%20spill", "Slick spotted"), (None, "Slick")],
                               "keyword string, text string")
    got = [r[0] for r in df.select(keyword_text_column()).collect()]
    assert got == ["oil spill slick spot", "none slick"]


def test_percent_decode_keeps_invalid(spark):
    df = spark.createDataFrame([("oil%20spill",), ("bad%zz",), ("a+b",)], "v string")
    assert [r[0] for r in df.select(T.percent_decode("v")).collect()] == [
        "oil spill", "bad%zz", "a+b"]


@pytest.mark.parametrize("word,expected", [
    ("burning", "burn"), ("buildings", "build"), ("generously", "generous"),
    ("relational", "relat"), ("skies", "sky"), ("dying", "die"), ("news", "news"),
    ("hopping", "hop"), ("hoping", "hope"), ("agreed", "agre"), ("cry", "cri"),
    ("communism", "communism"), ("generate", "generat"), ("exceeding", "exceed"),
    ("knackeries", "knackeri"), ("sensibiliti", "sensibl"), ("a", "a"),
])
def test_porter2(word, expected):
    assert stem(word) == expected


def test_treebank_tokens(spark):
    df = spark.createDataFrame([("They can't stop, it's \"fine\" (really)... Don't go.",),
                                ("I'm gonna e-mail a/b at 3.5 p.m. today.",)], "v string")
    got = [r[0] for r in df.select(T.treebank_tokens("v")).collect()]
    assert got == [
        ["They", "ca", "n't", "stop", ",", "it", "'s", "``", "fine", "''", "(", "really", ")",
         "...", "Do", "n't", "go", "."],
        ["I", "'m", "gon", "na", "e-mail", "a/b", "at", "3.5", "p.m.", "today", "."]]


def test_stems_of_a_batch_stay_in_their_places():
    batch = pa.array([["no"], ["fires", "burning", "fires"], None, [], ["burning"]])
    assert _stem_arrays(batch.slice(1)).to_pylist() == [["fire", "burn", "fire"], None, [], ["burn"]]
