"""Jobs over the labelled and unlabelled post files: preparation and profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.functions.cleaning import keyword_text_column, stemmed_text
from crisisflow.functions.stopwords import english_stop_words
from crisisflow.operators import posts as P
from crisisflow.operators.matching import match_keywords
from crisisflow.operators.quantiles import quantiles
from crisisflow.operators.topk import top_k_per_group
from crisisflow.sources.keywords import load_keyword_list, read_keyword_file, write_keyword_file
from crisisflow.sources.tables import (LABELLED_POSTS, TRACKED_KEYWORDS, UNLABELLED_POSTS,
                                       read_table)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELLED_POSTS)


def unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UNLABELLED_POSTS)


def labelled_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_posts(labelled(spark, data_dir))


def both_files_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of both files with a 'source' column."""
    lab = labelled(spark, data_dir).select("id", "keyword", "location", "text").withColumn(
        "source", F.lit("labelled"))
    unl = unlabelled(spark, data_dir).select("id", "keyword", "location", "text").withColumn(
        "source", F.lit("unlabelled"))
    return P.distinct_posts(lab).unionByName(P.distinct_posts(unl))


# ---------------------------------------------------------------- preparation

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per post: pieces between single spaces, empty pieces included."""
    return labelled_distinct(spark, data_dir).select(
        "id", T.word_count("text").cast("int").alias("n_words"))


def min_words_filter(spark: SparkSession, data_dir: str, min_words: int = 3) -> DataFrame:
    """Posts with at least three words, all columns kept, plus n_words."""
    return P.min_words_filter(labelled_distinct(spark, data_dir), min_words).select(
        *P.POST_COLUMNS, "n_words")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0,
                  test_percent: int = 30) -> DataFrame:
    """Train/test assignment of each labelled id by a seeded MD5 bucket."""
    ids = labelled(spark, data_dir).select("id").distinct()
    return P.holdout_split(ids, seed, test_percent).select("id", "bucket", "split")


def missing_value_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both files with one spelling of missing: NULL location, 'none' keyword."""
    lab = labelled(spark, data_dir).withColumn("source", F.lit("labelled"))
    unl = unlabelled(spark, data_dir).withColumn("source", F.lit("unlabelled"))
    both = P.union_corpora(lab, unl)
    return P.normalize_missing(both).select("source", *P.POST_COLUMNS)


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows then unlabelled rows by column name; duplicates kept."""
    return P.union_corpora(labelled(spark, data_dir), unlabelled(spark, data_dir)).select(
        *P.POST_COLUMNS)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview: the n rows with the smallest ids, input schema unchanged."""
    return P.first_rows(labelled(spark, data_dir), n)


# ------------------------------------------------------------------ profiles

def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null ids and distinct ids of each file, and split sizes."""
    lab = labelled(spark, data_dir)
    unl = unlabelled(spark, data_dir)

    def stacked(wide: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', `{c}`" for c in wide.columns)
        return wide.selectExpr(f"stack({len(wide.columns)}, {pairs}) as (measure, n)")

    def counts(df: DataFrame, prefix: str) -> DataFrame:
        return stacked(df.agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                              F.count("id").alias(f"{prefix}_ids"),
                              F.count_distinct("id").alias(f"{prefix}_distinct_ids")))

    split = P.holdout_split(lab.select("id").where(F.col("id").isNotNull()).distinct())
    splits = stacked(split.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_ids"),
                               F.count(F.when(F.col("split") == "test", 1)).alias("test_ids")))
    return counts(lab, "labelled").unionByName(counts(unl, "unlabelled")).unionByName(splits)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled posts per target, smallest class first."""
    posts = labelled(spark, data_dir).where(F.col("target").isNotNull()).select("id", "target").distinct()
    counts = posts.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(total))
            .orderBy("n", "target").coalesce(1))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty and blank values per column of each post file."""
    parts = []
    for name, df in (("labelled", labelled(spark, data_dir)),
                     ("unlabelled", unlabelled(spark, data_dir))):
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c, typ in df.dtypes:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
            if typ == "string":
                aggs.append(F.count_if(F.col(c) == "").alias(f"{c}__empty"))
                aggs.append(F.count_if(F.col(c).isNotNull() & T.is_blank(c)).alias(f"{c}__blank"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"{c}__empty"))
                aggs.append(F.lit(0).cast("long").alias(f"{c}__blank"))
        wide = df.agg(*aggs)
        stacked = ", ".join(
            f"'{c}', `{c}__null`, `{c}__empty`, `{c}__blank`" for c in df.columns)
        parts.append(wide.selectExpr(
            f"'{name}' as file", "rows",
            f"stack({len(df.columns)}, {stacked}) as (column_name, n_null, n_empty, n_blank)"))
    out = parts[0].unionByName(parts[1])
    return out.select("file", "column_name", "rows", "n_null", "n_empty", "n_blank")


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(spark, data_dir)


def length_histogram(spark: SparkSession, data_dir: str, bins: int | None = None) -> DataFrame:
    """Histogram of word counts before short posts are dropped.

    Default bin count: min(50, ceil((hi - lo) / (2 IQR n^(-1/3)))), or
    floor(sqrt(n)) when the IQR is 0, at least 1.
    """
    wc = _word_counts(spark, data_dir)
    stats = wc.agg(F.min("n_words").alias("lo"), F.max("n_words").alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if n == 0:
        return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, n BIGINT")
    if bins is None:
        q = {r["q"]: r["value"] for r in quantiles(wc, "n_words", [0.25, 0.75]).collect()}
        iqr = q[0.75] - q[0.25]
        if iqr > 0:
            width = 2 * iqr * n ** (-1.0 / 3.0)
            bins = min(50, math.ceil((hi - lo) / width)) if hi > lo else 1
        else:
            bins = min(50, math.isqrt(n))
        bins = max(1, int(bins))
    w = (hi - lo) / bins if hi > lo else 1.0
    b = F.when(F.lit(hi == lo), F.lit(1)).otherwise(
        F.least(F.floor((F.col("n_words") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins)))
    counts = wc.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out


def length_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of word counts on an even grid, Scott bandwidth.

    Word counts are first reduced to (value, count), so the kernel sums run
    over distinct values times grid points, never over all post pairs.
    """
    wc = _word_counts(spark, data_dir)
    st = wc.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("n_words").alias("s"),
                F.min("n_words").alias("lo"), F.max("n_words").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n:
        return spark.createDataFrame([], "k INT, x DOUBLE, density DOUBLE")
    h = (s * n ** (-0.2)) if s else 1.0
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1) if points > 1 else 0.0
    counts = wc.groupBy("n_words").agg(F.count(F.lit(1)).alias("c"))
    grid = counts.select("n_words", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    x = F.lit(start) + F.col("k") * F.lit(step)
    z = (x - F.col("n_words")) / F.lit(h)
    dens = grid.groupBy("k").agg(F.sum(F.col("c") * F.exp(-z * z / 2)).alias("acc"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return dens.select(F.col("k").cast("int").alias("k"),
                       (F.lit(start) + F.col("k") * F.lit(step)).alias("x"),
                       (F.col("acc") * F.lit(norm)).alias("density"))


def length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quartiles, mean and extremes of word counts of posts with
    three or more words."""
    kept = P.min_words_filter(labelled_distinct(spark, data_dir))
    # Three scalars, computed distributed and carried back as literals.
    q = {r["q"]: r["value"] for r in quantiles(kept, "n_words", [0.25, 0.5, 0.75]).collect()}
    summary = kept.agg(F.count(F.lit(1)).alias("n"), F.min("n_words").alias("min"),
                       F.max("n_words").alias("max"), F.avg("n_words").alias("mean"))
    return summary.select(
        "n", "min", F.lit(q.get(0.25)).cast("double").alias("q1"),
        F.lit(q.get(0.5)).cast("double").alias("median"),
        F.lit(q.get(0.75)).cast("double").alias("q3"), "max", "mean")


def distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-empty keyword, decoded, with its post count, sorted
    by the stored value."""
    posts = labelled(spark, data_dir).where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")).select("id", "keyword").distinct()
    return (posts.groupBy(F.col("keyword").alias("raw"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .select("raw", T.percent_decode("raw").alias("keyword"), "posts")
            .orderBy("raw"))


def tracking_list_update(spark: SparkSession, data_dir: str, list_path: str, new_path: str) -> DataFrame:
    """Derive a new keyword file from the labelled posts, and report which
    stored values are added, dropped or kept, with the posts that carry them.

    Reads the list in use from ``list_path`` and writes the new one to
    ``new_path``, which must not exist yet.
    """
    new = distinct_keywords(spark, data_dir).select("raw", "posts")
    write_keyword_file(new, new_path)
    old = read_keyword_file(spark, list_path).withColumn("tracked", F.lit(True))
    change = (F.when(F.col("tracked").isNull(), "added").when(F.col("posts").isNull(), "dropped").otherwise("kept"))
    return new.join(old, "raw", "full").select("raw", change.alias("change"), F.coalesce("posts", F.lit(0)).alias("posts"))


def repeated_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that recur under several ids, compared without case, links and
    spacing: how many posts share them, and whether their labels conflict or
    they lie on both sides of the holdout split."""
    posts = P.holdout_split(labelled(spark, data_dir).select("id", "text", "target").distinct())
    counted = lambda c: F.count(F.when(c, 1))
    forms = (posts.groupBy(T.common_form("text").alias("form"))
             .agg(F.count(F.lit(1)).alias("posts"), counted(F.col("target") == 1).alias("positives"),
                  counted(F.col("split") == "train").alias("train"), counted(F.col("split") == "test").alias("test")))
    return forms.where((F.col("form") != "") & (F.col("posts") > 1)).select(
        "*", ((F.col("positives") > 0) & (F.col("positives") < F.col("posts"))).alias("conflict"),
        ((F.col("train") > 0) & (F.col("test") > 0)).alias("leak"))


def keyword_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, positives and incident rate per decoded keyword."""
    # Texts take no part, so they are neither read nor shuffled.
    posts = labelled(spark, data_dir).select("id", "keyword", "target").distinct().withColumn("kw", P.decoded_keyword())
    return (posts.groupBy(F.col("kw").alias("keyword"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("target") == 1, 1)).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("posts")))


def longest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post with the most word-index tokens (smallest id on a tie)."""
    posts = both_files_distinct(spark, data_dir).select(
        "id", "text", F.size(T.index_tokens("text")).cast("int").alias("n_tokens"))
    return posts.orderBy(F.desc("n_tokens"), "id").limit(1).select("id", "n_tokens", "text")


def class_corpus(spark: SparkSession, data_dir: str, target: int = 1) -> DataFrame:
    """Every whitespace-separated raw token of one class, with its position."""
    posts = labelled_distinct(spark, data_dir).where(F.col("target") == target)
    return posts.select("id", F.posexplode(T.whitespace_tokens("text")).alias("pos", "token")) \
        .select("id", F.col("pos").cast("int").alias("pos"), "token")


def top_words_per_class(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent raw words of each class (ties by token)."""
    posts = labelled(spark, data_dir).where(F.col("target").isNotNull()).select("id", "target", "text").distinct()
    tokens = posts.select("target", F.explode(T.whitespace_tokens("text")).alias("token"))
    counts = tokens.groupBy("target", "token").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["target"], [F.desc("n"), F.asc("token")], k, "token")
    return top.select("target", "rank", "token", "n")


# ------------------------------------------------------------------- text

def clean_social(spark: SparkSession, data_dir: str, whole_word_rt: bool = False) -> DataFrame:
    """Links, mentions and retweet markers removed; case and spacing kept."""
    return labelled_distinct(spark, data_dir).select(
        "id", T.clean_social("text", whole_word_rt).alias("clean"))


def clean_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased text without brackets, links, tags, punctuation, line
    feeds, digit words and emoji."""
    return labelled_distinct(spark, data_dir).select("id", T.clean_markup("text").alias("clean"))


def clean_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and digits dropped, tokenized, stop words dropped, lower-cased,
    stemmed and rejoined with single spaces."""
    return labelled_distinct(spark, data_dir).select("id", stemmed_text(F.col("text")).alias("clean"))


def keyword_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned keyword in front of the cleaned post text."""
    return labelled_distinct(spark, data_dir).select("id", keyword_text_column().alias("model_text"))


def regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at ASCII non-word characters."""
    return labelled_distinct(spark, data_dir).select("id", T.regex_tokens("text").alias("tokens"))


def stopwords_folded(spark: SparkSession, data_dir: str,
                     stop_words: list[str] | None = None) -> DataFrame:
    """Regex tokens without English stop words (any case), empties dropped."""
    stops = list(english_stop_words()) if stop_words is None else stop_words
    lowered = F.array(*[F.lit(w.lower()) for w in stops])
    toks = F.filter(T.regex_tokens("text"), lambda t: ~F.array_contains(lowered, F.lower(t)))
    return labelled_distinct(spark, data_dir).select("id", T.drop_empty_tokens(toks).alias("tokens"))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token of both files with its Porter2 stem and frequency.

    Tokens are counted first, so the stemmer sees each distinct word once.
    """
    posts = both_files_distinct(spark, data_dir)
    words = posts.select(F.explode(T.regex_tokens("text")).alias("word"))
    freq = words.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    from crisisflow.functions.stemming import stem_word
    return freq.select("word", stem_word("word").alias("stem"), "freq")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treebank-style word tokens of each labelled post: punctuation split off,
    clitics such as n't and 's as their own tokens."""
    return labelled_distinct(spark, data_dir).select("id", T.treebank_tokens("text").alias("tokens"))


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, keyword) for every tracked keyword each post of both files matches."""
    posts = both_files_distinct(spark, data_dir).select("id", T.regex_tokens("text").alias("tokens"))
    kws = load_keyword_list(read_table(spark, data_dir, TRACKED_KEYWORDS, spread=False))
    return match_keywords(posts, ["id"], "tokens", kws)


def keyword_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked keywords decoded, lower-cased and split into terms."""
    return load_keyword_list(read_table(spark, data_dir, TRACKED_KEYWORDS, spread=False))


# ------------------------------------------- expected-result SQL (DuckDB)

_DISTINCT_LABELLED = "(SELECT DISTINCT ON (id) * FROM labelled_posts)"
_HASH_BUCKET = "CAST(('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER)"

# Word count of each distinct labelled post.
WORD_COUNT_SQL = f"""
SELECT id, CAST(len(string_split(text, ' ')) AS INTEGER) AS n_words FROM {_DISTINCT_LABELLED}
"""

# Distinct labelled posts with three or more words.
MIN_WORDS_FILTER_SQL = f"""
SELECT id, keyword, location, text, target, CAST(len(string_split(text, ' ')) AS INTEGER) AS n_words
FROM {_DISTINCT_LABELLED} WHERE len(string_split(text, ' ')) >= 3
"""

# Seed-0 MD5 bucket and 70:30 split of each labelled id.
HOLDOUT_SPLIT_SQL = f"""
SELECT id, {_HASH_BUCKET} AS bucket,
       CASE WHEN {_HASH_BUCKET} < 30 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT id FROM labelled_posts)
"""

# Rows per target class over distinct ids, smallest first.
CLASS_BALANCE_SQL = f"""
SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM {_DISTINCT_LABELLED} WHERE target IS NOT NULL GROUP BY target ORDER BY n, target
"""

# Row, id and split counts of the two post files.
ROW_COUNTS_SQL = f"""
SELECT 'labelled_rows' AS measure, count(*) AS n FROM labelled_posts
UNION ALL SELECT 'labelled_ids', count(id) FROM labelled_posts
UNION ALL SELECT 'labelled_distinct_ids', count(DISTINCT id) FROM labelled_posts
UNION ALL SELECT 'unlabelled_rows', count(*) FROM unlabelled_posts
UNION ALL SELECT 'unlabelled_ids', count(id) FROM unlabelled_posts
UNION ALL SELECT 'unlabelled_distinct_ids', count(DISTINCT id) FROM unlabelled_posts
UNION ALL SELECT 'train_ids', count(*) FILTER (WHERE {_HASH_BUCKET} >= 30)
          FROM (SELECT DISTINCT id FROM labelled_posts WHERE id IS NOT NULL)
UNION ALL SELECT 'test_ids', count(*) FILTER (WHERE {_HASH_BUCKET} < 30)
          FROM (SELECT DISTINCT id FROM labelled_posts WHERE id IS NOT NULL)
"""

# Both post files stacked by name, duplicates kept.
CORPUS_UNION_SQL = """
SELECT id, keyword, location, text, target FROM labelled_posts
UNION ALL SELECT id, keyword, location, text, CAST(NULL AS INTEGER) FROM unlabelled_posts
"""

# Both post files with NULL for empty locations and 'none' for missing keywords.
MISSING_VALUE_NORMALIZE_SQL = """
SELECT 'labelled' AS source, id, coalesce(nullif(keyword, ''), 'none') AS keyword,
       nullif(location, '') AS location, text, target FROM labelled_posts
UNION ALL
SELECT 'unlabelled', id, coalesce(nullif(keyword, ''), 'none'), nullif(location, ''), text,
       CAST(NULL AS INTEGER) FROM unlabelled_posts
"""

# The five labelled rows with the smallest ids.
FIRST_ROWS_SQL = """
SELECT id, keyword, location, text, target FROM labelled_posts ORDER BY id LIMIT 5
"""

# Distinct stored keywords with decoded form and post count, sorted by stored value.
DISTINCT_KEYWORDS_SQL = f"""
SELECT keyword AS raw, url_decode(keyword) AS keyword, count(*) AS posts
FROM {_DISTINCT_LABELLED} WHERE keyword IS NOT NULL AND keyword <> ''
GROUP BY 1 ORDER BY raw
"""

# Posts, positives and rate per decoded keyword.
KEYWORD_TARGET_RATES_SQL = f"""
SELECT coalesce(url_decode(nullif(keyword, '')), 'none') AS keyword, count(*) AS posts,
       count(*) FILTER (WHERE target = 1) AS positives,
       count(*) FILTER (WHERE target = 1) / count(*) AS rate
FROM {_DISTINCT_LABELLED} GROUP BY 1
"""

# Interpolated quartiles of word counts of posts with three or more words.
LENGTH_QUARTILES_SQL = f"""
WITH w AS (SELECT len(string_split(text, ' ')) AS n FROM {_DISTINCT_LABELLED}
           WHERE len(string_split(text, ' ')) >= 3)
SELECT count(*) AS n, CAST(min(n) AS INTEGER) AS min, quantile_cont(n, 0.25) AS q1,
       quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3,
       CAST(max(n) AS INTEGER) AS max, avg(n) AS mean FROM w
"""

# Lower-cased tokens split at ASCII non-word characters.
REGEX_TOKENS_SQL = f"""
SELECT id, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda t: t <> '') AS tokens
FROM {_DISTINCT_LABELLED}
"""

# Tracked keywords decoded, lower-cased and split into terms.
KEYWORD_LIST_LOAD_SQL = """
SELECT lower(url_decode(keyword)) AS keyword, keyword AS raw,
       list_filter(string_split(lower(url_decode(keyword)), ' '), lambda t: t <> '') AS terms
FROM (SELECT DISTINCT keyword FROM tracked_keywords)
"""

# Tracked keywords whose every term is among a post's lower-cased ASCII-word
# tokens, for the distinct posts of both files.
KEYWORD_MATCH_SQL = """
WITH posts AS (
  SELECT DISTINCT id, text FROM labelled_posts
  UNION ALL SELECT DISTINCT id, text FROM unlabelled_posts),
toks AS (SELECT id, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'),
                                lambda t: t <> '') AS tokens FROM posts),
kws AS (SELECT DISTINCT lower(url_decode(keyword)) AS keyword,
               list_filter(string_split(lower(url_decode(keyword)), ' '), lambda t: t <> '') AS terms
        FROM tracked_keywords)
SELECT DISTINCT toks.id, kws.keyword FROM toks, kws
WHERE len(kws.terms) > 0 AND list_has_all(toks.tokens, kws.terms)
"""

# The post of both files with the most word-index tokens, smallest id first.
LONGEST_TEXT_SQL = """
WITH posts AS (
  SELECT DISTINCT id, text FROM labelled_posts
  UNION ALL SELECT DISTINCT id, text FROM unlabelled_posts),
n AS (SELECT id, text,
             CAST(len(list_filter(string_split(regexp_replace(lower(text),
                  '[!"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~\t\n]', ' ', 'g'), ' '),
                  lambda t: t <> '')) AS INTEGER) AS n_tokens FROM posts)
SELECT id, n_tokens, text FROM n ORDER BY n_tokens DESC, id LIMIT 1
"""

# The Unicode White_Space characters, spelled out for RE2.
_WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

# Whitespace-separated raw tokens of the positive class, numbered per post.
CLASS_CORPUS_SQL = f"""
WITH p AS (SELECT DISTINCT id, text FROM labelled_posts WHERE target = 1),
t AS (SELECT id, list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> '') AS toks FROM p)
SELECT id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

# The ten most frequent raw tokens of each class, ties by token.
TOP_WORDS_PER_CLASS_SQL = f"""
WITH p AS (SELECT DISTINCT id, text, target FROM labelled_posts WHERE target IS NOT NULL),
t AS (SELECT target, unnest(list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> ''))
             AS token FROM p),
c AS (SELECT target, token, count(*) AS n FROM t GROUP BY target, token),
r AS (SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY n DESC, token) AS INTEGER)
             AS rank, token, n FROM c)
SELECT target, rank, token, n FROM r WHERE rank <= 10
"""

# NULL, empty and blank counts per column of both post files.
NULL_PROFILE_SQL = f"""
WITH l AS (SELECT * FROM labelled_posts), u AS (SELECT * FROM unlabelled_posts)
SELECT 'labelled' AS file, c.column_name, (SELECT count(*) FROM l) AS rows, c.n_null, c.n_empty, c.n_blank
FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_null, 0 AS n_empty, 0 AS n_blank FROM l
  UNION ALL SELECT 'keyword', count(*) FILTER (WHERE keyword IS NULL), count(*) FILTER (WHERE keyword = ''),
         count(*) FILTER (WHERE regexp_full_match(keyword, '{_WS}*')) FROM l
  UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL), count(*) FILTER (WHERE location = ''),
         count(*) FILTER (WHERE regexp_full_match(location, '{_WS}*')) FROM l
  UNION ALL SELECT 'text', count(*) FILTER (WHERE text IS NULL), count(*) FILTER (WHERE text = ''),
         count(*) FILTER (WHERE regexp_full_match(text, '{_WS}*')) FROM l
  UNION ALL SELECT 'target', count(*) FILTER (WHERE target IS NULL), 0, 0 FROM l) c
UNION ALL
SELECT 'unlabelled', c.column_name, (SELECT count(*) FROM u), c.n_null, c.n_empty, c.n_blank
FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_null, 0 AS n_empty, 0 AS n_blank FROM u
  UNION ALL SELECT 'keyword', count(*) FILTER (WHERE keyword IS NULL), count(*) FILTER (WHERE keyword = ''),
         count(*) FILTER (WHERE regexp_full_match(keyword, '{_WS}*')) FROM u
  UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL), count(*) FILTER (WHERE location = ''),
         count(*) FILTER (WHERE regexp_full_match(location, '{_WS}*')) FROM u
  UNION ALL SELECT 'text', count(*) FILTER (WHERE text IS NULL), count(*) FILTER (WHERE text = ''),
         count(*) FILTER (WHERE regexp_full_match(text, '{_WS}*')) FROM u) c
"""

_NON_SPACE = "[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x1C-\\x1F]"

# Links, mentions, '#', 'RT' and ':' removed from each distinct labelled post.
CLEAN_SOCIAL_SQL = f"""
SELECT id, replace(replace(replace(
         regexp_replace(regexp_replace(text, 'http{_NON_SPACE}+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'),
         '#', ''), 'RT', ''), ':', '') AS clean
FROM {_DISTINCT_LABELLED}
"""

# Lower-cased text without brackets, links, tags, punctuation, line feeds,
# digit words and emoji (each step nested around the previous one).
_MARKUP_STEPS = [
    "\\[[^\\n]*?\\]",
    f"https?://{_NON_SPACE}+|www\\.{_NON_SPACE}+",
    "<[^\\n]*?>+",
    "[!-/:-@\\[-`{-~]",
    "\\n",
    "[\\pL\\pN_]*\\p{Nd}[\\pL\\pN_]*",
    "[\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1F6FF}\\x{24C2}-\\x{1F251}]+",
]
_markup = "lower(text)"
for _step in _MARKUP_STEPS:
    _markup = f"regexp_replace({_markup}, '{_step}', '', 'g')"
CLEAN_MARKUP_SQL = f"""
SELECT id, {_markup} AS clean FROM {_DISTINCT_LABELLED}
"""

# Texts shared by several ids once case, links and spacing are gone.
REPEATED_TEXT_AUDIT_SQL = r"""
WITH p AS (SELECT DISTINCT id, text, target,
                  CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER) < 30
                       THEN 'test' ELSE 'train' END AS split FROM labelled_posts),
f AS (SELECT *, trim(regexp_replace(regexp_replace(lower(text),
               'http[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+', '', 'g'),
               '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS form FROM p)
SELECT form, count(*) AS posts, count(*) FILTER (WHERE target = 1) AS positives,
       count(*) FILTER (WHERE split = 'train') AS train, count(*) FILTER (WHERE split = 'test') AS test,
       count(DISTINCT target) > 1 AS conflict, count(DISTINCT split) > 1 AS leak
FROM f WHERE form <> '' GROUP BY form HAVING count(*) > 1
"""
