"""Social-feed analyses: hashtag usage, co-occurrence and reply threads.

Posts fetched twice are identical copies sharing ``toot_id``; analyses of posts (rather
than of raw occurrences) keep one copy per id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmart.functions.hashtags import hashtags
from fieldmart.operators.graph import checkpointed, follow_to_root, influence
from fieldmart.plans import inputs
from fieldmart.plans.reports import top_toots


def distinct_posts(toots: DataFrame) -> DataFrame:
    """One row per toot_id (copies are identical)."""
    return toots.dropDuplicates(["toot_id"])


def hashtag_daily_counts(toots: DataFrame) -> DataFrame:
    """Posts per day using each hashtag, and all uses in those posts.

    Uses are first combined per (post, tag), so the daily aggregation counts posts
    with a plain count instead of a distinct count.
    """
    per_post = (
        distinct_posts(toots)
        .select(
            "toot_id",
            F.to_date("created_at").alias("post_day"),
            F.explode(hashtags("content")).alias("hashtag"),
        )
        .groupBy("toot_id", "post_day", "hashtag")
        .agg(F.count(F.lit(1)).alias("_uses"))
    )
    return per_post.groupBy("post_day", "hashtag").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("_uses").cast("bigint").alias("n_uses")
    )


def hashtag_pairs(toots: DataFrame) -> DataFrame:
    """Posts using each unordered pair of different hashtags together.

    Posts are first grouped by their exact tag set, so a popular combination is
    expanded into pairs once and weighted by its number of posts.  Pairs are
    (earlier tag, later tag) in code-point order, generated by two nested explodes:
    each tag of a set yields one row, which then yields the tags after it.  Rows are
    streamed by the generators, so a post with thousands of tags never builds its
    whole pair list in memory, and pairs are summed map-side before the shuffle.
    """
    tag_sets = (
        distinct_posts(toots)
        .select(F.array_sort(F.array_distinct(hashtags("content"))).alias("tags"))
        .where(F.size("tags") >= 2)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("_posts"))
    )
    firsts = tag_sets.select("tags", "_posts", F.posexplode("tags").alias("_i", "tag_a"))
    pairs = firsts.select(
        "tag_a",
        "_posts",
        F.explode(F.slice("tags", F.col("_i") + 2, F.size("tags"))).alias("tag_b"),
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("_posts").cast("bigint").alias("n_posts"))


def hashtag_weekly_trend(toots: DataFrame) -> DataFrame:
    """Posts using each hashtag per week (Monday start) beside the week before.

    Posts are counted once per tag and week.  The window runs over the weekly totals,
    so each tag's partition holds one row per week it was used, however many posts it
    has.  ``prev_posts`` is the previous calendar week's total (NULL when the tag was
    not used that week) and ``change`` the difference.
    """
    per_post = distinct_posts(toots).select(
        F.trunc(F.to_date("created_at"), "week").alias("week_start"),
        F.explode(F.array_distinct(hashtags("content"))).alias("hashtag"),
    )
    weekly = per_post.groupBy("week_start", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("hashtag").orderBy("week_start")
    before = F.date_sub(F.col("week_start"), 7)
    prev_posts = F.when(F.lag("week_start").over(w) == before, F.lag("n_posts").over(w))
    return weekly.select(
        "week_start",
        "hashtag",
        "n_posts",
        prev_posts.cast("bigint").alias("prev_posts"),
    ).withColumn("change", (F.col("n_posts") - F.col("prev_posts")).cast("bigint"))


def approx_top_hashtags(toots: DataFrame, support: float = 0.01) -> DataFrame:
    """Hashtags used in at least about ``support`` of all hashtag uses.

    Counting is one distributed aggregation whose per-task state spills to disk, so
    memory stays bounded however many distinct tags there are; only the grand total
    (one number) returns to the driver to set the threshold.  Counts are exact, so the
    cut-off sits at three quarters of ``support`` to keep every tag at or above it.
    """
    # Counted once and kept (memory, then disk) for both the total and the filter; a lost
    # block is recomputed from the short lineage of one aggregation.
    counts = top_toots(toots).persist()
    total = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
    threshold = 0.75 * support * total
    return counts.where(F.col("count") >= F.lit(threshold))


def reply_thread_depth(toots: DataFrame) -> DataFrame:
    """Root post and number of reply steps for every post (NULL for reply cycles)."""
    posts = distinct_posts(toots).select(
        F.col("toot_id").alias("id"), F.col("in_reply_to_id").alias("parent")
    )
    roots = follow_to_root(posts)
    return roots.select(
        F.col("id").alias("toot_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
    )


def reply_influence(toots: DataFrame) -> DataFrame:
    """Replies, repliers and influence of every account with a post.

    An account has influence if its posts draw replies from accounts that have some.  Replies to an account's
    own posts or to posts that are not in the table don't count.
    """
    posts = distinct_posts(toots).select("toot_id", "account_id", "in_reply_to_id")
    answered = posts.select(F.col("toot_id").alias("_answered"), F.col("account_id").alias("target"))
    links = checkpointed(
        posts.join(answered, F.col("in_reply_to_id") == F.col("_answered"))
        .where(F.col("account_id") != F.col("target"))
        .groupBy(F.col("account_id").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )
    scores = influence(posts.select(F.col("account_id").alias("id")).distinct(), links)
    replies = links.groupBy("target").agg(F.sum("weight").alias("replies"), F.count("*").alias("repliers"))
    return scores.join(replies, F.col("id") == F.col("target"), "left").select(
        F.col("id").alias("account_id"),
        F.coalesce("replies", F.lit(0)).cast("bigint").alias("n_replies"),
        F.coalesce("repliers", F.lit(0)).cast("bigint").alias("n_repliers"),
        "influence",
    )


# -- jobs over a tables folder ------------------------------------------------------


def _toots(spark, tables_dir):
    return inputs.read_input(spark, tables_dir, inputs.TOOTS)


def run_hashtag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_daily_counts(_toots(spark, tables_dir))


def run_hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_pairs(_toots(spark, tables_dir))


def run_hashtag_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_weekly_trend(_toots(spark, tables_dir))


def run_approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_hashtags(_toots(spark, tables_dir))


def run_reply_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_thread_depth(_toots(spark, tables_dir))


def run_reply_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_influence(_toots(spark, tables_dir))


# -- reference SQL (DuckDB dialect), used as test oracles ---------------------------

_POST_TAGS = r"""
WITH posts AS (SELECT DISTINCT * FROM toots),
tags AS (
  SELECT toot_id, created_at,
         lower(unnest(regexp_extract_all(content, '(?:^|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])#([\p{L}\p{N}_]+)', 1))) AS hashtag
  FROM posts)
"""

HASHTAG_DAILY_COUNTS_SQL = _POST_TAGS + """
SELECT CAST(created_at AS DATE) AS post_day, hashtag,
       count(DISTINCT toot_id) AS n_posts, count(*) AS n_uses
FROM tags GROUP BY ALL
"""

HASHTAG_PAIRS_SQL = _POST_TAGS + """
, uniq AS (SELECT DISTINCT toot_id, hashtag FROM tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS n_posts
FROM uniq a JOIN uniq b ON a.toot_id = b.toot_id AND a.hashtag < b.hashtag
GROUP BY ALL
"""

HASHTAG_WEEKLY_TREND_SQL = _POST_TAGS + """
, weekly AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, hashtag,
         count(DISTINCT toot_id) AS n_posts
  FROM tags GROUP BY ALL)
SELECT w.week_start, w.hashtag, w.n_posts, p.n_posts AS prev_posts,
       w.n_posts - p.n_posts AS change
FROM weekly w
LEFT JOIN weekly p ON p.hashtag = w.hashtag AND p.week_start = w.week_start - INTERVAL 7 DAY
"""
