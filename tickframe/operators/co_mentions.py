"""Ticker co-mention pairs, their connected components and each ticker's centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tickframe.operators.forum import POST_KEY
from tickframe.operators.graph import connected_components, pagerank
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize

_TICKERS_PER_CHUNK = 32


def ticker_co_mentions(mentions: DataFrame) -> DataFrame:
    """Return exact co-mention counts for every pair of tickers that share at least two posts.

    To avoid exploding each post into all its pairs, posts with the same tickers are grouped into one weighted
    *basket*, and each ticker is excluded from the largest single-post basket that contains it (prefix filtering;
    Chaudhuri, Ganti and Kaushik, 2006). Two tickers that share two posts still co-occur in the smaller one, and one
    lookup adds back the excluded post. A post with thousands of tickers therefore generates no pairs unless another
    post repeats them.
    """
    baskets = materialize(_build_baskets(mentions))
    members = baskets.select("basket", "posts", explode("tickers").alias("ticker"))
    excluded_basket = F.max(when(col("posts") == 1, col("basket"))).alias("sat_out")
    tickers = materialize(
        members.groupBy("ticker").agg(F.sum("posts").alias("posts"), excluded_basket)
    )
    candidates = materialize(_count_pairs(_prune_baskets(baskets, tickers)))
    candidates = lookup_join(
        candidates,
        tickers.toDF("ticker_a", "posts_a", "sat_out_a"),
        ["ticker_a"],
        ["ticker_b"],
    )
    candidates = lookup_join(
        candidates,
        tickers.toDF("ticker_b", "posts_b", "sat_out_b"),
        ["ticker_b"],
        ["ticker_a"],
    )
    # Check only the smaller excluded basket: if the larger contained both tickers, it would be the largest for both.
    correction_keys = {
        "basket": least("sat_out_a", "sat_out_b"),
        "ticker": when(
            least("sat_out_a", "sat_out_b") == col("sat_out_a"), col("ticker_b")
        ).otherwise(col("ticker_a")),
    }
    shared_posts = col("shared_posts")
    return (
        candidates.withColumns(correction_keys)
        .join(members, list(correction_keys), "left")
        .withColumn("shared_posts", col("met") + coalesce("posts", lit(0)))
        .where(shared_posts >= 2)
        .select("ticker_a", "ticker_b", "shared_posts", "posts_a", "posts_b")
        .withColumn(
            "overlap", shared_posts / (col("posts_a") + col("posts_b") - shared_posts)
        )
    )


def _build_baskets(mentions: DataFrame) -> DataFrame:
    """Group posts by ticker set and give each set an ID that sorts by size. Set size is bounded by the post's text."""
    basket_id = struct(
        size("tickers").alias("width"), monotonically_increasing_id().alias("id")
    )
    return (
        mentions.groupBy(*POST_KEY)
        .agg(sort_array(collect_set("ticker")).alias("tickers"))
        .groupBy("tickers")
        .agg(count("*").alias("posts"))
        .withColumn("basket", basket_id)
    )


def _prune_baskets(baskets: DataFrame, tickers: DataFrame) -> DataFrame:
    exclusions = (
        tickers.where(col("sat_out").isNotNull())
        .groupBy("sat_out")
        .agg(collect_list("ticker"))
    )
    remaining = array_except("tickers", coalesce("sitters", array()))
    return baskets.join(
        exclusions.toDF("basket", "sitters"), "basket", "left"
    ).withColumn("tickers", remaining)


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the posts per ticker pair as ``met``. Large baskets are split into chunks and distributed across tasks."""
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    basket_size = size("tickers")
    return (
        baskets.where(basket_size >= 2)
        .withColumn(
            "start", explode(sequence(lit(1), basket_size - 1, lit(_TICKERS_PER_CHUNK)))
        )
        .select(
            "basket",
            "start",
            "posts",
            F.slice("tickers", "start", basket_size).alias("tickers"),
        )
        .repartition(num_partitions, "basket", "start")
        .select(
            "posts",
            "tickers",
            posexplode(F.slice("tickers", 1, _TICKERS_PER_CHUNK)).alias(
                "place", "ticker_a"
            ),
        )
        .select(
            "posts",
            "ticker_a",
            explode(F.slice("tickers", col("place") + 2, basket_size)).alias(
                "ticker_b"
            ),
        )
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("posts").alias("met"))
    )


def co_mention_groups(pairs: DataFrame, min_overlap: float = 0.2) -> DataFrame:
    """Find the connected components of pairs with at least ``min_overlap``. Each group's ID is its minimum ticker."""
    edges = pairs.where(col("overlap") >= min_overlap).selectExpr(
        "ticker_a AS src", "ticker_b AS dst"
    )
    labels = connected_components(edges)
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = lookup_join(labels, groups, ["component"], ["node"])
    return memberships.selectExpr("node AS ticker", "group_id", "group_size")


def ticker_influence(pairs: DataFrame) -> DataFrame:
    """Compute the degree and PageRank of each ticker in ``pairs``, using shared posts as edge weights."""
    edges = materialize(
        pairs.selectExpr("ticker_a AS src", "ticker_b AS dst", "shared_posts AS weight")
    )
    return pagerank(edges).withColumnRenamed("node", "ticker")
