"""Distribution of ratings across users, movies and weeks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
)

from starloom.functions.dates import nearest_week
from starloom.functions.numeric import total
from starloom.functions.records import explode_records, union_with_label
from starloom.operators.features import count_by_key
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import ENTITY_ID_COLUMNS, create_small_dataframe

ACTIVITY_PERCENTILES = (10, 25, 50, 75, 90, 99)
POPULAR_SHARE = 1 / 500

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# Each HyperLogLog sketch has 2 ** 14 buckets, for a standard error below 1%.
_SKETCH_BITS = 14


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def compute_concentration(ratings: DataFrame, n_tiles: int = 10) -> DataFrame:
    """Compute the share of all ratings in each user and movie decile, most active first.

    Ids with equal counts form one group. N ratings yield fewer than sqrt(2 * N) groups, so only the groups
    are sorted, and a group that spans several deciles is split between them arithmetically.
    """
    counts = union_with_label(
        {
            entity: count_by_key(ratings, key).drop(key)
            for entity, key in ENTITY_ID_COLUMNS.items()
        },
        "side",
    )
    entity_window = Window.partitionBy("side")
    histogram = (
        counts.groupBy("side", col("n_ratings").alias("each"))
        .agg(count("*").alias("members"))
        .withColumns(
            {
                "end": F.sum("members").over(entity_window.orderBy(desc("each"))),
                "all_ids": F.sum("members").over(entity_window),
            }
        )
    )
    start = col("end") - col("members")
    end = col("end")
    total_ids = col("all_ids")

    def tile_index(position: Column) -> Column:
        return _integer_divide(position * n_tiles, total_ids)

    def tile_start(tile: Column) -> Column:
        return _integer_divide(tile * total_ids + n_tiles - 1, n_tiles)

    tile = col("tile")
    overlap = least(end, tile_start(tile + 1)) - greatest(start, tile_start(tile))
    tiles = (
        histogram.withColumn(
            "tile", explode(sequence(tile_index(start), tile_index(end - 1)))
        )
        .filter(overlap > 0)
        .groupBy("side", (tile + 1).cast("int").alias("decile"))
        .agg(
            F.sum(overlap).alias("n_ids"),
            F.sum(overlap * col("each")).alias("n_ratings"),
        )
    )
    total_ratings = F.sum("n_ratings").over(entity_window)
    return tiles.withColumns(
        {
            "rating_share": col("n_ratings") / total_ratings,
            "running_share": F.sum("n_ratings").over(entity_window.orderBy("decile"))
            / total_ratings,
        }
    )


def activity_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = ACTIVITY_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the rating count per user and per movie."""
    quantiles = [pct / 100 for pct in percentiles]
    aggregations = [
        count("*").alias("n_ids"),
        percentile_approx("n_ratings", quantiles, _PERCENTILE_ACCURACY).alias("counts"),
    ]
    stats = union_with_label(
        {
            entity: count_by_key(ratings, key).agg(*aggregations)
            for entity, key in ENTITY_ID_COLUMNS.items()
        },
        "side",
    )
    return stats.select(
        "side",
        explode_records(
            {"pct": pct, "n_ids": col("n_ids"), "n_ratings": get("counts", index)}
            for index, pct in enumerate(percentiles)
        ),
    )


def find_popular_movies(
    ratings: DataFrame, share_threshold: float = POPULAR_SHARE
) -> DataFrame:
    """Return the movies whose share of ratings exceeds ``share_threshold``, with ``n_ratings`` and ``n_total``.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass counts only those.
    """
    (candidates,) = ratings.freqItems(["movie_id"], share_threshold / 2).first()
    candidate_df = create_small_dataframe(
        ratings.sparkSession, zip(candidates), "movie_id long"
    )
    candidate_lookup = Lookup(candidate_df, ("movie_id",), len(candidates)).select(
        listed_id="movie_id"
    )
    # Non-candidate movies fall into the null group, which only contributes to the total.
    group_counts = checkpoint(
        count_by_key(attach(ratings, candidate_lookup), "listed_id")
    ).toDF("movie_id", "n_ratings")
    candidate_counts = group_counts.dropna().withColumn(
        "n_total", group_counts.agg(F.sum("n_ratings")).scalar()
    )
    return candidate_counts.filter(col("n_ratings") > col("n_total") * share_threshold)


def weekly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute each week's rating count and mergeable HyperLogLog sketches of its users and movies."""
    return ratings.groupBy(nearest_week(col("ts")).alias("week_date")).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per week and overall, using only the sketches."""
    overall = sketches.agg(
        lit(None).cast("date").alias("week_date"),
        total("n_ratings").alias("n_ratings"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("movies").alias("movies"),
    )
    return union_with_label({"week": sketches, "all": overall}, "scope").select(
        "scope",
        "week_date",
        "n_ratings",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate("movies").alias("approx_movies"),
    )
