"""Expanding-window backtest: predict each calendar year with a bias model trained on all earlier years.

Running totals are stored only for the years in which a movie was rated. A rating is replicated only
to the later years in which its user has rows to score. The cost of outlier years, such as those from
timestamps written in milliseconds, is therefore proportional to the few rows they affect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    size,
    sort_array,
    struct,
)

from starloom.functions.dates import calendar_year
from starloom.models.bias import DEFAULT_PENALTIES, Penalties
from starloom.models.evaluation import trial_rmse
from starloom.models.trials import user_sums
from starloom.operators.grouping import KeySubset, apply_by_key_frequency
from starloom.operators.lookup import Lookup
from starloom.operators.summaries import compute_moments
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import USER_MOVIE_KEY, create_small_dataframe


def _running_totals(ratings: DataFrame) -> DataFrame:
    """Compute moments per movie and rated ``year``, plus cumulative ``n_so_far`` and ``sum_so_far`` at year end."""
    window = Window.partitionBy("movie_id").orderBy("year")
    totals = {
        "n_so_far": F.sum("n_ratings").over(window),
        "sum_so_far": F.sum("rating_sum").over(window),
    }
    return checkpoint(compute_moments(ratings, "movie_id", "year").withColumns(totals))


def _fit_yearly_means(totals: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each ``target`` year after the first, with ``n_train`` and ``mu`` from earlier years.

    Timestamps span fewer than 600,000 years, which limits this table to about 20 MB.
    """
    count = col("n_so_far").cast("double")
    total = col("sum_so_far")
    prev_count = count - col("n_ratings")
    prev_total = total - col("rating_sum")
    deltas = F.sum(count * total - prev_count * prev_total), F.sum(
        count * count - prev_count * prev_count
    )
    yearly_means = []
    n_train = 0
    weighted_sum = 0.0
    weight = 0.0
    years = totals.groupBy("year").agg(F.sum("n_ratings"), *deltas).collect()
    for year, n_rows, sum_delta, weight_delta in sorted(years):
        if n_train:
            yearly_means.append((year, n_rows, n_train, weighted_sum / weight))
        n_train = n_train + n_rows
        weighted_sum = weighted_sum + sum_delta
        weight = weight + weight_delta
    return create_small_dataframe(
        totals.sparkSession,
        yearly_means,
        "target int, n_rows long, n_train long, mu double",
    )


def _join_as_of_target(df: DataFrame, yearly_means: DataFrame) -> DataFrame:
    """Add ``mu``, ``n_movie`` and ``movie_excess`` as of the start of the ``target`` year, dropping unseen movies."""
    n_prior_years = (
        array_position(
            sort_array(array_append("movie_years", col("target"))), col("target")
        )
        - 1
    )
    indexed = df.withColumn(
        "latest", explode(array((n_prior_years - 1).cast("int")))
    ).filter(col("latest") >= 0)
    n_movie = get("movie_counts", "latest")
    rating_sum = get("movie_sums", "latest")
    with_means = indexed.join(broadcast(yearly_means.select("target", "mu")), "target")
    return with_means.withColumns(
        {"n_movie": n_movie, "movie_excess": rating_sum - n_movie * col("mu")}
    )


def backtest_by_year(
    ratings: DataFrame, penalties: Penalties = DEFAULT_PENALTIES
) -> DataFrame:
    """Compute prediction error and coverage for each calendar year after the first.

    Returns, per ``rating_year``: ``n_train`` (rows from earlier years), ``n_scored`` (rows whose user and
    movie appear in the training data), ``n_missing`` (all other rows) and the ``rmse`` of the scored rows.
    """
    dated_ratings = ratings.select(
        *USER_MOVIE_KEY, "rating", calendar_year(col("ts")).alias("year")
    ).dropna(subset="year")
    totals = _running_totals(dated_ratings)
    yearly_means = _fit_yearly_means(totals)
    history = sort_array(collect_list(struct("year", "n_so_far", "sum_so_far")))
    histories = totals.groupBy("movie_id").agg(
        history["year"], history["n_so_far"], history["sum_so_far"]
    )
    movies = Lookup.computed(
        histories.toDF("movie_id", "movie_years", "movie_counts", "movie_sums"),
        "movie_id",
    )

    def build_trials(users: KeySubset) -> DataFrame:
        # Filter nulls here so the training and test rows have the same input and reuse its shuffle.
        with_history = users.attach(
            dated_ratings.filter(isnotnull("user_id") & isnotnull("year")), movies
        )
        user_years = users.of(dated_ratings.select("user_id", "year")).distinct()
        active_years = user_years.groupBy("user_id").agg(
            collect_list("year").alias("user_years")
        )
        returning_user_ratings = users.join(
            with_history, active_years.filter(size("user_years") > 1)
        )
        training = returning_user_ratings.withColumn(
            "target", explode("user_years")
        ).filter(col("year") < col("target"))
        sums = (
            _join_as_of_target(training, yearly_means)
            .groupBy("user_id", "target")
            .agg(*user_sums("rating", [penalties.movie]))
        )
        return _join_as_of_target(
            users.join(
                with_history.withColumnRenamed("year", "target"), sums, "target"
            ),
            yearly_means,
        )

    trials = apply_by_key_frequency(dated_ratings, "user_id", build_trials)
    scores = trials.groupBy("target").agg(
        F.count("*").alias("n_scored"), trial_rmse(penalties, 0).alias("rmse")
    )
    n_missing = (col("n_rows") - col("n_scored")).alias("n_missing")
    yearly_metrics = yearly_means.join(scores, "target", "left").fillna({"n_scored": 0})
    return yearly_metrics.select(
        col("target").alias("rating_year"), "n_train", "n_scored", n_missing, "rmse"
    )
