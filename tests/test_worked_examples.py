"""Test jobs on small datasets against hand-calculated results.

Movie 10 has ratings 5, 5 and 2, and movie 20 has a single rating of 2. This gives mu = (3 * 12 + 2) / (9 + 1) = 3.8,
movie effects of 0.15 and -0.9, and user effects of 0.24 and -0.65 for users 1 and 2.
"""

import hashlib
from datetime import UTC, date, datetime
from itertools import product
from math import sqrt

import pytest

from starloom.cli import get_jobs
from starloom.sources.tables import RATING_COLUMNS
from tests.helpers import assert_same_rows, write_tables

SUNDAY, NEXT_SUNDAY = 3 * 86_400, 10 * 86_400
ON_TIME = datetime(1970, 1, 11, tzinfo=UTC)
LATE = datetime(1970, 1, 11, 0, 0, 1, tzinfo=UTC)

RATINGS = [
    (1, 10, 5.0, SUNDAY),
    (1, 10, 5.0, SUNDAY),
    (2, 10, 2.0, NEXT_SUNDAY),
    (1, 20, 2.0, NEXT_SUNDAY),
]
RATINGS += [(3, 30, None, None), (3, 30, None, SUNDAY), (3, 10, 9.0, SUNDAY)]
NEW_USER_ROWS = [(9, 10, 1.0, NEXT_SUNDAY), (9, 10, 2.0, None)]
FEED = [
    (1, 2, 20, 3.0, SUNDAY, ON_TIME),
    (2, 1, 10, 4.0, SUNDAY, LATE),
    (4, 1, 10, None, NEXT_SUNDAY, ON_TIME),
]
FEED += [(3, *NEW_USER_ROWS[0], ON_TIME), FEED[0], (5, *NEW_USER_ROWS[1], ON_TIME)]

EXPECTED = {
    "check_assumptions": [
        *[
            (name, 7, 2)
            for name in ("rating_missing", "pair_repeated", "movie_unlisted")
        ],
        *[(name, 7, 1) for name in ("rating_off_scale", "ts_missing", "row_repeated")],
        *[(name, 3, 1) for name in ("year_missing", "movie_unrated")],
        ("genres_missing", 3, 2),
    ],
    "append_removed_rows": [(*row, False) for row in RATINGS]
    + [(*row, True) for row in NEW_USER_ROWS],
    "pivot_ratings": [(1, 5.0, 2.0, *[None] * 8), (2, 2.0, *[None] * 9)],
    "unpivot_presence": [(1, 10, False), (1, 20, False), (2, 10, False), (2, 20, True)],
    "sparsity_map": [(1, 10, False), (1, 20, False), (2, 10, False), (2, 20, True)],
    "dataset_summary": [(7, 4, 2, 2, 3, 0.75)],
    "spread_by_activity": [
        (entity, 2, 1, sqrt(3), sqrt(3), sqrt(3), 4.0, 4.0)
        for entity in ("movie", "user")
    ],
    "variance_explained": [
        ("week", 2, 1.0),
        *[(name, 2, 1 / 3) for name in ("movie", "user", "release_year", "genres")],
    ],
    "activity_concentration": [
        (entity, *decile)
        for entity in ("movie", "user")
        for decile in [(1, 1, 3, 0.75, 0.75), (6, 1, 1, 0.25, 1.0)]
    ],
    "rmse_by_support": [
        (entity, *bucket)
        for entity in ("movie", "user")
        for bucket in [(1, 1, 0.75, 3.0), (2, 1, 0.19, 2 / 3)]
    ],
    "stream_weekly_mean": [
        (date(1970, 1, 4), 2, 3.5, 1),
        (date(1970, 1, 11), 1, 1.0, 0),
    ],
    "stream_movie_effects": [
        (10, 3, 7 / 3, sqrt(7 / 3), -0.05),
        (20, 1, 3.0, None, 0.3),
    ],
    "stream_latest_ratings": [
        (2, 20, 1, 3.0, SUNDAY),
        (1, 10, 2, 4.0, SUNDAY),
        (9, 10, 3, 1.0, NEXT_SUNDAY),
    ],
    "stream_score_requests": [(1, 2, 20, 2.25), (2, None, 10, None)],
    "stream_weekly_rmse": [
        (date(1970, 1, 4), 2, 0, sqrt(0.2993), True),
        (date(1970, 1, 11), 0, 1, None, None),
    ],
    "stream_ingest_lines": [
        (1, 1, 10, 4.0, 7, "A (1990)", "Saga"),
        (3, 1, 99, 0.5, 8, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        ratings=RATINGS,
        movies=[(10, "A (1990)", "Saga"), (20, "B", ""), (40, "C (1990)", None)],
        rating_feed=FEED,
        score_requests=[(1, 2, 20), (2, None, 10)],
        rating_lines=[
            (1, "a", "1::10::4::7"),
            (2, "a", "1::10::6::7"),
            (3, "b", "1::99::0.5::8"),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, folder, name):
    assert_same_rows(get_jobs()[name](spark, folder), EXPECTED[name])


def test_removed_rows_match_new_user_rows(spark, folder):
    assert_same_rows(
        get_jobs()["removed_rows"](spark, folder).select(*RATING_COLUMNS), NEW_USER_ROWS
    )


def test_lambda_profiles_match_closed_form_rmse(spark, folder):
    def compute_rmse(movie_step: int, user_step: int) -> float:
        b_10 = 0.6 / (3 + 0.15 * movie_step)
        b_20 = -1.8 / (1 + 0.15 * movie_step)
        b_1 = (0.6 - 2 * b_10 - b_20) / (3 + 0.15 * user_step)
        b_2 = (-1.8 - b_10) / (1 + 0.15 * user_step)
        return sqrt(((0.8 + b_20 + b_2) ** 2 + (b_10 + b_1 - 0.2) ** 2) / 2)

    best_steps = min(
        product(range(21), repeat=2), key=lambda steps: compute_rmse(*steps)
    )
    profile_points = [("movie", step, (step, best_steps[1])) for step in range(21)]
    profile_points += [("user", step, (best_steps[0], step)) for step in range(21)]
    expected = [
        (axis, step, 0.15 * steps[0], 0.15 * steps[1], compute_rmse(*steps))
        for axis, step, steps in profile_points
    ]
    assert_same_rows(get_jobs()["lambda_profiles"](spark, folder), expected)


def test_genre_error_bars_require_at_least_5000_ratings(spark, tmp_path):
    ratings = [(1, 1, 2.0), (1, 1, 4.0)] * 2500 + [(1, 2, 3.0)] * 4999
    folder = write_tables(tmp_path, ratings=ratings, movies=[(1, "A", "Saga")])
    std_error = 1 / sqrt(4999)
    expected_row = ("Saga", 5000, 3.0, std_error, 3 - 2 * std_error, 3 + 2 * std_error)
    assert_same_rows(get_jobs()["genre_error_bars"](spark, folder), [expected_row])


def test_sampling_selects_first_ids_in_hash_order(spark, tmp_path):
    hash_ordered_ids = sorted(
        range(5003), key=lambda i: hashlib.md5(f"1:{i}".encode()).hexdigest()
    )
    folder = write_tables(tmp_path, ratings=[(i, i, 3.0, 0) for i in range(5003)] * 2)
    assert_same_rows(
        get_jobs()["sample_users"](spark, folder),
        [(i, i, 3.0, 0) for i in hash_ordered_ids[:5000]] * 2,
    )
    assert_same_rows(
        get_jobs()["sample_movies"](spark, folder),
        zip(hash_ordered_ids, range(1, 501), [1] * 500),
    )
