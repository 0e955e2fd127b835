"""Small tables that are as unkind as the schemas allow. All content is made up for the tests."""

import datetime
import math
import random
from pathlib import Path

from tests.helpers import write_tables, build_zip_archive

USER_IDS = [-(2**63), -7, 0, 2**31, 2**63 - 1, *range(1, 80)]
MOVIE_IDS = [-3, 0, 2**40, 2**63 - 1, *range(1, 60)]
HOT_USER, HOT_MOVIE = USER_IDS[1], MOVIE_IDS[2]

EDGE_CASE_TITLES = [
    None,
    "",
    "No Year",
    "A (1984) (2001)",
    "B (95)",
    "C (2007-2008)",
    "D (１９８７)",
    "E (0000)",
]
GENRES = [
    None,
    "",
    "Saga",
    "saga",
    " Saga",
    "Saga|Farce",
    "Farce|Saga",
    "Féerie",
    "～",
    "\U0001f3ac",
]

# Synthetic lines, deliberately malformed.
RATING_LINES = [
    "1::2::3.5::100",
    " 01 :: 2 :: 05.00 :: 007 ",
    "1::2::3.5::100",
    "999999999999999999::5::0::0",
    "1000000000000000000::5::1::1",
    "",
    "::::::",
    "user::movie::stars::time",
    "1::2::3",
    "1::2::3::4::5",
    "1:::2::3::4",
    "1,2,3,4",
    "1::2::3,5::4",
    "1::2::5.5::4",
    "1::2::-1::4",
    "1::2::.5::4",
    "1::2::5.::4",
    "1::2::NaN::4",
    "1::2::4e0::4",
    '1::"2"::3::4',
    "１::2::3::4",
    "\t1::2::3::4",
    "1::2::3::4\r",
    "1::2\r::3::4",
]
MOVIE_LINES = [
    "1::Film 1 (1951)::Saga",
    "2::Renamed (2000)::Farce",
    "2::Renamed Again (2001)::Farce::restored",
    " 0900 ::  Padded\t(1999) :: ",
    '901::"Quoted \\ (1990)::Сага',
    "902",
    "903::Only Title",
    "904:::Colon::Saga\r",
    "905::Line Break::Saga",
    "a::b",
    "",
    "movie::title::genres",
    "0::::",
]


def _generate_rating_row(rng: random.Random) -> tuple:
    rating = (
        rng.choice([None, math.nan, -1.0, 5.5])
        if rng.random() < 0.05
        else rng.randrange(11) / 2
    )
    ts = None if rng.random() < 0.05 else rng.randrange(-4, 40) * 43_200 * 91
    user_id = HOT_USER if rng.random() < 0.3 else rng.choice(USER_IDS)
    movie_id = HOT_MOVIE if rng.random() < 0.3 else rng.choice(MOVIE_IDS)
    return user_id, movie_id, rating, ts


def _generate_feed(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(-5, 200):
        user_id, movie_id, rating, ts = _generate_rating_row(rng)
        user_id = rng.choice([500, 501]) if rng.random() < 0.2 else user_id
        movie_id = rng.choice([600, 601]) if rng.random() < 0.2 else movie_id
        delay = datetime.timedelta(
            days=rng.choice([-1, 7, 7, 30]), microseconds=rng.randrange(2)
        )
        logged_at = datetime.datetime.fromtimestamp(ts or 0, datetime.UTC) + delay
        events.append((event_id, user_id, movie_id, rating, ts, logged_at))
    events_with_duplicates = events + rng.choices(events, k=30) + [events[10]] * 100
    rng.shuffle(events_with_duplicates)
    return events_with_duplicates


def _build_archives(ratings: list[tuple]) -> list[tuple]:
    lines = ["::".join(map(str, row)).encode() for row in ratings]
    large_zip = build_zip_archive(
        {
            "a/ratings.dat": b"\r\n".join(lines),
            "a/movies.dat": "\n".join(MOVIE_LINES).encode(),
        }
    )
    dirty_zip = build_zip_archive(
        {
            "ratings.dat": "\n".join(RATING_LINES).encode() + b"\n\xff\n",
            "old_ratings.dat": lines[0],
        }
    )
    payloads = [
        large_zip,
        large_zip[:-30],
        b"",
        dirty_zip,
        build_zip_archive(
            {"movies.dat": b"2::Late \xe9 (1977)::Saga\n2::Later (1978)::Saga\n"}
        ),
        build_zip_archive({"notes.txt": b"nothing"}),
        dirty_zip,
        b"",
        build_zip_archive({"ratings.dat": b"", "movies.dat": b"\n"}),
        b"not a zip",
    ]
    return [
        (i * 3 - 4, f"../upload {i % 4}.zip", payload)
        for i, payload in enumerate(payloads)
    ]


def write_edge_case_tables(folder: Path) -> str:
    """Write the edge-case tables, with ratings skewed towards one user, one movie and one duplicated row."""
    rng = random.Random(11)
    ratings = [_generate_rating_row(rng) for _ in range(900)] + [
        (3, 5, 4.0, 86_400)
    ] * 400
    ratings += [(200 + i, 300 + i // 2, i % 6 * 1.0, None) for i in range(60)]
    rng.shuffle(ratings)
    titles = EDGE_CASE_TITLES + [f"Film {i} ({1950 + i % 23})" for i in range(60)]
    movies = [
        (movie_id, title, rng.choice(GENRES))
        for movie_id, title in zip([*MOVIE_IDS[:-5], 600, 700], titles)
    ]
    request_pairs = [
        (
            rng.choice([None, 500, *USER_IDS]),
            rng.choice([None, 600, 700, 800, *MOVIE_IDS]),
        )
        for _ in range(200)
    ]
    return write_tables(
        folder,
        ratings=ratings,
        movies=movies,
        rating_feed=_generate_feed(rng),
        score_requests=[
            (i, *pair) for i, pair in enumerate([*request_pairs, *[(None, None)] * 100])
        ],
        rating_lines=[
            (i, f"drop/{i % 3} +é%.dat", text) for i, text in enumerate(RATING_LINES)
        ],
        movie_lines=enumerate(MOVIE_LINES),
        rating_archives=_build_archives(ratings),
    )
