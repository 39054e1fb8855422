"""Small input tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan

CUTOFF_TS = 1_688_169_600
USER_IDS = [-(2**63), -7, 0, *range(1, 68), 2**32 + 1, 2**63 - 1]
MOVIE_IDS = [-(2**63), 0, *range(1, 76), 2**32 + 1, 2**63 - 1]

_START_DATE = datetime(2025, 1, 1)


def build_tables():
    rng = random.Random(7)
    return {
        "ratings": _make_ratings(rng),
        "movies": _make_movies(rng),
        "rating_lines": _add_ingest_metadata(_make_rating_lines(rng)),
        "movie_lines": _add_ingest_metadata(_MOVIE_LINES),
        "user_factors": _make_vectors(rng, [*USER_IDS[:55], USER_IDS[-1]]),
        "movie_factors": _make_vectors(rng, [*MOVIE_IDS[:60], 900, MOVIE_IDS[-1]]),
        "rec_requests": _make_requests(rng),
        "training_runs": _TRAINING_RUNS,
        "stop_words": [("the",), ("of",), ("a",)],
        "embeddings": [
            (1, [1.0, None, nan], 0),
            (2, None, 1),
            (3, [], None),
            (2**40, [-inf], 2),
        ],
    }


def _generate_rating(rng, user_id, movie_id):
    """Generate a rating with a learnable signal: each of three user groups prefers one of three movie groups."""
    return (
        1.0
        + 2.5 * (user_id % 3 == movie_id % 3)
        + 0.5 * (movie_id % 2 + user_id % 2)
        + rng.choice([-0.5, 0, 0.5])
    )


def _make_ratings(rng):
    def make_row(user, movie):
        return (
            user,
            movie,
            _generate_rating(rng, user, movie),
            CUTOFF_TS + rng.randint(-90, 9) * 1_000_000,
        )

    rows = [
        make_row(user, movie)
        for user in USER_IDS
        for movie in MOVIE_IDS
        if rng.random() < (0.9 if movie < 20 else 0.45)
    ]
    rows += [make_row(rng.choice(USER_IDS[:40]), 1) for _ in range(1200)]
    # Popular movies for similarity edge cases: no raters in common, all-zero ratings, and negative similarity.
    rows += [(500, 800, 4.0, ts) for ts in range(60)]
    rows += [(501, 801, 0.0, ts) for ts in range(60)]
    rows += [(user, 802, -2.0, 5) for user in USER_IDS]
    rows += [(502, 803, 3.0, ts) for ts in range(49)]
    rows += [
        (3, 4, rating, 77)
        for rating in (None, nan, inf, -inf, 0.49, 0.5, 3.3, 5.0, 5.01, 10.0)
    ]
    edge_case_ts = (
        None,
        -1,
        0,
        CUTOFF_TS - 1,
        CUTOFF_TS,
        946_684_799,
        946_684_800,
        1_700_000_000_000,
        -(2**63),
        2**63 - 1,
    )
    year_boundary_ts = (
        -62_135_596_801,
        -62_135_596_800,
        253_402_300_799,
        253_402_300_800,
    )
    rows += [(5, 6, 4.5, ts) for ts in edge_case_ts + year_boundary_ts]
    rows += [
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (None, None, None, None),
        (600, 2, 4.0, None),
    ]
    rows += [(601, movie, 5.0, 9) for movie in (MOVIE_IDS[0], MOVIE_IDS[-1], 3)]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _make_movies(rng):
    words = [
        "Red",
        "harbor",
        "Lamp,",
        "The",
        "of",
        "Zoé",
        "ÉCOLE",
        "Кино",
        "(1995)",
        "(2001)",
        'Say "Hi"',
        "a\\b",
    ]
    genres = ["Drama", "Comedy", "Action", "drama", " Action", "", "Heist"]
    rows = [
        (
            movie,
            " ".join(rng.choices(words, k=3)),
            "|".join(rng.choices(genres, k=rng.randint(1, 3))),
        )
        for movie in MOVIE_IDS[:45] + MOVIE_IDS[-2:]
    ]
    rows += [(movie, "Twin Harbor (1995)", "Drama|Heist") for movie in range(44, 70)]
    return rows + [
        (1, "Zed", None),
        (1, "Zed", "Drama"),
        (2, "!first", None),
        (3, "\U0001f3ac", "Drama"),
        (3, "\uff21", "Drama"),
        (70, "", ""),
        (71, " two  spaces\tand\u00a0more \r\nlines ", "Drama||"),
        (72, "The", "of"),
        (73, None, "Drama"),
        (74, "Unshared", "(no genres listed)"),
        (None, "No id", "Drama"),
        (800, "long " * 600 + "ending", "Comedy|Comedy"),
        (950, "Unrated", "Western"),
    ]


def _make_vectors(rng, ids):
    vectors = [
        [rng.choice([0.0, rng.random(), rng.random()]) for _ in range(20)] for _ in ids
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 10,
        [1.0] * 21,
        [None] + [1.0] * 19,
        [nan] + [1.0] * 19,
        [inf] + [1.0] * 19,
    ]
    vectors[10:21] = [*invalid_vectors, [0.0] * 20, [-0.5] * 20, vectors[0], vectors[0]]
    return list(zip(ids, vectors))


def _make_requests(rng):
    user_ids = [*USER_IDS, None, 999, *[1] * 30]
    top_n_values = [None, None, -1, 0, 1, 5, 50, 51]
    rows = [
        (n, _START_DATE, rng.choice(user_ids), rng.choice(top_n_values))
        for n in range(120)
    ]
    return rows + rows[:25]


def _add_ingest_metadata(lines):
    return [
        (n, f"file-{n % 3}.csv", _START_DATE + timedelta(weeks=n % 3), line)
        for n, line in enumerate(lines)
    ]


def _make_rating_lines(rng):
    events = [
        (
            rng.choice(USER_IDS),
            rng.choice(MOVIE_IDS),
            CUTOFF_TS + rng.randint(-9, 9) * 9999,
        )
        for _ in range(150)
    ]
    valid_lines = [
        f"{user},{movie},{_generate_rating(rng, user, movie)},{ts}"
        for user, movie, ts in events
    ]
    return [
        "userId,movieId,rating,timestamp",
        *valid_lines,
        *valid_lines[:5],
        "userId,movieId,rating,timestamp",
        "",
        "  ",
        '"1","2","3.5","100"',
        " 1 , 3 , 2.5 , 100 ",
        "1,4,4,100,extra",
        "1,5,4.0",
        "1,6,4.0,",
        "1,7,4.0,yesterday",
        "1,8,4.0,-5",
        "1,9,4.0,1700000000000",
        "1,10,4.0,100" + "," * 30_000,
        "700,701,0.7,100",
        "1.5,2,4.0,100",
        "1,2,NaN,100",
        "1,2,Infinity,100",
        '1,2,"3,5",100',
        "1,2,5.5,100",
        "1;2;4.0;100",
        "guest,2,4.0,100",
        ",2,4.0,100",
        "9223372036854775808,2,4.0,100",
        "1,2",
    ]


_MOVIE_LINES = [
    "movieId,title,genres",
    '1,"Say ""Hi"", Zoé (2001)",Comedy|Drama',
    "1,Later by week,Drama",
    "1,Later by line,Drama",
    "44,Twin Harbor (1995),Drama|Heist",
    "2,!first,",
    "45,Twin Harbor (1995),",
    " 1000 , Padded  The title ,Drama| Action",
    "1001,No genres",
    '1002,"Quoted empty genres",""',
    "1003,Extra,Drama,draft",
    "1003,Extra,",
    "1004,,Drama",
    '1005,"",Drama',
    "10.5,Fraction,Drama",
    "m7,Word,Drama",
    "",
    "movieId,title,genres",
    "9223372036854775807,Back\\slash Кино,Heist",
]

_TRAINING_RUNS = [
    (
        "20230101_000000",
        _START_DATE,
        [(5, 0.1, 3, nan, 0.1), None, (6, 0.1, 3, 0.9, inf), (7, 0.1, 3, 0.9, None)],
    ),
    (
        "007",
        _START_DATE - timedelta(days=1),
        [(4, 0.1, 3, -inf, nan), (None, None, None, None, None)],
    ),
    (
        "a/b=c%20",
        _START_DATE + timedelta(days=1),
        [(0, 0.1, 3, 0.5, 0.4), (3, 0.05, 4, 0.8, 0.6), (3, 0.05, 4, 0.8, 0.6)],
    ),
    ("", _START_DATE - timedelta(days=2), [(2, 0.1, 2, 1.0, 0.9)]),
    ("20230103_000000", _START_DATE + timedelta(days=2), []),
    ("20230104_000000", _START_DATE + timedelta(days=3), None),
]
