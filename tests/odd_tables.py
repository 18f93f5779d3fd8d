"""Small test tables of edge-case rows. All titles, texts and corrupt records here are synthetic test data."""

from datetime import datetime, timedelta
from random import Random

NAN, INFINITY = float("nan"), float("inf")
LARGE_ID = 2**40
BLOCKBUSTER, BINGE_WATCHER = 7, 3
JANUARY = datetime(2025, 1, 1, 23, 30)
WORDS = "harbor thief night letter orchard storm amélie δράκος ねこ x_83 1851 the of it".split()
GENRES = ["Drama", "Comedy", "Sci-Fi", "drama", " War"]
TITLES = [
    "Harbor Lights (1995)",
    "Harbor Lights (1995)",
    "HARBOR LIGHTS 2 (1999)",
    'Say "Hi", Robot (2010)',
    "100% Blank_Slate\\ (2003)",
    "Café Noir (1948)",
    "Café Noir (1948)",
    "Lindenstraße 9 (1985)",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab",
    "Ночной дозор 🎬 (2004)",
    "",
    None,
]
SEARCH_INPUTS = [
    ("harbor", None, None),
    ("HARBOR", 2, 3),
    ("harbor", 4, 5),
    ("harbor", 0, 5),
    ("harbor lights 2 (1999)", 9, 2**31 - 1),
    ('"hi", r', None, 0),
    ("%", -1, -3),
    ("_slate\\", None, 25),
    ("CAFÉ", None, 1),
    ("straße", 1, 4),
    ("STRASSE", None, None),
    ("aaaaaaaaaaaaaaaaaab", None, 12),
    ("aaa", None, 2),
    ("ДОЗОР 🎬", None, 3),
    ("e", 17, 4),
    ("m", 37, 4),
    (" ", None, 70),
    ("film 33", None, 30),
    (".*", None, None),
    ("  harbor", None, None),
    ("", None, None),
    (None, 1, 5),
]
MOVIE_RECORDS = [
    "1,Harbor Lights (1995),Drama,storm storm night",
    '900,"Long Orbit, The (2001)",Sci-Fi|Drama,"A thief,\nand a ""letter"".\r\n"',
    " 901 , Padded Harbor ,,",
    '"+902","",Comedy,""',
    "903,First Version,Drama,orchard",
    "903,Second Version,Drama|Comedy,unheard words only",
    "-904,Back\\slash\\,Comedy,night harbor\\",
    "14,Film 14,,",
    "9223372036854775808,Too Wide,Drama,harbor",
    "m5,Lettered,Drama,harbor",
    ",No Id,Comedy,harbor",
    "905,Too,Few",
    "906,Too,Many,Fields,Here",
    '907,Stray " Quote,Drama,harbor',
    '908,"Closed" Early,Drama,harbor',
    '909,"Never Closed,Drama,harbor',
    "910,Bare\nBreak,Drama,harbor",
    "911,Trailing Break,Drama,harbor\n",
    "",
    "movieId,title,genres,overview",
    "912,Harbor Twin,Drama,storm",
    "912,Harbor Twin,Drama,storm",
]
RATING_RECORDS = [
    '"1","900","4.5","1"',
    " 2 ,+901, .5 ,n/a",
    "-3,007,5.,",
    '4,903," 1e0 ",1',
    "-9223372036854775808,912,-1,1",
    "5,9223372036854775808,3,1",
    "guest,900,3,1",
    "5,9.0,3,1",
    "٣,900,3,1",
    ",900,3,1",
    "5,900,,1",
    "5,900,NaN,1",
    "5,900,1e999,1",
    "5,900,4d,1",
    "5,900,\t4,1",
    '5,900,"4,5",1',
    '5,900, "4",1',
    "5;900;4;1",
    "5,900,4,1,1",
    "5,900,4, ",
    "",
    "userId,movieId,rating,timestamp",
]


def _build_delivery(header: str, *files: list[str]) -> list[tuple]:
    """Build raw CSV line rows with non-contiguous line ids and file names that sort in reverse record order."""
    lines = [
        (f"{9 - file_index}.csv", line)
        for file_index, records in enumerate(files)
        for line in [header, *records]
    ]
    return [
        (3 * position - 10, file_name, line)
        for position, (file_name, line) in enumerate(lines)
    ][::-1]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of each test table, keyed by table name."""
    rng = Random(7)
    movie_ids = [*range(1, 58), -5, LARGE_ID, LARGE_ID + 1]
    user_ids = [*range(1, 48), -LARGE_ID, LARGE_ID]
    plots = [
        " ".join(rng.choices(WORDS, k=rng.randint(1, 9))) + f" only{i}"
        for i in range(38)
    ]
    plots += ["Storm-night, it's a THIEF!"] * 16
    plots += [None, "", " - ", "It of the", "solitary", "orchard " * 5000 + "night"]
    genres = ["|".join(rng.choices(GENRES, k=rng.randint(1, 3))) for _ in range(35)]
    genres += ["Drama"] * 20 + [None, "", "|", "Comedy||Comedy", "(no genre given)"]
    rng.shuffle(plots)
    rng.shuffle(genres)
    titles = TITLES + [f"Film {movie_id}" for movie_id in movie_ids[len(TITLES) :]]
    credits = [rng.choice([None, "", "Ada Orlov, Ben Storm"]) for _ in movie_ids]

    def generate_rating() -> tuple:
        user_id = rng.choice([BINGE_WATCHER, *rng.choices([*user_ids, None], k=3)])
        movie_id = rng.choice(
            [BLOCKBUSTER, *rng.choices([*movie_ids[:-1], 777, None], k=2)]
        )
        rating = rng.choice(
            [
                5.0,
                5.0,
                4.5,
                4.0,
                3.0,
                1.5,
                rng.choice([None, NAN, INFINITY, -1.0, 0.0, 3.7]),
            ]
        )
        return (
            user_id,
            movie_id,
            rating,
            rng.choice(
                [None, *(JANUARY - timedelta(days) for days in (0, 1, 3, 9, 40, 900))]
            ),
        )

    ratings = [generate_rating() for _ in range(700)]
    ratings += [
        (8, 778, 0.0, JANUARY),
        (8, 779, -1.0, JANUARY),
        (LARGE_ID + 9, 1, None, None),
    ]
    events = [
        (i, *generate_rating(), JANUARY + timedelta(hours=i)) for i in range(200)
    ] + [(200, 99, 2, 4.0, JANUARY, JANUARY)]
    searches = [
        (i, query, choice, JANUARY + timedelta(hours=5 * i))
        for i, (query, choice, _) in enumerate(SEARCH_INPUTS * 2)
    ]

    def generate_factors(ids: list[int]) -> list[tuple]:
        vectors = [[rng.gauss(0.4, 0.7) for _ in range(8)] for _ in ids]
        vectors[3:17], vectors[20], vectors[21] = (
            [vectors[2]] * 14,
            [0.0] * 8,
            [0.0] * 8,
        )
        return list(zip(ids, vectors))

    valid_rating_records = [
        f"{i % 7},{(900, 903, 912, 1, 14, 555)[i % 6]},{i % 5 + 1}.0,{2**31 + i}"
        for i in range(30)
    ]
    return {
        "movies": list(zip(movie_ids, titles, genres, credits, plots)),
        "ratings": ratings + ratings[:30],
        "new_ratings": events + events[:20],
        "requests": [
            (50 - 2 * i, *search_input, JANUARY)
            for i, search_input in enumerate(SEARCH_INPUTS)
        ],
        "searches": searches + searches[:12],
        "movie_csv": _build_delivery(
            "movieId,title,genres,overview", MOVIE_RECORDS[:5], [], MOVIE_RECORDS[5:]
        ),
        "rating_csv": _build_delivery(
            "userId,movieId,rating,timestamp",
            valid_rating_records,
            RATING_RECORDS[:5],
            RATING_RECORDS[5:],
        ),
        "user_factors": generate_factors([*user_ids[1:40], LARGE_ID, 500]),
        "movie_factors": generate_factors([*movie_ids[1:45], -5, LARGE_ID, 777]),
        "stop_words": [("the",), ("of",), ("it",), ("no",)],
    }
