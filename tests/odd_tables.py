"""Small synthetic input tables with edge cases and deliberately malformed rows."""

import random

from tests.helpers import at

TYPICAL_RATINGS = ["0.5", "1.0", "2.5", "3.0", "3.5", "4.0", "4.0", "4.5", "5.0", "5.0"]
EDGE_CASE_NUMBERS = [
    "4",
    " 2.5 ",
    "+3.",
    "-.5",
    "45e-1",
    "0",
    "-0",
    "-1",
    "10",
    "3.75",
    "1E2",
    "1e-400",
]
INVALID_NUMBERS = [
    None,
    "",
    "  ",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "4f",
    "0x1p2",
    "４",
    "\t4",
    "3.5.",
]

TITLES = [
    None,
    "",
    " ",
    '"',
    '""',
    "(1999)",
    ", The",
    "Twin (2000)",
    "Twin (2000)",
    "twin (2000) ",
    "Twins (2000)",
    '"Harbor, The (1994)"',
    '" Say ""Hi"", An  (2001) "',
    "Salt, Pepper, A",
    "Left|Right=Wrong\t(2005)",
    "Dusk (1968) Restored (2011) again",
    "Café (1987)",
    "Café (1987)",
    "Ｎeo (１999)",
    "\U0001f3ac Take (2020)",
    "\U0001f3ad Take (2020)",
    "Long " * 120 + "(1971)",
    "Long " * 60 + "Lung " + "Long " * 59 + "(1971)",
]
GENRES = [
    None,
    "",
    "|",
    "Drama",
    "Drama|Drama",
    "drama| Drama",
    "Comedy||Horror",
    "Horror|Drama",
]

HOT_USER, HOT_MOVIE = 7, 10
USERS = [*range(1, 60), 0, -3, 2**63 - 1, -(2**63)]
MOVIES = [*range(1, 30), 0, -5, 2**63 - 1, -(2**63)]


def edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, with nulls, duplicates, ties, boundary IDs and hot keys."""
    rng = _RandomDataGenerator(seed)
    ratings = [(rng.user(), rng.movie(), rng.rating(), rng.time()) for _ in range(500)]
    ratings += [
        (user, movie, "4.5", at(40))
        for user in range(30, 54)
        for movie in (2, 3, 10, 11)
    ]
    ratings += [(user, 4, "5.0", at(3, seconds=-user)) for user in range(100, 125)]
    ratings += [(8, 5, "3.0", at(9, hours=6 * step)) for step in range(9)]
    ratings += [
        (9, 5, "3.0", at(9, hours=6 * step, microseconds=-step)) for step in range(9)
    ]
    ratings += [
        (u, rng.movie(), raw, None)
        for u, raw in enumerate(EDGE_CASE_NUMBERS + INVALID_NUMBERS, 200)
    ]
    ratings += [(HOT_USER, HOT_MOVIE, "5.0", at())] * 40

    movies = [(movie, title, rng.choice(GENRES)) for movie, title in enumerate(TITLES)]
    movies += [(rng.movie(), rng.choice(TITLES), rng.choice(GENRES)) for _ in range(8)]
    movies += [
        (500, "Unrated (2008)", "Drama"),
        (501, None, None),
        (None, "No id", "Drama"),
    ]

    feed = [rng.event(event_id) for event_id in range(400)]
    edits = [rng.edit(edit_id) for edit_id in range(90)]
    return {
        "ratings": rng.shuffled(ratings + ratings[:40]),
        "movies": rng.shuffled(movies + movies[:9]),
        "input_lines": _input_lines(rng),
        "pick_lines": _pick_lines(rng),
        "rating_lists": [
            (rng.movie(), rng.choice(TITLES), rng.pairs()) for _ in range(60)
        ],
        "rating_feed": rng.shuffled(feed + feed[:60] + feed[:1] * 100),
        "movie_edits": rng.shuffled(edits + edits[:20]),
        "rental_movies": [(600 + n // 2, *entry[1:]) for n, entry in enumerate(movies)]
        + movies,
        "rental_ratings": rng.shuffled(ratings[:100] * 2),
    }


class _RandomDataGenerator(random.Random):
    def shuffled(self, rows):
        return self.sample(rows, len(rows))

    def user(self):
        return self.choices([None, HOT_USER, self.choice(USERS)], [1, 10, 19])[0]

    def movie(self):
        return self.choices([None, HOT_MOVIE, self.choice(MOVIES)], [1, 10, 19])[0]

    def rating(self):
        return self.choice(
            self.choices(
                [TYPICAL_RATINGS, EDGE_CASE_NUMBERS, INVALID_NUMBERS], [7, 2, 1]
            )[0]
        )

    def time(self):
        """Sample a timestamp, mostly on a 30-minute grid near New Year, to hit ties and boundaries."""
        day = self.choice([-20_000, -800, -370, -1, 0, 0, 0, 1, 6, 28])
        timestamp = at(
            day,
            minutes=30 * self.randint(-3, 4),
            microseconds=self.choice([0, 0, 0, 1]),
        )
        return self.choices([None, timestamp], [1, 19])[0]

    def pairs(self):
        entries = [
            self.choice([None, *[(self.user(), self.rating())] * 9]) for _ in range(6)
        ]
        return self.choice([None, [], entries, entries + entries])

    def event(self, event_id):
        kind = self.choices(
            ["rate", "withdraw", "RATE", "view", None], [20, 7, 1, 1, 1]
        )[0]
        event_time = self.time()
        delay = at(self.choice([-1, 0, 2, 2]), microseconds=self.choice([0, 1])) - at()
        received_at = (event_time or at()) + delay
        return (
            event_id,
            self.user(),
            self.movie(),
            kind,
            self.rating(),
            event_time,
            received_at,
        )

    def edit(self, edit_id):
        kind = self.choices(["put", "delete", "PUT", None], [12, 5, 1, 1])[0]
        entry = (self.choice(TITLES), self.choice(GENRES))
        return (edit_id, self.movie(), kind, *entry, self.time() or at())


def _input_lines(rng: _RandomDataGenerator) -> list[tuple]:
    ids = [
        "1",
        "01",
        "2",
        "10",
        "9",
        " 9",
        "x9",
        "",
        "-1",
        "9" * 18,
        "9" * 19,
        "movieId",
        "٣",
    ]
    users = ids + [str(user) for user in range(20, 70)]
    suffixes = ["", ",", ",0", ",1700000000", ",17000000000", ", 5", ",5,extra" * 30]
    malformed_lines = [
        "",
        "# note",
        "1,2",
        "movieId,title",
        "userId,movieId",
        ",,",
        "1,2,",
    ]
    catalogue = [
        f"{rng.choice(ids)},{title or ''},Drama" for title in TITLES
    ] + malformed_lines
    ratings = malformed_lines + [
        f"{rng.choice(users)},{rng.choice(ids)},{rng.rating() or ''}{rng.choice(suffixes)}"
        for _ in range(160)
    ]
    files = {
        "movies.csv": catalogue[::2],
        "new_movies.txt": catalogue[1::2] + ["movieId,title,genres"],
        "ratings.csv": ratings[::2] + ratings[:20],
        "Movies_rated.csv": ratings[1::2],
        "clean.csv": ["userId,movieId,rating,timestamp", "1,1,4.0,0"],
    }
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _pick_lines(rng: _RandomDataGenerator) -> list[tuple]:
    lines = [
        f"{rng.choice(['', 'a', 'b'])}\t{rng.choice(TITLES) or ''}" for _ in range(120)
    ]
    lines += ["", "only a user", "1,2,3.0", "\t\t"]
    return [
        (rng.choice(["east", "west"]), "picks.txt", *line)
        for line in enumerate(lines, 1)
    ]
