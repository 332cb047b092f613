"""Tests for entity resolution of catalogue IDs to films. All titles and typos are synthetic."""

from reeltally.plans.catalogue import resolve_rental_films, resolve_same_films
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, at, collect_rows, select, write_table

# Expected clusters: one dict per film, mapping each movie ID to its catalogue titles.
FILMS = [
    {
        1: [
            '"Silent Harbor, The (1994)"',
            '"Silent Harbor, The (1994)"',
            "Port Muet (1994)",
        ],
        2: ["the silent harbor (1994) "],
        3: ["The Silent Harbour (1994)"],
        4: ["The Silent Harbor: Director's Cut (2004)"],
        5: ["Silent Harbor"],
        6: ["PORT MUET (1994)"],
    },
    {10: ['"Silent Harbor, The II (1994)"'], 11: ["The Silent Harbor II (1994)"]},
    {12: ['"Silent Harbor, The III (1994)"']},
    {20: ["Winter Orchard (1951)"], 21: ["Winter Orchard (1951) Restored (2011)"]},
    {22: ["Winter Orchard (2011)"], 23: ["Winter Orchard: Long Cut (2011)"]},
    {24: ["Winter Orchard"]},
    {30: ["Café (1987)"], 31: ["Café (1987)"], 32: ["Ｃafe (1987)"]},
    {33: ["Cage (1987)"]},
    {40: ["灯台 (1974)"], 41: [" 灯台 (1974)"]},
    {42: ["港 (1974)"]},
    {50: [None, ""]},
    {51: [" "]},
    {52: ["(1999)"]},
    {53: ["(1999)"]},
    {60: ["Working Title (2020)"], 61: ["Paper Boats (2020)"]},
    {62: ["Ignored Edit (2020)"]},
]


def test_merges_title_variants_but_not_sequels_or_remakes(spark, tmp_path):
    movies = [
        (m, title, None)
        for film in FILMS
        for m, titles in film.items()
        for title in titles
    ]
    edits = [
        (1, 60, "put", "Paper Boats (2020)", None, at()),
        (2, 62, "PUT", "Paper Boats (2020)", None, at()),
        (3, 20, "put", "Winter Orchard (2011)", None, at()),
    ]
    write_table(tmp_path, "movies", movies)
    write_table(tmp_path, "movie_edits", edits)
    write_table(
        tmp_path,
        "ratings",
        [(u, m, "5.0", None) for u, m in enumerate([1, 1, 4, 6, 10])],
    )

    films = resolve_same_films(spark, str(tmp_path))
    assert group_by_key(collect_rows(films.select("film_id", "movie_id"))) == {
        min(f): set(f) for f in FILMS
    }
    assert collect_rows(films.filter("movie_id = 4")) == [
        (4, 1, '"Silent Harbor, The (1994)"', 6, 1, 4)
    ]


def test_single_edit_or_missing_year_alone_does_not_match(spark, tmp_path):
    entries = [
        ("Return of the Cat (2001)", "Comedy"),
        ("Retorn of the Cat (2001)", "Drama|comedy"),
        ("Return of the Bat (2001)", "Horror"),
        ("Return of the Bot (2001)", None),
        ("Space Saga Part A (2005)", "Sci-Fi"),
        ("Space Saga Part B (2005)", "Sci-Fi"),
        *[
            (title, "Drama")
            for title in ("Hamlet", "Hamlet", "Hamlet (1948)", "Hamlet (1996)")
        ],
    ]
    write_table(
        tmp_path, "movies", [(movie, *entry) for movie, entry in enumerate(entries)]
    )
    write_table(tmp_path, "movie_edits", [])
    films = resolve_same_films(spark, write_table(tmp_path, "ratings", []))
    assert collect_rows(
        films.filter("movie_id != film_id").select("movie_id", "film_id")
    ) == [(1, 0)]


def test_rental_entries_resolve_to_films_without_false_matches(spark, tmp_path):
    movies = [
        (1, '"Cobalt Harvest, The (2009)"', "Drama|War"),
        (2, "Space Saga Part B (2005)", "Sci-Fi"),
        (3, "Alias (2002)", "Crime"),
    ]
    rental_to_film = {
        (11, "Alias The Cobalt Harvest (2009)", "Drama|War"): 1,
        (12, "Space Saga Pert B (2005)", "Sci-Fi"): 2,
        (13, "ALIAS (2002)", None): 3,
        (14, "The Cobalt Harvests (2009)", "Drama"): 14,
        (15, "The Cobalt Hardest (2009)", "Drama|Sport"): 15,
        (16, "Space Saga Pert A (2005)", "Sci-Fi"): 16,
    }
    write_table(tmp_path, "movies", movies)
    write_table(
        tmp_path,
        "rental_movies",
        [*rental_to_film, *rental_to_film, (None, None, None)],
    )
    write_table(tmp_path, "ratings", [(1, 1, "4.0", None), (2, 2, "3.0", None)])
    write_table(
        tmp_path, "rental_ratings", [(2, 11, "5.0", None), (None, 11, "n/a", None)]
    )
    films = resolve_rental_films(spark, write_table(tmp_path, "movie_edits", []))
    expected = {1: 1, 2: 2, 3: 3} | {
        entry[0]: film for entry, film in rental_to_film.items()
    }
    assert_same_rows(
        films.select("movie_id", "film_id", "n_film_fans"),
        [(movie, film, 2 * (film == 1)) for movie, film in expected.items()],
    )


def test_each_movie_id_maps_to_one_film_and_preserves_fan_count(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT movie_id, coalesce(n_fans, 0)
           FROM (SELECT movie_id FROM movies
                 UNION SELECT movie_id FROM sound_edits WHERE change_kind = 'put')
           LEFT JOIN fans USING (movie_id) WHERE movie_id IS NOT NULL""",
    )
    rows = collect_rows(resolve_same_films(spark, data_dir))
    assert_same_rows([(row[0], row[4]) for row in rows], expected)
    members = group_by_key((row[1], (row[0], row[4])) for row in rows)
    for _, film_id, _, n_movies, _, n_film_fans in rows:
        ids, fan_counts = zip(*members[film_id])
        assert (film_id, n_movies, n_film_fans) == (min(ids), len(ids), sum(fan_counts))
