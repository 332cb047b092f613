"""Entity resolution: determine which catalogue ids refer to the same film.

Matching uses every title recorded for an id, which is how aliases are linked. Two ids match if they
have the same release year and a name in common, ignoring spelling conventions, an alias or recut
label or a single typo. The year distinguishes remakes; numerals and part letters distinguish
sequels. A one-letter edit can also produce another word, so a typo match needs confirmation: one
entry's genres must be a subset of the other's or, if genres are unknown, the edit must be an
insertion or deletion. A letter added at the end may form a plural, so it requires identical genres.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.titles import null_to_empty, unquote
from reeltally.operators.catalogue import genre_lists
from reeltally.operators.components import connected_components
from reeltally.operators.favourites import count_fans
from reeltally.operators.joins import lookup_join
from reeltally.operators.spelling import one_edit_pairs
from reeltally.sources.scratch import materialize

# Title suffixes that mark another cut or edition of the same film.
RECUT_LABELS = (
    "director's cut",
    "extended cut",
    "extended edition",
    "final cut",
    "long cut",
    "redux",
    "remastered",
    "restored",
    "special edition",
    "theatrical cut",
    "uncut",
)

# Title prefixes that mark another listing of the same film.
ALIAS_LABELS = ("aka", "alias", "also known as")

# In a shorter name, one changed letter is as likely to make another word as to be a typo.
MIN_TYPO_LENGTH = 10

_YEAR = r"\(([0-9]{4})\)"
_RECUT = rf"(?<=[-:,()]) *(the )?({'|'.join(RECUT_LABELS)})\)? *({_YEAR})?\z"
_ALIAS = rf"\A({'|'.join(ALIAS_LABELS)}):? +(?!{_YEAR})"
_ARTICLE = r"\A(the|an?) |, (the|an?)\b"
_PART_LETTER = r"(?<=\b(?:part|volume|chapter|episode) )[a-z]\b|(?<= )[a-z](?=[ :]*\z)"
_NUMERAL = rf"[0-9]+|\b[ivx]+\b|{_PART_LETTER}"

# Code points of the accented Latin letters and of the full-width forms of ASCII.
_FOLDED_RANGES = (range(0x00C0, 0x0180), range(0xFF01, 0xFF5F))


def resolve_films(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each id in the ``movie_id, title, genres`` entries to its film, with fan counts for both.

    A film's id is its smallest movie id, and its title is the most frequent one among its entries.
    """
    entries = entries.filter(F.col("movie_id").isNotNull())
    title_counts = materialize(
        entries.groupBy("movie_id", "title").agg(F.count("*").alias("n_entries"))
    )
    genres = genre_lists(entries.withColumn("genres", F.lower("genres")))
    roots = connected_components(
        _links(_resolve_name_years(title_counts), genres)
    ).toDF("movie_id", "root")
    title_counts = lookup_join(title_counts, roots, "movie_id").withColumn(
        "film_id", F.coalesce("root", "movie_id")
    )

    id_mapping = materialize(
        title_counts.select("movie_id", "film_id")
        .distinct()
        .join(count_fans(ratings), "movie_id", "left")
        .fillna(0, ["n_fans"])
    )
    films = (
        id_mapping.groupBy("film_id")
        .agg(F.count("*").alias("n_movies"), F.sum("n_fans").alias("n_film_fans"))
        .join(_most_common_titles(title_counts), "film_id", "left")
    )
    return lookup_join(id_mapping, films, "film_id").select(
        "movie_id",
        "film_id",
        null_to_empty("film_title").alias("film_title"),
        "n_movies",
        "n_fans",
        "n_film_fans",
    )


def _names(title_counts: DataFrame) -> DataFrame:
    """Parse each title into a normalized alphanumeric name, numerals, a year and a recut flag."""
    text = F.col("text")
    unlabelled = F.regexp_replace(F.regexp_replace(text, _RECUT, ""), _ALIAS, "")
    base_title = F.regexp_replace(unlabelled, f"{_YEAR}|{_ARTICLE}", " ")
    return (
        title_counts.select(
            "movie_id", _fold_case_and_accents(unquote(F.col("title"))).alias("text")
        )
        .withColumn("bare", base_title)
        .select(
            "movie_id",
            F.regexp_replace("bare", r"[^\p{L}\p{M}\p{N}]+", "").alias("name"),
            F.regexp_extract_all("bare", F.lit(_NUMERAL), 0).alias("numerals"),
            F.regexp_extract(text, _YEAR, 1).try_cast("int").alias("year"),
            text.rlike(_RECUT).alias("is_recut"),
        )
    )


def _resolve_name_years(title_counts: DataFrame) -> DataFrame:
    """Assign a single year to each id's names, so that no connected component spans two years.

    A recut, or an id without a year, inherits the year of the original with that name if there is
    exactly one. Names that conflict with their id's year belong to another film and are dropped.
    Undated names that match several originals are dropped as ambiguous.
    """
    names = materialize(_names(title_counts)).filter(F.col("name") != "")
    is_remade = F.min("year") < F.max("year")
    originals = (
        names.filter(~F.col("is_recut"))
        .groupBy("name")
        .agg(
            F.when(~is_remade, F.min("year")).alias("only_year"),
            is_remade.alias("is_remade"),
        )
    )
    non_recut_year = F.min(F.when(~F.col("is_recut"), F.col("year")))
    film_year = F.coalesce(non_recut_year, F.least(F.min("only_year"), F.min("year")))
    years = (
        lookup_join(names, originals, "name")
        .groupBy("movie_id")
        .agg(film_year.alias("film_year"), F.count_if("is_remade").alias("n_remade"))
        .filter(F.col("film_year").isNotNull() | (F.col("n_remade") == 0))
    )
    is_consistent = (
        F.col("is_recut")
        | F.col("year").isNull()
        | (F.col("year") == F.col("film_year"))
    )
    resolved = lookup_join(names, years, "movie_id", "inner").filter(is_consistent)
    return materialize(resolved.select("movie_id", "name", "numerals", "film_year"))


def _links(names: DataFrame, genres: DataFrame) -> DataFrame:
    """Build edges from each id to its name's smallest id, and between those ids on typo matches."""
    blocking_keys = ["numerals", "film_year"]
    first_genres = F.min_by(
        "genre_list", F.when(F.isnotnull("genre_list"), F.col("movie_id"))
    )
    canonical = materialize(
        lookup_join(names, genres, "movie_id")
        .groupBy("name", *blocking_keys)
        .agg(F.min("movie_id").alias("first_id"), first_genres.alias("genres"))
    )
    exact_matches = lookup_join(names, canonical, ["name", *blocking_keys]).select(
        "movie_id", "first_id"
    )

    eligible = canonical.filter(
        F.col("film_year").isNotNull() & (F.length("name") >= MIN_TYPO_LENGTH)
    )
    typo_pairs = one_edit_pairs(
        eligible.select(F.col("name").alias("text"), *blocking_keys), blocking_keys
    )
    for side in "ab":
        side_lookup = eligible.toDF(
            f"text_{side}", *blocking_keys, f"id_{side}", f"genres_{side}"
        )
        typo_pairs = lookup_join(
            typo_pairs, side_lookup, [f"text_{side}", *blocking_keys], "inner"
        )
    is_prefix = F.startswith("text_a", "text_b") | F.startswith("text_b", "text_a")
    lengths_differ = F.length("text_a") != F.length("text_b")
    n_shared = F.array_size(F.array_intersect("genres_a", "genres_b"))
    is_genre_subset = n_shared == F.least(
        F.array_size("genres_a"), F.array_size("genres_b")
    )
    same_genres = F.col("genres_a") == F.col("genres_b")
    is_confirmed = F.when(is_prefix, same_genres).otherwise(
        F.coalesce(is_genre_subset, lengths_differ)
    )
    return exact_matches.union(typo_pairs.filter(is_confirmed).select("id_a", "id_b"))


def _most_common_titles(title_counts: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("n_entries"), F.length("title"), "title")
    return (
        title_counts.filter(F.trim("title") != "")
        .groupBy("film_id", F.trim("title").alias("title"))
        .agg(F.sum("n_entries").alias("n_entries"))
        .groupBy("film_id")
        .agg(F.min_by("title", sort_key).alias("film_title"))
    )


def _fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip Latin accents, whether precomposed or combining."""
    forms = {
        chr(c): unicodedata.normalize("NFKD", chr(c))
        for span in _FOLDED_RANGES
        for c in span
    }
    folded = F.translate(
        text, "".join(forms), "".join(form[0] for form in forms.values())
    )
    return F.regexp_replace(F.lower(folded), r"\p{InCombiningDiacriticalMarks}", "")
