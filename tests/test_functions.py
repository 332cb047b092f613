"""Table-driven tests for column expressions. All malformed input is synthetic."""

from datetime import date

from pyspark.sql import functions as F

from reeltally.functions import dates, lines, numbers, titles
from reeltally.sources.tables import create_local_dataframe
from tests.helpers import at, collect_rows


def assert_maps(spark, function, cases, input_type="string"):
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"given {input_type}"
    )
    assert (
        dict(collect_rows(input_df.select("given", function(F.col("given"))))) == cases
    )


def test_parse_rating_accepts_only_finite_decimals(spark):
    valid = {
        "4.5": 4.5,
        "4": 4.0,
        " +3. ": 3.0,
        "-.5": -0.5,
        "45e-1": 4.5,
        "0": 0.0,
        "1E2": 100.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e999",
        "4f",
        "4d",
        "0x1p2",
        "４",
        "4\n",
        "\t4",
    ]
    assert_maps(spark, numbers.parse_rating, valid | dict.fromkeys(invalid))


def test_parse_rating_rejects_long_input_without_backtracking(spark):
    assert_maps(spark, numbers.parse_rating, {"1" * 500_000 + "x": None})


def test_parse_id_accepts_up_to_18_ascii_digits(spark):
    valid = {"7": 7, "007": 7, "9" * 18: 10**18 - 1}
    invalid = [None, "", " 7", "+7", "-7", "7\n", "7.0", "٧", "0" * 19]
    assert_maps(spark, numbers.parse_id, valid | dict.fromkeys(invalid))


def test_floor_divide_is_exact_and_rounds_down(spark):
    cases = {7: 2, -7: -3, 2**62 + 2: (2**62 + 2) // 3}
    assert_maps(spark, lambda number: numbers.floor_divide(number, 3), cases, "bigint")


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        at(): date(2024, 1, 1),
        at(microseconds=-1): date(2023, 12, 31),
        at(-19_723, microseconds=-1): date(1969, 12, 31),
    }
    assert_maps(spark, dates.utc_date, cases, "timestamp")


def test_field_returns_null_when_missing_but_not_when_empty(spark):
    cases = {"a,b": None, "a,b,": "", "a,b,c": "c", 'a,"b,c",d': 'c"'}
    assert_maps(spark, lambda line: lines.field(line, 3), cases)


def test_inner_fields_preserves_commas_and_quotes(spark):
    cases = {'2,"Harbor, The",Drama': '"Harbor, The"', ",,": "", "é,🎬, b,ü": "🎬, b"}
    assert_maps(spark, lines.inner_fields, cases)


def test_after_tab_splits_on_first_tab(spark):
    assert_maps(
        spark, lines.after_tab, {"": "", "key": "", "\t": "", "é\ta\tb ": "a\tb "}
    )


def test_display_names(spark):
    cases = {
        '"Harbor, The (1994)"': "The Harbor",
        ' " Say ""Hi"" , An (2001) " ': 'An Say "Hi"',
        "Dusk (1968) Restored (2011)": "Dusk (1968) Restored",
        "Salt, the": "Salt, the",
        ", A": "A",
        '"': '"',
        "(1999)": "",
    }
    assert_maps(spark, lambda title: titles.display_name(titles.unquote(title)), cases)


def test_release_decade_uses_last_year_in_title(spark):
    cases = {"A (1968) B (2011) C": "2010s", "A (19944)": "unknown", "": "unknown"}
    assert_maps(spark, titles.release_decade, cases)
