"""File-based tests for the report and load commands. Rows are synthetic, some deliberately malformed."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import reeltally
from reeltally.cli import main
from reeltally.plans import favourites, ingest, movie_ratings, reports, stages
from reeltally.session import configured
from tests.brute_force import group_by_key
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    report_text,
    collect_rows,
    select,
    write_files,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")

BASIC_FILES = {
    "movies.csv": """movieId,title,genres
1,Paper Boats (1995),Animation|Comedy
2,"Harbor, The (1994)",Drama
3,Orbit: First Light (2001),Sci-Fi
4,Quiet Field (1988),Drama
5,Never Seen (2010),Horror
""",
    "ratings.csv": """userId,movieId,rating,timestamp
1,1,4.0,1000
1,2,5.0,1001
2,2,4.5,1002
2,3,3.0,1003
3,2,2.0,1004
4,3,5.0,1005
4,4,0.5,1006
5,1,3.5,1007
5,4,3.0,1008
""",
}
BASIC_REPORT = (
    '1\tOrbit: First Light (2001) Paper Boats (1995)\n3\t"Harbor, The (1994)"\n'
)

EDGE_CASE_FILES = {
    "movies.csv": """movieId,title,genres
1,Twin (2000),Drama
2,Twin (2000),Comedy
3,Zeta (1990),Drama
3,,Drama
3,Alpha (1990),Drama
4,Left|Right (2005),Drama
5,A=B (2006),Drama
movieId,title,genres
6,Salt, Pepper (2007),Drama
7,Unrated (2008),Drama
""",
    "ratings.csv": """userId,movieId,rating,timestamp
1,1,5.0,0
2,2,5.0,0
3,6,4.0,0
3,3,4.0,0
4,99,5.0,0
4,1,1.0,0
5,6,0.0,0
5,1,-1.0,0
6,1,abc,0
7,4,5.0,0
7,1,2.0,0
8,5,5.0,0
9,1,NaN,0
9,6,1.0
9,6,3.0,0
""",
}
EDGE_CASE_REPORT = "1\tA=B (2006) Alpha (1990) Left|Right (2005) Salt, Pepper (2007)\n2\tTwin (2000)\n3\t\n"
EDGE_CASE_REPORT_WITHOUT_FLOOR = "1\t A=B (2006) Alpha (1990) Left|Right (2005)\n2\tSalt, Pepper (2007) Twin (2000)\n"


def run(*args):
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("staged", [False, True], ids=["direct", "staged"])
@pytest.mark.parametrize(
    "files, options, expected",
    [
        (BASIC_FILES, ["--strict"], BASIC_REPORT),
        (EDGE_CASE_FILES, ["--strict"], EDGE_CASE_REPORT),
        (EDGE_CASE_FILES, ["--any-rating"], EDGE_CASE_REPORT_WITHOUT_FLOOR),
        ({"ratings.csv": ""}, [], ""),
    ],
    ids=["basic", "edges", "edges without floor", "empty"],
)
def test_report_writes_expected_output(tmp_path, files, options, expected, staged):
    # "movies" in the directory name must not cause rating files to be parsed as catalogue files.
    input_dir = write_files(tmp_path / "movies_in", files)
    stage_args = ["--stage-dir", tmp_path / "stages"] if staged else []
    assert run("report", input_dir, tmp_path / "out", *options, *stage_args) == 0
    assert report_text(tmp_path / "out") == expected


def test_ids_compare_as_strings_and_counts_sort_numerically(tmp_path):
    ratings = [f"{user},{movie},5.0" for user in range(10) for movie in (9, 10)]
    files = {
        "movies.csv": "9,Nine,\r\n10,Ten,\r\n1,One,",
        "Movies_rated.csv": "\n".join([*ratings, "a,01,4.0", ",01,4.0"]),
    }
    assert run("report", write_files(tmp_path / "in", files), tmp_path / "out") == 0
    assert report_text(tmp_path / "out") == "2\t\n10\tTen\n"


def test_invalid_utf8_bytes_do_not_shift_fields(tmp_path):
    input_dir = write_files(tmp_path / "in", {"ratings.csv": "1,1,5.0\n"})
    Path(input_dir, "movies.csv").write_bytes("1,Le Café,Drama\n".encode("latin-1"))
    assert run("report", input_dir, tmp_path / "out") == 0
    assert report_text(tmp_path / "out") == "1\tLe Caf\N{REPLACEMENT CHARACTER}\n"


def test_distributed_sort_yields_one_row_and_line_per_count(
    spark, tmp_path, as_if_huge
):
    files = {
        "movies.csv": "".join(f"{movie},{movie:04},\n" for movie in range(2501)),
        "ratings.csv": "".join(
            f"{user},{min(user, 2500)},5.0\n" for user in range(2510)
        ),
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = collect_rows(
            reports.report_from_folder(spark, input_dir, str(output_dir))
        )
    titles = " ".join(f"{movie:04}" for movie in range(2500))
    assert rows == [(1, titles), (10, "2500")]
    assert report_text(output_dir) == f"1\t{titles}\n10\t2500\n"


def test_line_exceeding_max_row_bytes_is_still_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reeltally.operators.report.MAX_ROW_BYTES", 30)
    input_dir = write_files(tmp_path / "in", BASIC_FILES)
    output_dir = tmp_path / "out"
    report_df = reports.report_from_folder(spark, input_dir, str(output_dir))
    assert report_text(output_dir) == BASIC_REPORT
    with pytest.raises(PySparkException, match="titles_by_count"):
        report_df.collect()


def test_interrupted_write_preserves_previous_report(tmp_path, monkeypatch):
    def fail_mid_write(_):
        yield b"1\t"
        raise OSError("stopped on purpose")

    assert (
        run("report", write_files(tmp_path / "old", BASIC_FILES), tmp_path / "out") == 0
    )
    monkeypatch.setattr("reeltally.sources.text._report_pieces", fail_mid_write)
    assert (
        run("report", write_files(tmp_path / "new", EDGE_CASE_FILES), tmp_path / "out")
        == 1
    )
    assert report_text(tmp_path / "out") == BASIC_REPORT


@pytest.mark.parametrize(
    "options, expected",
    [([], EDGE_CASE_REPORT), (["--any-rating"], EDGE_CASE_REPORT_WITHOUT_FLOOR)],
)
def test_each_saved_stage_produces_same_report(tmp_path, options, expected):
    input_dir = write_files(tmp_path / "in", EDGE_CASE_FILES)
    stage_dir = tmp_path / "stages"
    assert (
        run("report", input_dir, tmp_path / "out", "--stage-dir", stage_dir, *options)
        == 0
    )
    for name in stages.STAGES:
        assert run("report-from-stage", stage_dir / name, tmp_path / name) == 0
        assert report_text(tmp_path / name) == expected


def test_invalid_stage_fails_and_preserves_previous_report(tmp_path):
    output_dir = tmp_path / "out"
    stage_dir = tmp_path / "stages"
    assert (
        run(
            "report",
            write_files(tmp_path / "in", BASIC_FILES),
            output_dir,
            "--stage-dir",
            stage_dir,
        )
        == 0
    )
    (stage_dir / "picks" / "_SUCCESS").unlink()
    for stage_path in (
        stage_dir / "absent",
        stage_dir / "picks",
        output_dir / reports.PROBLEMS,
    ):
        assert run("report-from-stage", stage_path, tmp_path / "other") == 1
    assert not (tmp_path / "other").exists()
    assert run("report-from-lists", stage_dir / "movie_ratings", output_dir) == 1
    assert report_text(output_dir) == BASIC_REPORT


def test_report_accepts_parsed_rating_lists(spark, odd, tmp_path):
    movie_ratings.cogroup_movie_ratings(spark, odd).write.parquet(f"{tmp_path}/lists")
    report_df = reports.report_from_list_folder(
        spark, f"{tmp_path}/lists", f"{tmp_path}/out"
    )
    assert_matches_sql(report_df, favourites.favourite_histogram, odd)


def test_line_break_in_title_is_reported_and_mean_does_not_overflow(spark, tmp_path):
    write_table(tmp_path, "movies", [(1, "Two\nLines", None)])
    data_dir = write_table(
        tmp_path, "ratings", [(1, 1, "1e308", None), (2, 1, "1e308", None)]
    )
    lines = reports.sink_key_value_text(spark, data_dir, f"{tmp_path}/out")
    assert collect_rows(lines) == [(1, "2", "Two Lines")]
    assert (
        spark.read.parquet(f"{tmp_path}/out/{reports.PROBLEMS}").first().reason
        == "line_break"
    )
    stats = movie_ratings.movie_rating_stats(spark, data_dir).first()
    assert (stats.mean_rating, stats.sd_rating) == (1e308, 0)


@pytest.mark.parametrize(
    "name, line",
    [("more_movies.csv", "8,No Genres"), ("more.csv", "1,2"), ("more.csv", "")],
)
def test_line_with_missing_fields_fails_strict_mode_and_is_otherwise_quarantined(
    spark, tmp_path, name, line
):
    input_dir = write_files(tmp_path / "in", EDGE_CASE_FILES | {name: f"{line}\n"})
    output_dir = tmp_path / "out"
    assert run("report", input_dir, output_dir) == 0
    assert run("report", input_dir, output_dir, "--strict") == 1
    assert report_text(output_dir) == EDGE_CASE_REPORT
    problems = spark.read.parquet(f"{output_dir}/{reports.PROBLEMS}")
    assert_same_rows(
        problems.select(
            "file_name", "line_text", "reason", "quarantined", "rating_raw"
        ),
        [
            (name, line, "too_few_fields", True, None),
            ("ratings.csv", "6,1,abc,0", "invalid_rating", False, "abc"),
            ("ratings.csv", "9,1,NaN,0", "invalid_rating", False, "NaN"),
        ],
    )


def test_process_propagates_command_exit_code(tmp_path):
    input_dir = write_files(tmp_path / "in", {"ratings.csv": "1,2\n"})
    base_command = [
        sys.executable,
        "-m",
        "reeltally",
        "--conf",
        "spark.ui.enabled=false",
    ]
    result = subprocess.run(
        [
            *base_command,
            "--master",
            "local[1]",
            "report",
            "--strict",
            input_dir,
            tmp_path / "out",
        ],
        cwd=Path(reeltally.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "too few fields" in result.stderr


def test_rerun_after_failed_stage_overwrites_stale_output(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    stage_dir = tmp_path / "stages"
    assert (
        run(
            "report",
            write_files(tmp_path / "old", BASIC_FILES),
            output_dir,
            "--stage-dir",
            stage_dir,
        )
        == 0
    )
    input_dir = write_files(tmp_path / "new", EDGE_CASE_FILES)
    original_replace_table = stages.replace_table

    def fail_at_picks(df, path):
        if path.endswith("picks"):
            write_files(Path(path), {"part-broken.parquet": "half a file"})
            raise OSError("stopped on purpose")
        return original_replace_table(df, path)

    with monkeypatch.context() as patcher:
        patcher.setattr(stages, "replace_table", fail_at_picks)
        assert run("report", input_dir, output_dir, "--stage-dir", stage_dir) == 1
    assert report_text(output_dir) == BASIC_REPORT

    write_files(output_dir, {"stale.txt": "left over"})
    assert run("report", input_dir, output_dir, "--stage-dir", stage_dir) == 0
    assert report_text(output_dir) == EDGE_CASE_REPORT
    movie_ratings_df = spark.read.parquet(f"{stage_dir}/movie_ratings")
    assert_same_rows(
        movie_ratings_df.filter("movie_id IN ('7', '99')").select(
            "title", "user_id", "rating"
        ),
        [("Unrated (2008)", None, None), ("", "4", 5.0)],
    )
    assert spark.read.parquet(f"{stage_dir}/picks").count() == 9
    assert spark.read.parquet(f"{stage_dir}/title_counts").count() == 6


@pytest.mark.parametrize(
    "given, output",
    [
        ("in", "in"),
        ("in", "."),
        ("in", "in/out"),
        ("i*", "in"),
        ("link", "in"),
        ("in", "notes"),
    ],
)
def test_inputs_and_unrelated_directories_are_never_overwritten(
    tmp_path, given, output
):
    files = {
        "in/part-1.csv": "1,2,3.0\n",
        "notes/todo.txt": "keep me",
        "part-2.csv": "",
    }
    write_files(tmp_path, files)
    (tmp_path / "link").symlink_to(tmp_path / "in")
    assert run("report", tmp_path / given, tmp_path / output) == 1
    assert {name: (tmp_path / name).read_text() for name in files} == files


def test_report_from_picks_in_multiple_directories(spark, tmp_path):
    east_dir = write_files(tmp_path / "east", {"picks.txt": "a\tOne\na\tOne\nno tab\n"})
    west_dir = write_files(
        tmp_path / "west", {"picks.txt": "\tOne\nb\tTab\tInside\nc\t\n"}
    )
    assert run("report-from-picks", east_dir, west_dir, tmp_path / "out") == 0
    assert report_text(tmp_path / "out") == "1\t Tab\tInside\n3\tOne\n"
    problems = spark.read.parquet(f"{tmp_path}/out/{reports.PROBLEMS}")
    assert collect_rows(problems.select("folder", "line_text")) == [
        (f"file:{east_dir}", "no tab")
    ]
    assert ingest.read_key_value_folders(spark, [east_dir, west_dir]).count() == 6


def test_report_from_stored_lists(spark, tmp_path):
    rating_lists = [
        (None, "No id", [(1, "5.0"), (2, "5.0")]),
        (7, "Seven", [(1, "5.0"), (3, "five"), None, (None, "5.0"), (4, None)]),
    ]
    write_table(tmp_path, "rating_lists", rating_lists)
    assert (
        run("report-from-lists", tmp_path / "rating_lists.parquet", tmp_path / "out")
        == 0
    )
    assert report_text(tmp_path / "out") == "1\t No id Seven\n"
    problems = spark.read.parquet(f"{tmp_path}/out/{reports.PROBLEMS}")
    assert collect_rows(problems) == [(3, 7, "Seven", "five", "not_a_number")]


def test_reload_appends_only_new_ratings_and_overwrites_catalogue(spark, tmp_path):
    first_batch = {
        "movies.csv": "1,One,\nx,Bad,\n",
        "r.csv": "1,1,4.0\n1,1,4.0\n1,x,4.0\n1,1,n/a\n2\n",
    }
    second_batch = {
        "movies.csv": "movieId,title,genres\n02,Two,\nshort\n",
        "s.csv": "2,2,3.0\n",
    }
    store_dir = tmp_path / "store"
    for batch_id, files in enumerate([first_batch, first_batch, second_batch]):
        input_dir = write_files(tmp_path / str(batch_id), files)
        assert (
            run("load-catalogue", input_dir, store_dir)
            == run("load-ratings", input_dir, store_dir)
            == 0
        )

    def read_stored(table, *columns):
        return spark.read.parquet(f"{store_dir}/{table}").select("line_no", *columns)

    assert_same_rows(read_stored("catalogue", "movie_id", "title"), [(2, 2, "Two")])
    assert_same_rows(
        read_stored("catalogue_problems", "reason"), [(3, "too_few_fields")]
    )
    assert_same_rows(
        read_stored("ratings", "rating"), [(1, 4.0), (2, 4.0), (4, None), (1, 3.0)]
    )
    assert_same_rows(
        read_stored("rating_problems", "reason", "rating_raw"),
        [
            (3, "bad_id", None),
            (4, "invalid_rating", "n/a"),
            (5, "too_few_fields", None),
        ],
    )


def test_file_name_is_unique_key_for_incremental_and_bulk_loads(spark, tmp_path):
    files = {"d1/r.csv": "1,1,4.0\n", "d2/r.csv": "1,1,4.0\n", "d2/s.csv": "1,1,4.0\n"}
    input_dir = Path(write_files(tmp_path / "in", files))
    for source_dir, store_dir in [
        (input_dir, "at once"),
        (input_dir / "d1", "in turn"),
        (input_dir / "d2", "in turn"),
    ]:
        assert run("load-ratings", source_dir, tmp_path / store_dir) == 0
    write_files(input_dir, {"d3/r.csv": "1,1,5.0\n"})
    assert run("load-ratings", input_dir, tmp_path / "new") == 1
    for store_dir in (tmp_path / "at once", tmp_path / "in turn"):
        assert run("load-ratings", input_dir / "d3", store_dir) == 1
        loaded_df = spark.read.parquet(f"{store_dir}/ratings").select(
            "file_name", "line_no", "rating"
        )
        assert_same_rows(loaded_df, [("r.csv", 1, 4.0), ("s.csv", 1, 4.0)])


def test_catalogue_load_ignores_unreadable_rating_file(tmp_path):
    files = {"movies.csv": "1,One,Drama\n", "ratings.gz": "not compressed"}
    assert (
        run("load-catalogue", write_files(tmp_path / "in", files), tmp_path / "store")
        == 0
    )


def test_files_and_input_lines_table_produce_same_results(spark, sample, tmp_path):
    lines = select(
        sample, "SELECT file_name, {'no': line_no, 'text': line_text} FROM input_lines"
    )
    files = {
        name: "".join(f"{text}\n" for _, text in sorted(numbered_lines))
        for name, numbered_lines in group_by_key(lines).items()
    }
    input_dir = write_files(tmp_path / "in", files)
    store_dir = f"{tmp_path}/store"
    results = {
        reports.favourite_report: reports.report_from_folder(
            spark, input_dir, f"{tmp_path}/out"
        ),
        ingest.load_catalogue: ingest.load_catalogue_folder(
            spark, input_dir, store_dir
        ),
        ingest.load_ratings: ingest.load_ratings_folder(spark, input_dir, store_dir),
        ingest.input_audit: ingest.audit_folder(spark, input_dir),
    }
    for job, result in results.items():
        assert_matches_sql(result, job, sample)


@pytest.mark.parametrize(
    "job",
    [
        favourites.favourite_histogram,
        favourites.sort_by_count,
        reports.favourite_report_staged,
    ],
    ids=lambda job: job.__name__,
)
def test_output_rows_are_sorted(spark, sample, job):
    rows = collect_rows(job(spark, sample))
    assert rows == sorted(rows)
    assert rows[-1][0] >= 10


@pytest.mark.parametrize("job", ["report", "report_any", "report_staged"])
def test_strict_mode_applies_to_stored_input(odd, tmp_path, job):
    assert run("run", f"favourite_{job}", odd, tmp_path, "--strict") == 1
    assert list(tmp_path.iterdir()) == []


def test_cli_runs_job_by_name(spark, odd, tmp_path, capsys):
    assert run("jobs") == 0
    assert "rejected_ratings" in capsys.readouterr().out
    assert run("run", "rejected_ratings", odd, tmp_path, "--tables-only") == 0
    assert not (tmp_path / "result").exists()
    for _ in range(2):
        assert run("run", "rejected_ratings", odd, tmp_path) == 0
    for table in ("result", "tables"):
        stored_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert_matches_sql(stored_df, ingest.rejected_ratings, odd)
    with pytest.raises(SystemExit, match="2"):
        run("run", "rejected_ratings", odd, tmp_path, "--seed", 1)
