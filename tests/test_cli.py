from pathlib import Path

import pytest

from spokeflow.catalog import get_all_jobs
from spokeflow.cli import main

STATIONS = 'rows:[{"id": 1, "latitude": 0, "longitude": 0}, [2, "0", "1"]]'

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_every_job_with_its_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_jobs == {name: job.__doc__ for name, job in get_all_jobs().items()}


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in readme] == []


def test_prints_report_from_inline_rows(capsys):
    trips = "rows:[[1, 2], [1, 2], [2, null]]"
    assert (
        main(
            [
                "report",
                "route_summary_known",
                "--trips",
                trips,
                "--stations",
                STATIONS,
                "--print",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == "1,2,2\n1,2,2,222.64\n"


def test_publishes_report(tmp_path):
    assert (
        main(
            [
                "report",
                "ride_counts_all",
                "--trips",
                "rows:[[2, null]]",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (tmp_path / "easy_test.txt").read_text() == "2,None,1\n"


def test_writes_report_as_part_files(tmp_path):
    assert (
        main(
            [
                "report",
                "ride_counts",
                "--trips",
                "rows:[[2, 3]]",
                "--parts",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        "".join(part.read_text() for part in tmp_path.glob("easy_test/part-*"))
        == "2,3,1\n"
    )


@pytest.mark.parametrize("latitude", ["51.5d", "0x1p3"])
def test_rejects_castable_but_malformed_coordinates_from_every_text_source(
    tmp_path, latitude
):
    (tmp_path / "s.csv").write_text(f"id,latitude,longitude\n9,{latitude},0\n")
    (tmp_path / "s.json").write_text(
        f'{{"id": 9, "latitude": "{latitude}", "longitude": 0}}\n'
    )
    for source in (
        f'rows:[[9, "{latitude}", 0]]',
        f"csv:{tmp_path}/s.csv",
        f"json:{tmp_path}/s.json",
    ):
        with pytest.raises(Exception, match="Station 9 has no numeric coordinates"):
            main(
                [
                    "report",
                    "route_summary",
                    "--trips",
                    "rows:[[1, 2]]",
                    "--stations",
                    source,
                    "--print",
                ]
            )


def test_report_validation_failure_exits_with_error(capsys):
    trips = "rows:[[1, 7]]"
    assert (
        main(
            [
                "report",
                "distance_totals_strict",
                "--trips",
                trips,
                "--stations",
                STATIONS,
                "--print",
            ]
        )
        == 1
    )
    captured = capsys.readouterr()
    assert captured.out == "" and "(1, 7)" in captured.err


def test_runs_job_and_saves_result(spark, sample_dir, tmp_path):
    assert (
        main(
            ["run", "top_routes", "--data", sample_dir, "--save", str(tmp_path / "top")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 200


@pytest.mark.parametrize(
    ("job", "subject"),
    [("geodesic_distances", "ride"), ("station_coordinates", "change")],
)
def test_strict_mode_error_identifies_invalid_row(sample_dir, job, subject):
    with pytest.raises(Exception, match=rf"The coordinates of {subject} \d+ are"):
        main(["run", job, "--data", sample_dir, "--strict"])


@pytest.mark.parametrize(
    "arguments",
    [
        ["report", "route_summary", "--trips", "rows:[]", "--print"],
        ["run", "top_routes", "--data", "x", "--strict"],
    ],
)
def test_rejects_missing_or_unsupported_job_options(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
