"""End-to-end tests for the CLI."""

import pytest

from shelftally.cli import main
from shelftally.plans.catalog import discover_plans
from tests.builders import (
    day,
    write_delivery,
    collect_rows,
    make_json_line,
    write_lines,
)


@pytest.fixture
def rows_of(spark, tmp_path):
    """Provide a function that runs a CLI command with `--output` and returns the rows it wrote."""

    def run_command(*args):
        main([*map(str, args), "--output", str(tmp_path / "output")])
        return collect_rows(spark.read.parquet(str(tmp_path / "output")))

    return run_command


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_plans()) and not any(
        line.endswith("None") for line in lines
    )


def test_report_prints_inputs_and_answers(spark, tmp_path, capsys):
    purchases_path = write_lines(tmp_path / "sold.json", [make_json_line(4711)] * 2)
    main(
        [
            "report",
            purchases_path,
            write_lines(tmp_path / "held.csv", ["product_id,quantity", "4711,1"]),
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "quantity: long" in stdout
        and "4711" in stdout.partition("insufficient_stock")[2]
    )


def test_query(rows_of, small_dir):
    assert len(rows_of("query", "top_products", "--data", small_dir)) == 10


def test_question_with_parameters(rows_of, small_dir):
    assert (
        len(
            rows_of(
                "question",
                "top_areas_by_payment",
                "-n",
                2,
                "--payment-type",
                "cash",
                "--data",
                small_dir,
            )
        )
        == 2
    )


def test_sql(rows_of, small_dir):
    query = "select count(distinct area) as areas from purchases_with_area"
    assert rows_of("sql", query, "--data", small_dir) == [(6,)]


def test_validate(rows_of, odd_dir, tmp_path):
    assert (10, 0, 1) in rows_of(
        "validate", "purchases", "--data", odd_dir, "--table", tmp_path / "checked"
    )


def test_landed_files_are_archived_and_validated(rows_of, tmp_path):
    landing_dir = write_delivery(
        tmp_path / "landing", 0, 1, ["product_id,quantity", "1,1", "1,2", "2,2"]
    )
    main(
        [
            "archive",
            "--landing",
            landing_dir,
            "--output",
            str(tmp_path / "stock_feed.parquet"),
        ]
    )
    assert rows_of(
        "validate", "stock", "--data", tmp_path, "--table", tmp_path / "checked"
    ) == [(1, 2, 1)]


def test_redo_applies_only_to_supported_summaries(spark, odd_dir, tmp_path, capsys):
    common_args = ["--data", odd_dir, "--table", str(tmp_path), "--redo", str(day(1))]
    for _ in range(2):
        main(["summarise", "assortment", *common_args])
    assert capsys.readouterr().out.endswith("days added: 1\n")
    with pytest.raises(SystemExit, match="applies only"):
        main(["summarise", "shop-sales", *common_args])


def test_load(rows_of, tmp_path):
    landing_dir = write_delivery(
        tmp_path / "landing", 0, 1, [make_json_line(1, 2.5)] * 2
    )
    main(
        [
            "load",
            "product-totals",
            "--landing",
            landing_dir,
            "--table",
            str(tmp_path / "table"),
        ]
    )
    assert rows_of("show", "product-totals", "--table", tmp_path / "table") == [
        (1, 2, 5.0, day(0))
    ]


def test_superseded_versions_are_listed(spark, tmp_path, capsys):
    for received_at in (1, 2):
        landing_dir = write_delivery(
            tmp_path / "landing", 0, received_at, [make_json_line()]
        )
        main(
            [
                "load",
                "product-totals",
                "--landing",
                landing_dir,
                "--table",
                str(tmp_path / "table"),
            ]
        )
    capsys.readouterr()
    main(["superseded", "--table", str(tmp_path / "table")])
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/table/totals/series=0000000/version=0000000001"
    ]


def test_ingest(rows_of, tmp_path):
    landing_dir = write_delivery(tmp_path / "landing", 0, 1, [make_json_line()])
    main(["ingest", "--landing", landing_dir, "--table", str(tmp_path / "table")])
    assert len(rows_of("show", "ingest", "--table", tmp_path / "table")) == 1


@pytest.mark.parametrize(
    ("command", "job"), [("summarise", "shop-sales"), ("stream", "stock-alerts")]
)
def test_show_reads_persisted_tables(rows_of, odd_dir, tmp_path, command, job):
    main([command, job, "--data", odd_dir, "--table", str(tmp_path / "table")])
    assert rows_of("show", job, "--table", tmp_path / "table")


def test_saved_model_scores_later_date(rows_of, odd_dir, tmp_path):
    common_args = ["--data", odd_dir, "--model", str(tmp_path / "model")]
    main(["fit-risk", "--day", str(day(20)), *common_args])
    assert {
        row[1] for row in rows_of("score-risk", "--day", day(31), *common_args)
    } == {day(31)}
