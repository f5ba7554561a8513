"""Tests for file readers, schema inference and file-based reports. The malformed lines are synthetic test data."""

import gzip
from collections import Counter

import pytest
from pyspark.sql.functions import col, isnan

from shelftally.analyses.report import REPORTED_COLUMNS, retail_report
from shelftally.session import changed_settings
from shelftally.sources import tables
from shelftally.sources.archive import read_archive
from shelftally.sources.inference import infer_csv_schema, infer_json_schema
from shelftally.sources.landing import list_latest_deliveries
from shelftally.sources.purchase_files import read_purchases
from shelftally.sources.stock_files import read_stock
from tests.builders import (
    collect_multiset,
    day,
    write_delivery,
    make_feed_df,
    hour,
    collect_rows,
    make_json_line,
    write_lines,
)
from tests.odd_tables import MALFORMED_PURCHASE_LINES

HEADER = "product_id,quantity"


def test_purchases_json_round_trip(spark, small_dir, tmp_path):
    has_nan = isnan("price") | isnan("location.lat") | isnan("location.lon")
    purchases_df = tables.purchases(spark, small_dir).filter(~has_nan).drop("feed_date")
    purchases_df.repartition(3).write.json(str(tmp_path / "out"))
    actual_df = read_purchases(spark, tmp_path / "out")
    assert actual_df.dtypes == purchases_df.dtypes
    assert collect_multiset(tables.flatten_location(actual_df)) == collect_multiset(
        tables.flatten_location(purchases_df)
    )


def test_stock_csv_round_trip_with_many_input_splits(spark, small_dir, tmp_path):
    stock_df = tables.stock(spark, small_dir).drop("feed_date")
    stock_df.repartition(2).write.csv(str(tmp_path / "out"), header=True)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_multiset(
            read_stock(spark, tmp_path / "out")
        ) == collect_multiset(stock_df)


def test_reader_accepts_directory_glob_or_path_list(spark, tmp_path):
    first_path = write_lines(tmp_path / "a.json", [make_json_line(1)])
    second_path = write_lines(
        tmp_path / "b.json", ["\N{BYTE ORDER MARK}" + make_json_line(2) + "\r"]
    )
    (tmp_path / "c.json.gz").write_bytes(gzip.compress(make_json_line(3).encode()))
    for paths, expected_ids in [
        (tmp_path, [1, 2, 3]),
        (f"{tmp_path}/[bc].*", [2, 3]),
        ([first_path, second_path], [1, 2]),
    ]:
        assert (
            sorted(row[0] for row in collect_rows(read_purchases(spark, paths)))
            == expected_ids
        )


def test_invalid_field_leaves_other_fields_intact_unless_strict(spark, tmp_path):
    location = {"lat": "north", "lon": 3}
    timestamp = "2025-03-03T03:00:00+02:00"
    line = make_json_line(
        "7",
        "12,50",
        item_type="baño",
        payment_type=4,
        location=location,
        purchased_at=timestamp,
        tags=[],
    )
    path = write_lines(tmp_path / "a.json", ["", line, " \t"])
    with pytest.raises(Exception, match="malformed purchase line"):
        read_purchases(spark, path).count()
    rows = collect_rows(read_purchases(spark, path, strict=False))
    assert rows == [(None, "baño", None, 1, "4", {"lat": None, "lon": 3.0}, hour(1))]


def test_malformed_lines_become_null_rows_unless_strict(spark, tmp_path):
    path = write_lines(tmp_path / "a.json", MALFORMED_PURCHASE_LINES)
    assert collect_multiset(read_purchases(spark, path, strict=False)) == {
        (None,) * 7: len(MALFORMED_PURCHASE_LINES)
    }
    with pytest.raises(Exception, match="malformed purchase line"):
        read_purchases(spark, path).count()


def test_schema_inference_preserves_source_columns_and_types(spark, tmp_path):
    purchases_path = write_lines(
        tmp_path / "a.json", [make_json_line(shop_id="north", gift=True)]
    )
    stock_path = write_lines(
        tmp_path / "a.csv", [f"{HEADER},remark", '1,2,"a ""b"", c"']
    )
    expected = {
        "gift": "boolean",
        "price": "double",
        "product_id": "bigint",
        "shop_id": "string",
    }
    assert dict(read_purchases(spark, purchases_path, infer=True).dtypes) == expected
    assert collect_rows(read_stock(spark, stock_path, infer=True)) == [
        (1, 2, 'a "b", c')
    ]


def test_each_stock_file_is_parsed_with_its_own_header(spark, tmp_path, as_if_large):
    files = [
        ["", HEADER, "1,10", HEADER, '"2", -20 ', "3,12.5", "4", "5,50,surplus"],
        ["quantity,product_id", "60,6"],
        ["remark,product_id,quantity,quantity", '"a,b",7,70,71'],
        ["product_id;quantity", "8;80"],
        ["product_id", "9"],
        [HEADER],
    ]
    for file_id, lines in enumerate(files):
        write_lines(tmp_path / f"{file_id}.csv", lines)
    expected = [
        (1, 10),
        (2, -20),
        (3, None),
        (4, None),
        (5, 50),
        (6, 60),
        (7, 70),
        (9, None),
        *[(None, None)] * 2,
    ]
    assert collect_multiset(read_stock(spark, tmp_path, strict=False)) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "lines",
    [["quantity,product_id"], [HEADER, "1"], [HEADER, "1,2,3"], [HEADER, "1,n/a"]],
)
def test_strict_mode_rejects_malformed_stock(spark, tmp_path, lines):
    with pytest.raises(Exception, match="malformed stock line"):
        read_stock(spark, write_lines(tmp_path / "a.csv", lines)).count()


def test_infers_json_schema_per_day(spark, tmp_path):
    first_day_lines = [
        '{"whole":1,"real":1,"big":9223372036854775808,"flag":true,"list":[1],"none":null,"mixed":1,"hollow":{}}',
        '{"whole":null,"real":1.0,"list":[{"a":1}],"mixed":true,"in":{"deep":{"er":1e0},"n":2.0},"both":{"x":1}}',
        '{"Whole":"a","in":null,"both":"unknown","twice":1,"twice":2,"pair":{"a":1,"a":2}}',
        *MALFORMED_PURCHASE_LINES,
    ]
    write_delivery(tmp_path, 0, 1, first_day_lines * 2)
    write_delivery(tmp_path, 1, 1, ['{"both":{"x":1}} junk', '{"both":{"x":2}}'])
    types = {
        "whole": "bigint",
        "twice": "bigint",
        "pair.a": "bigint",
        "flag": "boolean",
        "list": "array",
    }
    types |= dict.fromkeys(["real", "big", "in.deep.er", "in.n"], "double")
    types |= dict.fromkeys(["Whole", "none", "mixed", "both"], "string")
    expected = [(day(0), *field) for field in types.items()] + [
        (day(1), "both.x", "bigint")
    ]
    assert collect_multiset(
        infer_json_schema(spark, tmp_path, by=["feed_date"])
    ) == Counter(expected)


def test_infers_csv_schema_per_file(spark, tmp_path):
    write_delivery(
        tmp_path,
        0,
        1,
        ['a,"b,",c, d,e,f', " -1 ,2147483648,1,x,", "2,1,.5e3,1,,,surplus"],
        file_id=1,
    )
    write_delivery(tmp_path, 0, 1, ["a;b", "1;2"], file_id=2)
    write_delivery(tmp_path, 0, 1, ["a", "1", "a"], file_id=3)
    write_delivery(tmp_path, 0, 1, ["a", "9223372036854775808"], file_id=4)
    assert sorted(collect_rows(infer_csv_schema(spark, tmp_path, by=["file_id"]))) == [
        (1, 1, "a", "int"),
        (1, 2, "b,", "bigint"),
        (1, 3, "c", "double"),
        (1, 4, " d", "string"),
        (1, 5, "e", "string"),
        (1, 6, "f", "string"),
        (2, 1, "a;b", "string"),
        (3, 1, "a", "string"),
        (4, 1, "a", "double"),
    ]


def test_latest_delivery_is_selected_by_timestamp_not_name(spark, tmp_path):
    for day_offset, received_at in [(0, 9), (0, 10), (1, 5)]:
        write_delivery(tmp_path, day_offset, received_at, [])
    assert [
        delivery.received_at for delivery in list_latest_deliveries(spark, tmp_path)
    ] == [10, 5]
    assert [
        delivery.received_at
        for delivery in list_latest_deliveries(spark, tmp_path, {str(day(0)): 10})
    ] == [5]


def test_read_archive_converts_landing_directory_to_feed_table(
    spark, tmp_path, as_if_large
):
    large_file_lines = [f"{product_id},{product_id % 7}" for product_id in range(2000)]
    files = [
        (1, 1, [HEADER, "", *large_file_lines]),
        (1, 1, [HEADER, " "]),
        (0, 2.5, ["1,1", "1,1"]),
    ]
    for file_id, (day_offset, arrival_hour, lines) in enumerate(files):
        write_delivery(
            tmp_path,
            day_offset,
            int(hour(arrival_hour).timestamp()) * 10**6,
            lines,
            file_id,
        )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        archive_df = read_archive(spark, str(tmp_path))
        expected_df = make_feed_df(spark, files)
    assert (archive_df.dtypes, collect_multiset(archive_df)) == (
        expected_df.dtypes,
        collect_multiset(expected_df),
    )


def test_report_from_two_unpartitioned_files(spark, tmp_path):
    purchases_path = write_lines(
        tmp_path / "sold.json",
        [make_json_line(1), make_json_line(1), make_json_line(2), "{"],
    )
    report = retail_report(
        spark,
        purchases_path,
        write_lines(tmp_path / "held.csv", [HEADER, "1,1", "2,1"]),
    )
    assert collect_rows(report.answers["top_products"]) == [(1, 2), (2, 1), (None, 1)]
    assert "lon: double" in (description := report.describe_inputs())
    assert '{"product_id":2,"quantity":1}' in description

    report.write(str(tmp_path / "answers"))
    assert {path.name for path in (tmp_path / "answers").iterdir()} == set(
        REPORTED_COLUMNS
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "answers" / "insufficient_stock"))
    ) == [(1, 1, 2)]


def test_report_supports_string_shop_ids(spark, tmp_path):
    line = make_json_line(
        shop_id="north", item_type="shoe", payment_type="cash", location={"lon": 3}
    )
    purchases_path = write_lines(tmp_path / "sold.json", [line, line, "{"])
    report = retail_report(
        spark,
        purchases_path,
        write_lines(tmp_path / "held.csv", [HEADER, "1,1"]),
        infer=True,
    )
    answers = {
        question: collect_rows(answer_df)
        for question, answer_df in report.answers.items()
    }
    assert (answers["top_shops_by_revenue"], answers["insufficient_stock"]) == (
        [("north", 20.0)],
        [(1, 1, 2)],
    )
    assert ("north",) in collect_multiset(report.combined().select("shop_id"))


def test_report_uses_latest_deliveries_per_day(spark, tmp_path):
    write_delivery(tmp_path / "sold", 0, 1, [make_json_line(9)])
    write_delivery(tmp_path / "sold", 0, 2, [make_json_line(1)] * 2)
    purchases_dir = write_delivery(tmp_path / "sold", 1, 1, [make_json_line(1)] * 3)
    write_delivery(tmp_path / "held", 0, 1, [HEADER, "1,0"])
    stock_dir = write_delivery(tmp_path / "held", 0, 2, [HEADER, "1,1"])
    combined_df = retail_report(spark, purchases_dir, stock_dir).combined()
    answers_df = combined_df.filter(
        col("question").isin("top_products", "insufficient_stock")
    )
    assert sorted(collect_rows(answers_df.drop("item_type", "shop_id", "area"))) == [
        (day(0), "insufficient_stock", 1, 2.0, 1.0),
        (day(0), "top_products", 1, 2.0, None),
        (day(1), "top_products", 1, 3.0, None),
    ]
    with pytest.raises(ValueError, match="both inputs or neither"):
        retail_report(
            spark, purchases_dir, write_lines(tmp_path / "undated.csv", [HEADER, "1,1"])
        )


def test_schema_inference_handles_header_drift_and_malformed_values(spark, tmp_path):
    # The malformed values are synthetic test data.
    lines = [
        make_json_line(1, location={"lon": 50}),
        make_json_line("1", "12,50", location="north"),
        '{"price":1',
        "[{}]",
    ]
    purchases_dir = write_delivery(tmp_path / "sold", 0, 1, lines)
    files = [
        [HEADER, "1,1", HEADER, "A7,n/a"],
        ["quantity,remark,product_id", '0,"a,b", 1'],
    ]
    files.append(["product_id;quantity", "1;0"])
    for file_id, stock_lines in enumerate(files):
        stock_dir = write_delivery(tmp_path / "held", 0, 1, stock_lines, file_id)
    inferred_df = read_stock(spark, stock_dir, infer=True, strict=False)
    assert inferred_df.columns[:4] == [
        "product_id",
        "quantity",
        "product_id;quantity",
        "remark",
    ]
    assert collect_multiset(
        inferred_df.filter("file_id = 1").select("product_id", "quantity", "remark")
    ) == {(" 1", "0", "a,b"): 1}

    answers = retail_report(spark, purchases_dir, stock_dir, infer=True).answers
    assert collect_multiset(answers["top_products"]) == {
        (day(0), "1", 2): 1,
        (day(0), None, 2): 1,
    }
    assert collect_rows(answers["lowest_revenue_areas"]) == [(day(0), "Area4", 10.0)]
    assert sorted(collect_rows(answers["insufficient_stock"])) == [
        (day(0), "1", 0, 2),
        (day(0), "1", 1, 2),
    ]
