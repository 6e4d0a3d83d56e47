"""Export files and the columnar store: per-file header binding, dirty
cells, line numbering, malformed lines, type inference and round trips."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from velotrip.plans.analysis import load_export_files, run_analysis
from velotrip.schema import EXPORT_LINE_SCHEMA, RENTAL_COLUMNS
from velotrip.sources import export_lines, store
from velotrip.sources.csv_files import infer_csv_schema, read_rentals_csv

HEADER = ",".join(RENTAL_COLUMNS)
REORDERED = "gender,age,user_id,start_time,end_time,rental_id,duration_minutes,end_station,price,start_station"

# Export files made up for these tests: a standard file with dirty cells, a
# file with reordered columns, a header-only file and one with a bad header.
FILES = {
    "a/standard.csv": [
        HEADER,
        "1,10,25,M,2024-01-01 08:00:00,2024-01-01 08:20:00,Mill Green,Kiln Gate,20,3.5",
        '2,11,n/a, F ,2024-01-01 09:00:00,,"Dock, side entrance",Kiln Gate,n/a,free',
        "",
        "3,guest,40,M,oops,2024-01-01 10:00:00,Mill Green,,5,1.25",
        "4,12,30,F,2024-02-30 10:00:00,2024-01-01 10:00:00,Mill Green",
        "5,13,30,F,2024-01-02 10:00:00,2024-01-02 10:10:00,Mill Green,Kiln Gate,10,2.0,extra",
        "5,13,30,F,2024-01-02 10:00:00,2024-01-02 10:10:00,Mill Green,Kiln Gate,10,2.0,extra",
        ",,,,,,,,,",
    ],
    "b/reordered.csv": [
        REORDERED,
        "F,29,20,2024-06-09 18:28:58,2024-06-09 18:43:58,6,15,Brookside,0.0,Copper Square",
    ],
    "b/empty.csv": [HEADER],
    "c/renamed.csv": [
        HEADER.replace("price", "amount"),
        "7,30,44,M,2024-03-01 07:00:00,2024-03-01 07:05:00,Mill Green,Kiln Gate,5,9.5",
    ],
}


def write_files(root: Path) -> None:
    for name, lines in FILES.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines))


def lines_frame(spark):
    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def export_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    write_files(root)
    return root


def test_read_export_lines_numbers_every_line(spark, export_root):
    got = sorted(tuple(r) for r in export_lines.read_export_lines(spark, str(export_root)).collect())
    assert got == sorted(tuple(r) for r in lines_frame(spark).collect())


def test_every_line_stays_when_splits_change(spark, export_root):
    """Blocks depend on the cores at hand, which may change before the lines
    are used."""
    previous = spark.conf.get("spark.sql.files.minPartitionNum", None)
    try:
        for before, after in (("1", "40"), ("40", "1")):
            spark.conf.set("spark.sql.files.minPartitionNum", before)
            lines = export_lines.read_export_lines(spark, str(export_root))
            rentals = load_export_files(spark, str(export_root))
            n = rentals.count()
            spark.conf.set("spark.sql.files.minPartitionNum", after)
            assert lines.count() == sum(map(len, FILES.values()))
            assert rentals.count() == n > 0
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.files.minPartitionNum")
        else:
            spark.conf.set("spark.sql.files.minPartitionNum", previous)


def test_file_names_are_relative_to_any_root(spark, tmp_path):
    root = tmp_path / "exports 2024" / "exports 2024"
    write_files(root)
    names = {r.file_name for r in export_lines.read_export_lines(spark, str(root)).collect()}
    assert names == set(FILES)


def test_line_numbers_survive_block_splits(spark, tmp_path):
    # One file large enough to be split into many blocks.
    lines = [HEADER] + [
        f"{i},1,30,M,2024-01-01 08:00:00,2024-01-01 08:10:00,Mill Green,Kiln Gate,10,2.0"
        for i in range(1, 20001)
    ]
    (tmp_path / "big.csv").write_text("".join(line + "\n" for line in lines))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = export_lines.read_export_lines(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 1
        bad = got.where(
            (F.col("line_no") > 1)
            & (F.split("line", ",")[0].cast("bigint") != F.col("line_no") - 1)
        ).count()
        assert bad == 0
        assert got.count() == len(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_parse_binds_by_header_name(spark):
    rows = {r.rental_id: r for r in export_lines.parse_export_lines(lines_frame(spark)).collect() if r.rental_id}
    assert rows[6].start_station == "Copper Square" and rows[6].gender == "F" and rows[6].age == 29
    assert rows[6].price == 0.0 and rows[6].start_time == dt.datetime(2024, 6, 9, 18, 28, 58)
    assert rows[2].age is None and rows[2].duration_minutes is None and rows[2].price is None
    assert rows[2].gender == " F " and rows[2].start_station == "Dock, side entrance"
    assert rows[2].end_time is None
    assert rows[3].user_id is None and rows[3].start_time is None
    assert rows[4].start_time is None and rows[4].end_station is None and rows[4].price is None
    assert rows[7].price is None and rows[7].duration_minutes == 5


def test_parse_keeps_repeats_and_all_null_rows(spark):
    parsed = export_lines.parse_export_lines(lines_frame(spark))
    assert parsed.count() == 9
    assert parsed.where("rental_id = 5").count() == 2
    assert parsed.where(" AND ".join(f"{c} IS NULL" for c in RENTAL_COLUMNS)).count() == 1


def test_malformed_lines(spark):
    got = sorted(
        (r.file_name, r.line_no, r.reason)
        for r in export_lines.malformed_lines(lines_frame(spark)).collect()
    )
    assert got == [
        ("a/standard.csv", 3, "bad_value"),
        ("a/standard.csv", 5, "bad_value"),
        ("a/standard.csv", 6, "field_count"),
        ("a/standard.csv", 7, "field_count"),
        ("a/standard.csv", 8, "field_count"),
    ]


def test_cells_that_only_look_like_numbers(spark):
    """Made-up cells that other languages read as numbers, and ones that are."""
    cells = {"12f": None, "3d": None, "0x1p3": None, "NaN": None, "Infinity": None, "1,5": None, " 2": None}
    cells |= {"12": 12.0, "-3.5": -3.5, ".5": 0.5, "2.": 2.0, "+1e2": 100.0}
    data = [f'{i},1,30,M,,,A,B,5,"{cell}"' for i, cell in enumerate(cells)]
    lines = spark.createDataFrame([("x.csv", i, line) for i, line in enumerate([HEADER, *data], 1)], EXPORT_LINE_SCHEMA)
    found = {r.rental_id: r.price for r in export_lines.parse_export_lines(lines).collect()}
    assert found == dict(enumerate(cells.values()))
    assert {r.line_no - 2 for r in export_lines.malformed_lines(lines).collect()} == set(range(7))
    types = {r.column_name: r.data_type for r in export_lines.infer_file_schemas(lines).collect()}
    assert types["price"] == "string" and types["rental_id"] == "int"


def test_quotes_inside_fields(spark):
    """Made-up names with inches and quotes; only quotes around a field enclose it."""
    names = {'Dock 5" wide': 'Dock 5" wide', '"A, ""old"" pier"': 'A, "old" pier', '6"': '6"', '"Pier, east"': "Pier, east"}
    data = [f"{i},1,30,M,,,{name},B,5,1.0" for i, name in enumerate(names)]
    lines = spark.createDataFrame([("x.csv", i, line) for i, line in enumerate([HEADER, *data], 1)], EXPORT_LINE_SCHEMA)
    rows = export_lines.parse_export_lines(lines).collect()
    assert {r.rental_id: (r.start_station, r.end_station, r.price) for r in rows} == {
        i: (name, "B", 1.0) for i, name in enumerate(names.values())
    }
    assert export_lines.malformed_lines(lines).count() == 0


def test_quarantine_writes_both_sides(spark, scratch):
    uri = f"{scratch}/load"
    export_lines.quarantine(lines_frame(spark), uri)
    malformed = export_lines.read_malformed(spark, uri)
    assert sorted(tuple(r) for r in malformed.collect()) == sorted(
        tuple(r) for r in export_lines.malformed_lines(lines_frame(spark)).collect()
    )
    loaded = export_lines.read_loaded(spark, uri)
    assert loaded.columns == list(RENTAL_COLUMNS)
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
        map(tuple, export_lines.well_formed_rentals(lines_frame(spark)).collect()), key=str
    )
    assert loaded.count() == 4
    with pytest.raises(AnalysisException):
        export_lines.quarantine(lines_frame(spark), uri)


def test_header_check(spark):
    got = {r.file_name: (r.status, r.data_lines) for r in export_lines.header_check(lines_frame(spark)).collect()}
    assert got == {
        "a/standard.csv": ("ok", 7),
        "b/reordered.csv": ("reordered", 1),
        "b/empty.csv": ("ok", 0),
        "c/renamed.csv": ("mismatch", 1),
    }


def test_infer_file_schemas(spark):
    got = {
        (r.file_name, r.column_name): r.data_type
        for r in export_lines.infer_file_schemas(lines_frame(spark)).collect()
    }
    assert got[("a/standard.csv", "rental_id")] == "int"
    assert got[("a/standard.csv", "user_id")] == "string"
    assert got[("a/standard.csv", "age")] == "string"
    assert got[("a/standard.csv", "start_time")] == "string"
    assert got[("a/standard.csv", "end_time")] == "timestamp"
    assert got[("a/standard.csv", "price")] == "string"
    assert got[("b/reordered.csv", "price")] == "double"
    assert got[("b/reordered.csv", "rental_id")] == "int"
    assert all(got[("b/empty.csv", c)] == "string" for c in RENTAL_COLUMNS)
    assert got[("c/renamed.csv", "amount")] == "double"


def test_spark_csv_reader(spark, tmp_path):
    (tmp_path / "ok.csv").write_text(HEADER + "\n3000000000,1,n/a,M,2024-01-01 08:00:00,oops,A,B,5,1.0\n")
    rows = read_rentals_csv(spark, str(tmp_path / "ok.csv")).collect()
    assert rows[0].rental_id == 3000000000 and rows[0].age is None and rows[0].end_time is None
    inferred = {r.column_name: r.data_type for r in infer_csv_schema(spark, str(tmp_path / "ok.csv")).collect()}
    assert inferred["rental_id"] == "bigint" and inferred["age"] == "string"
    (tmp_path / "swapped.csv").write_text(REORDERED + "\nF,29,20,2024-06-09 18:28:58,,6,15,B,0.0,C\n")
    with pytest.raises(Exception):
        read_rentals_csv(spark, str(tmp_path / "swapped.csv")).collect()


def test_analysis_run(spark, export_root):
    run = run_analysis(spark, str(export_root), view="test_rentals_view")
    assert run.total.first()[0] == 9
    assert run.preview.count() == 5
    assert spark.table("test_rentals_view").count() == 9
    sections = {r.section for r in run.report.collect()}
    assert {"total_rentals", "top_station", "rentals_by_age_group"} <= sections


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_store_round_trip_keeps_values(spark, scratch, fmt):
    rows = [
        (1, 1, 30, "  padded ", dt.datetime(2024, 1, 1, 8, 0, 0, 123456), None, "", "B", 5, 1.0),
        (1, 1, 30, "  padded ", dt.datetime(2024, 1, 1, 8, 0, 0, 123456), None, "", "B", 5, 1.0),
        (2, None, None, None, None, None, None, None, None, None),
    ]
    from velotrip.schema import RENTAL_SCHEMA

    df = spark.createDataFrame(rows, RENTAL_SCHEMA)
    back = store.store_roundtrip(df, f"{scratch}/store", format=fmt)
    assert back.columns == list(RENTAL_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(AnalysisException):
        store.write_rentals(df, f"{scratch}/store", format=fmt)


def test_loaded_export_files_match_lines(spark, export_root):
    from_files = sorted(map(tuple, load_export_files(spark, str(export_root)).collect()), key=str)
    from_lines = sorted(map(tuple, export_lines.parse_export_lines(lines_frame(spark)).collect()), key=str)
    assert from_files == from_lines
