"""Test upload parsing and submission file writing. All file contents and errors are synthetic."""

import csv
import io
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from limnoflow.functions.text import split_csv_fields
from limnoflow.operators import validation
from limnoflow.products import MIXED_BINARY, PHYSICAL_METRICS
from limnoflow.sources import submission_csv, uploads
from limnoflow.sources.submission_csv import (
    describe_submission_files,
    write_submission_files,
)
from tests.support import make_df, make_ledger_row, make_timestamp, collect_records

FILE_NAME = "mixed-binary-2024-11-01-m-1.csv"
HEADER = ",".join(MIXED_BINARY.csv_columns)
LINE = (
    "2024-11-02T00:00:00Z,2024-11-01T23:00:00Z,Mixed_binary_mean,alder,0.5,m-1,lakecast,P1D,NA,"
    "prob,bernoulli"
)


def make_edited_csv(old, new):
    return f"{HEADER}\n{LINE}\n{LINE.replace(old, new)}\n"


# Maps each case name to (CSV text, expected validation status).
UPLOAD_CASES = {
    "repeated line": (make_edited_csv("", ""), "accepted"),
    "blank lines and CRLF": (f"\r\n\r\n{HEADER}\r\n  \r\n{LINE}\r", "accepted"),
    "extra column": (f'note,{HEADER}\n"a, ""b""",{LINE}', "accepted"),
    "number spelled differently": (make_edited_csv("0.5", '" +5E-1 "'), "accepted"),
    "null text": (None, "no_rows"),
    "header only": (HEADER, "no_rows"),
    "column named twice": (f"{HEADER},family\n{LINE},bernoulli", "no_rows"),
    "column in the wrong case": (f"{HEADER.title()}\n{LINE}", "no_rows"),
    "cut-off line": (make_edited_csv(",bernoulli", ""), "malformed"),
    "extra field": (make_edited_csv("bernoulli", "bernoulli,"), "malformed"),
    "NaN": (make_edited_csv("0.5", "NaN"), "malformed"),
    "type suffix": (make_edited_csv("0.5", "0.5d"), "malformed"),
    "overflow": (make_edited_csv("0.5", "1e400"), "malformed"),
    "no such day": (make_edited_csv("11-02T", "11-31T"), "malformed"),
    "no such hour": (make_edited_csv("T00:", "T24:"), "malformed"),
    "no such second": (make_edited_csv("T00:00:00", "T23:59:60"), "malformed"),
    "local time": (make_edited_csv("T00:00:00Z", " 00:00:00"), "malformed"),
    "empty site": (make_edited_csv("alder", '""'), "missing_value"),
    "other model": (make_edited_csv("m-1", "m-1 "), "wrong_run"),
    "other issue date": (make_edited_csv("01T23", "02T00"), "wrong_run"),
    "with a depth": (make_edited_csv("NA", "1"), "wrong_format"),
    "other parameter": (make_edited_csv("prob", "1"), "wrong_format"),
    "percent": (make_edited_csv("0.5", "50"), "out_of_range"),
    "two values": (make_edited_csv("0.5", "0.6"), "conflict"),
    "value and null": (make_edited_csv("0.5", "NA"), "conflict"),
}


@pytest.fixture(scope="module")
def statuses(spark):
    files = [(FILE_NAME, text) for text, _ in UPLOAD_CASES.values()]
    files += [
        (name, make_edited_csv("", ""))
        for name in (FILE_NAME + "\n", "mixed-binary-2024-11-01-.csv")
    ]
    rows = [
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": make_timestamp(1),
            "csv_text": text,
        }
        for file_id, (name, text) in enumerate(files)
    ]
    files_df = make_df(spark, "submission_files", rows)
    validated_df = validation.validate_files(
        files_df, uploads.parse_submission_files(files_df)
    )
    return [row["status"] for row in collect_records(validated_df, "file_id")]


@pytest.mark.parametrize("case", UPLOAD_CASES)
def test_upload_status(statuses, case):
    assert statuses[list(UPLOAD_CASES).index(case)] == UPLOAD_CASES[case][1]


def test_file_names_must_fully_match_pattern(statuses):
    assert statuses[len(UPLOAD_CASES) :] == ["bad_name", "bad_name"]


def test_split_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a", é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    rows.append(['"' * 100_000, "x" * 100_000 + ","])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_csv_fields(col("line"))).collect()
    ] == rows


def test_reads_bathymetry_directory_and_preserves_malformed_lines(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    content = b'Basin,"z, m"\r\n ald ,0,1e3,NA,\r\nALD,deep,1,1,1\r\n'
    (tmp_path / "2024" / "a 1+.csv").write_bytes(content)
    (tmp_path / "b.csv").write_text("BIR,0,1,1,1\nBIR,-1,-999,2,3\n")
    parsed_df = uploads.parse_bathymetry_files(
        uploads.read_upload_folder(spark, str(tmp_path))
    )
    valid_df = parsed_df.where(~col("malformed")).select(
        "reservoir", "sa_m2", "volume_layer_l"
    )
    assert sorted(map(tuple, valid_df.collect())) == [
        (" ald ", 1000, None),
        ("BIR", -999, 2),
    ]
    (malformed_row,) = uploads.find_malformed_lines(parsed_df).collect()
    assert (malformed_row.file_name, malformed_row.line) == (
        "a 1+.csv",
        "ALD,deep,1,1,1",
    )


@pytest.mark.parametrize("model", ["ourGOTM", "å 100%{x}"])
def test_large_run_is_written_in_parts_and_merged_into_one_valid_file(
    spark, tmp_path, model
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_ledger_row(
            lead=lead,
            parameter=str(n),
            prediction=n / 7,
            site_id="Åsnes",
            model_id=model,
        )
        for lead in (3, 1, 2)
        for n in range(100)
    ]
    rows.append(make_ledger_row(issued=2, site_id='two\nlines, "quoted" '))
    df = make_df(session, "published_forecasts", rows).repartition(5)
    write_submission_files(df, PHYSICAL_METRICS, str(tmp_path), rows_per_part=50)

    large_file, small_file = sorted(tmp_path.iterdir())
    with small_file.open(newline="") as lines:
        assert [line["site_id"] for line in csv.DictReader(lines)] == [
            rows[-1]["site_id"]
        ]
    header, *data_lines, trailing = large_file.read_text().split("\n")
    assert (header, len(data_lines), trailing) == (
        ",".join(PHYSICAL_METRICS.csv_columns),
        300,
        "",
    )
    by_member = groupby(
        csv.DictReader([header, *data_lines]), lambda line: line["parameter"]
    )
    member_series = [list(lines) for _, lines in by_member]
    assert len(member_series) == 100
    for lines in member_series:
        assert [line["datetime"][8:10] for line in lines] == ["02", "03", "04"]
        assert float(lines[0]["prediction"]) == int(lines[0]["parameter"]) / 7
    manifest = collect_records(
        describe_submission_files(spark, str(tmp_path)), "file_name"
    )
    file_name = f"physical-metrics-2024-11-01-{model}.csv"
    assert [(f["file_name"], f["n_rows"]) for f in manifest] == [
        (file_name, 300),
        (small_file.name, 1),
    ]
    upload = {"file_id": 1, "file_name": file_name, "csv_text": large_file.read_text()}
    files_df = make_df(spark, "submission_files", [upload])
    [result] = validation.validate_files(
        files_df, uploads.parse_submission_files(files_df)
    ).collect()
    assert result.status == "accepted"


def test_staged_part_files_are_much_smaller_than_merged_file(
    spark, tmp_path, monkeypatch
):
    original_join_parts = submission_csv._join_parts
    part_sizes = []

    def record_sizes_and_join(*args):
        part_sizes.extend(file.stat().st_size for file in tmp_path.rglob("part-*"))
        original_join_parts(*args)

    monkeypatch.setattr(submission_csv, "_join_parts", record_sizes_and_join)
    rows = [make_ledger_row(parameter=str(n), prediction=n / 7) for n in range(1000)]
    df = make_df(spark, "published_forecasts", rows)
    write_submission_files(df, PHYSICAL_METRICS, str(tmp_path), rows_per_part=250)
    [file] = tmp_path.iterdir()
    assert len(file.read_text().splitlines()) == 1 + len(rows)
    assert len(part_sizes) > 1 and sum(part_sizes) < file.stat().st_size / 4


def test_existing_files_are_never_overwritten(spark, tmp_path):
    existing_file = tmp_path / "physical-metrics-2024-11-01-ourGOTM.csv"
    existing_file.write_text("mine")
    with pytest.raises(FileExistsError):
        df = make_df(spark, "published_forecasts", [make_ledger_row()])
        write_submission_files(df, PHYSICAL_METRICS, str(tmp_path))
    assert existing_file.read_text() == "mine"
