"""Tests for CSV exports with multiline fields. All files are synthetic, and some are intentionally malformed."""

import csv
import math

import pytest

from riskframe.errors import InputError
from riskframe.operators.validation import with_binary_label
from riskframe.session import local_table
from riskframe.sources.exports import load_export, write_export

TEXTS = [
    "plain",
    "two\nlines",
    "\n\n",
    "a\r\nb\r",
    '"',
    '""\n"',
    " back\\slash\\",
    "x,y",
    "é\n1,2,good\n",
    None,
]
NUMBERS = [0.1, math.inf, -math.inf, 5e-324, 1e300, None]
TYPES = {"id": "bigint", "note, long": "string", "amount": "double"}


def test_records_round_trip_with_file_splits_inside_quoted_fields(spark, tmp_path):
    rows = [
        ((1 << 60) + n, TEXTS[n % 10], NUMBERS[n % 6], "good" if n % 3 else "bad")
        for n in range(400)
    ]
    rows.append((7, "a long note\n" * 500, 1.0, "bad"))
    df = local_table(
        spark, rows, "id bigint, `note, long` string, amount double, outcome string"
    )
    write_export(df.repartition(3, "outcome"), f"{tmp_path}/export")
    csv_rows = [
        row
        for path in tmp_path.glob("export/part*")
        for row in csv.DictReader(path.open(newline=""))
    ]
    assert sorted(row["note, long"] for row in csv_rows) == sorted(
        row[1] or "" for row in rows
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    try:
        loaded = load_export(
            spark, f"{tmp_path}/export", "outcome", TYPES, ("good", "bad")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, loaded)) == sorted(
        (*row[:3], int(row[3] == "bad")) for row in rows
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("x,y\n1,\n", "without a label"),
        ("x,y\n1,maybe\n", "third label"),
        ('x,y\n"1,good\n2,bad\n', "never closed"),
    ],
)
def test_malformed_file_raises_input_error(spark, tmp_path, text, message):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(InputError, match=f"part.csv .*{message}"):
        load_export(spark, str(tmp_path), "y", {"x": "double"}, ("good", "bad"))


def test_binary_label_accepts_any_two_values_and_rejects_others(spark):
    df = local_table(spark, [(1.0,), (2.0,), (None,)], "y double")
    assert [row.y for row in with_binary_label(df, "y", ("2", "1")).collect()] == [
        1,
        0,
        None,
    ]
    with pytest.raises(InputError, match="holds 2.0 besides"):
        with_binary_label(df, "y", (0, 1))
