"""Tests for parsing and loading tab-separated history files. The malformed lines are synthetic."""

import datetime

from panelcast import Table
from panelcast.sources.catalog import PANEL_TRAIN
from panelcast.sources.text import parse_lines
from panelcast.streaming.jobs import load_history_files
from tests.building import make_df

COLUMN_TYPES = {"id": "bigint", "date": "date", "name": "string", "x": "double"}

ACCEPTED_LINES = {
    "1\t2024-02-29\t a \t-1.5e3": (1, datetime.date(2024, 2, 29), " a ", -1500.0),
    " -007 \tNA\tNA\t inf ": (-7, None, "NA", None),
    "9223372036854775807\t0001-01-01\t\t1e-999": (
        2**63 - 1,
        datetime.date(1, 1, 1),
        None,
        0.0,
    ),
    '2\t1582-10-10\t"\tNaN': (2, datetime.date(1582, 10, 10), '"', None),
}
BAD_INTEGERS = ["9223372036854775808", "+1", "1.0", "1,000", "１", " 1", "1L", "na"]
BAD_DATES = ["2023-02-29", "0000-01-01", "2024-1-1", "01/02/2024", "2024-01-01T00"]
BAD_DOUBLES = ["1e999", ".5", "5.", "1d", "Infinity", "#N/A", "1\r", "0x10"]
REJECTED_LINES = {
    "header": ["id", "id\tdate\tname\tx"],
    "field_count": ["", "1\t\t", "1\t\t\t\t", " id"],
    "no_key": ["\t\t\t", "NaN\t2024-01-01\ta\t1"],
    "bad_value": [
        *(f"{text}\t\t\t" for text in BAD_INTEGERS),
        *(f"1\t{text}\t\t" for text in BAD_DATES),
        *(f"\t\t\t{text}" for text in BAD_DOUBLES),
    ],
}


def test_parse_lines_assigns_first_matching_status(spark):
    expected = {line: ("ok", *values) for line, values in ACCEPTED_LINES.items()}
    for status, lines in REJECTED_LINES.items():
        expected |= dict.fromkeys(lines, (status, None, None, None, None))
    parsed_df = parse_lines(
        make_df(spark, "line_text string", zip(expected)), COLUMN_TYPES, "id"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_restart_loads_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    header = "\t".join(PANEL_TRAIN.types)
    line_template = "{}\t7\t2023-12-01\tnorth\ttin\t{}\t1.5\t0\t10\tNA\t\t3\t0.25"
    (input_dir / "a.tsv").write_text(
        "\n".join(
            [header, line_template.format(1, 5), line_template.format(1, 5), "cut"]
        )
    )
    assert load_history_files(spark, str(input_dir), str(out_dir)).count() == 2
    (input_dir / "b.tsv").write_text(
        "\n".join([header, line_template.format(2, 20), ""])
    )
    for _ in range(2):
        panel_df = load_history_files(spark, str(input_dir), str(out_dir))
        assert sorted(row.row_id for row in panel_df.collect()) == [1, 1, 2]
    assert {path.name for path in out_dir.glob("panel/*/horizon=*")} == {
        "horizon=5",
        "horizon=20",
    }
    (bad_row,) = (
        Table(spark, f"{out_dir}/quarantine")
        .read()
        .where("status != 'header'")
        .collect()
    )
    assert bad_row.file_name.endswith("a.tsv") and (
        bad_row.line_text,
        bad_row.status,
    ) == ("cut", "field_count")
