"""Tests for reading and writing CSV files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from auditloom.sources import csv_parts, landing
from auditloom.sources.csv_files import RECORDS_PER_BLOCK, CsvFiles
from auditloom.sources.tables import LANDING_FILES
from tests import brute_force
from tests.builders import at, write_landing_file, make_df, make_landing_file, values

EDGE_CASE_TOKENS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\\",
    "é",
    "🙂",
    "N/A",
    "#",
    "$1",
    "\t",
]


def read(spark, *contents: bytes) -> CsvFiles:
    files = [
        make_landing_file(n, f"incoming/{n}.csv", content)
        for n, content in enumerate(contents)
    ]
    return CsvFiles.read(make_df(spark, LANDING_FILES, *files, files[0]).repartition(2))


def random_field(rng: random.Random) -> str:
    return "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(4)))


def random_csv_file(rng: random.Random) -> bytes:
    header = rng.choices(["a", "b", "c", "A", "x,y"], k=rng.randint(1, 5))
    widths = (
        rng.choice([*range(len(header) + 1)] * 9 + [6]) for _ in range(rng.randrange(8))
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [header, *([random_field(rng) for _ in range(width)] for width in widths)]
    )
    content = buffer.getvalue().encode(
        rng.choice(["utf-8"] * 6 + ["utf-8-sig"] * 3 + ["utf-16"])
    )
    return content[: rng.randrange(len(content))] if rng.random() < 0.3 else content


def assert_matches_stdlib_csv(files: CsvFiles, contents: dict[str, bytes]) -> None:
    reference = {
        path: brute_force.read_csv(contents[path]) for path in sorted(contents)
    }
    readable = {path: parsed for path, parsed in reference.items() if parsed}
    expected_sizes = [
        (path, len(header), len(rows)) for path, (header, rows) in readable.items()
    ]
    assert (
        values(files.accepted(), "path", "columns_count", "records_loaded")
        == expected_sizes
    )
    assert values(files.rejected(), "path") == sorted(
        reference.keys() - readable.keys()
    )
    assert values(
        files.records(["a", "b", "c"]), "path", "record_no", "a", "b", "c"
    ) == [
        (path, record_no, *map(row.get, "abc"))
        for path, (_, rows) in readable.items()
        for record_no, row in enumerate(rows, start=1)
    ]


def test_random_files_match_stdlib_csv(spark):
    contents = {
        f"incoming/{n}.csv": random_csv_file(random.Random(n)) for n in range(600)
    }
    assert_matches_stdlib_csv(read(spark, *contents.values()).checkpointed(), contents)


@pytest.mark.parametrize("lines_per_segment", [1, 3])
def test_split_files_match_stdlib_csv(
    spark, tmp_path, monkeypatch, configure, lines_per_segment
):
    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", 20)
    monkeypatch.setattr(csv_parts, "LINES_PER_SEGMENT", lines_per_segment)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    stray_quotes = b"\n\n\n\na,b\n" + b'5" disk,"x\n\n""\n,\n"\nplain,7"\n' * 200
    candidates = [
        stray_quotes,
        *(random_csv_file(random.Random(n)) for n in range(200)),
    ]
    contents = {f"incoming/[{n}] +%é.csv": c for n, c in enumerate(candidates) if c}
    for path, content in contents.items():
        write_landing_file(tmp_path, path, content)

    files_df = landing.read_landing(spark, str(tmp_path), landing.EXPORTS)
    assert 100 < files_df.filter("uri IS NOT NULL").count() < len(contents)
    assert_matches_stdlib_csv(CsvFiles.read(files_df).checkpointed(), contents)


def test_rejected_files_report_a_reason(spark):
    reasons = {
        b"": "no header line",
        b"\xef\xbb\xbf\r\n\n": "no header line",
        "a\né".encode("latin-1"): "not UTF-8",
        b'a,b\n1,"cut': "ends inside quotes",
        b'"a,b\n1,2': "ends inside quotes",
        b"a,b\n1,2\n1,2,\n": "a record has more fields than the header",
    }
    rejected = values(read(spark, *reasons).rejected(), "file_id", "reason")
    assert rejected == list(enumerate(reasons.values()))


def test_null_markers_match_exactly_and_extra_columns_are_preserved(spark):
    df = read(spark, b'x,a\n1,None\n2,"N/A"\n3,NAN\n4, \n5,5" disk\n').records(["a"])
    expected = [("1", None), ("2", None), ("3", "NAN"), ("4", " "), ("5", '5" disk')]
    assert values(df, "other_columns.x", "a") == expected


def test_record_numbers_are_continuous_across_blocks(spark):
    count = 2 * RECORDS_PER_BLOCK + 1
    lines = "".join(
        f'{n},"{"x" * (100_000 if n == 1 else 1)}\n"\n\n' for n in range(1, count + 1)
    )
    files = read(spark, f"a,b\n{lines}".encode())
    assert files.blocks.count() == 3
    assert values(files.accepted(), "records_loaded") == [count]
    expected = [(n, str(n)) for n in range(1, count + 1)]
    assert values(files.records(["a"]), "record_no", "a") == expected
