"""Tests for CSV reading and writing, with Python's csv module as the reference. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from functools import partial
from unittest.mock import patch

import pytest
from py4j.java_gateway import GatewayClient
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsieve.plans.files.audit import audit_files
from rowsieve.settings import overriding, get_shuffle_partitions
from rowsieve.sources import csv_pieces
from rowsieve.sources.csv_files import (
    missing_columns,
    parse_splits,
    read_csv,
    read_written_csv,
    with_arrival_order,
    write_csv,
)
from rowsieve.sources.csv_pieces import collect_file_paths, read_splits
from tests.support import to_multiset, frame, get_physical_plan

COLUMNS = ["a", "b", "c"]
CSV_SYNTAX_TOKENS = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r"]
FRAGMENTS = [
    *CSV_SYNTAX_TOKENS,
    "\\",
    " ",
    "\t",
    "#",
    "x",
    "yz",
    "é🏠",
    "\N{LINE SEPARATOR}",
    "\x00",
    "\uffff",
    "\ufeff",
]


def read_in_chunks(spark, path: str, columns=COLUMNS, lines_per_chunk: int = 3):
    return parse_splits(
        read_splits(collect_file_paths(spark, path), 0, lines_per_chunk), columns
    )


@pytest.fixture(params=["whole files", "chunks"])
def read(request, spark):
    """Yield a whole-file or chunked CSV reader. Chunks are small enough that many end inside a quoted field."""
    if request.param == "whole files":
        yield partial(read_csv, spark, columns=COLUMNS)
    else:
        with overriding(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
            yield partial(read_in_chunks, spark)


def random_records(count: int, seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    return [
        [
            "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 6])))
            for _ in COLUMNS
        ]
        for _ in range(count)
    ]


def parse_with_python_csv(content: str) -> list[tuple]:
    header, *records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ] or [[]]
    record_dicts = (dict(zip(header, record)) for record in records)
    return [
        (record_no, *(fields.get(name) or None for name in COLUMNS))
        for record_no, fields in enumerate(record_dicts, start=1)
    ]


def test_each_file_is_parsed_with_its_own_header(read, tmp_path):
    contents = [
        "a,b,c\n1,2,3\n1,2,3",
        '\r\n\n"c","x","a"\r\n1,2,3\r\n\r\n4\r\n5,6,7,8\r\n',
        'b\n" 1 "\n""\n \n,\n',
        'a,b,c\n1,"two\r\n\r\nlines",3\r\n4,5,6\n',
        'a,b,c\n1,5" disk,3\n"4\n",5" disk,"6\n"\n7,8,9\n',
        'a,b,c\n1,"' + "long\n" * 80 + '",3\n4,5,6',
        "A, b,c \n1,2,3\n",
        "a,b,c\r\n",
        "\n",
        "",
    ]
    for file_no, content in enumerate(contents):
        (tmp_path / str(file_no)).write_bytes(content.encode())
    records_df = read(str(tmp_path)).withColumn(
        "file_path", F.substring_index("file_path", "/", -1).cast("int")
    )
    assert to_multiset(records_df) == to_multiset(
        (file_no, *row)
        for file_no, content in enumerate(contents)
        for row in parse_with_python_csv(content)
    )


@pytest.mark.parametrize(
    "header", [COLUMNS, COLUMNS[::-1]], ids=["usual order", "reordered"]
)
def test_reads_python_csv_writer_output(read, tmp_path, header):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *random_records(300, seed=1)])
    (tmp_path / "export.csv").write_bytes(buffer.getvalue().encode())
    assert to_multiset(
        read(str(tmp_path / "export.csv")).drop("file_path")
    ) == to_multiset(parse_with_python_csv(buffer.getvalue()))


def test_chunked_and_whole_file_reads_match_on_malformed_quoting(spark, tmp_path):
    rng = random.Random(3)
    for file_no in range(20):
        body = "".join(
            rng.choices([*CSV_SYNTAX_TOKENS, "\n", "x", ".", "\ufeff"], k=300)
        )
        ending = ["end", "", "\n", "\r\n", "\n\n"][file_no % 5]
        (tmp_path / str(file_no)).write_bytes(f"a,b,c\n{body}{ending}".encode())
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        assert to_multiset(read_in_chunks(spark, str(tmp_path))) == to_multiset(
            read_csv(spark, str(tmp_path), COLUMNS)
        )


def test_byte_order_mark_is_stripped_from_header(read, tmp_path):
    (tmp_path / "export.csv").write_text('"a",b,c\n1,2,3\n', encoding="utf-8-sig")
    assert to_multiset(read(str(tmp_path)).select(COLUMNS)) == to_multiset(
        [("1", "2", "3")]
    )


def test_reads_gzip_compressed_files(read, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(b'c,a\n1,"2\n"\n'))
    assert to_multiset(read(str(tmp_path)).select(COLUMNS)) == to_multiset(
        [("2\n", None, "1")]
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 2, 50])
def test_header_can_span_multiple_chunks(spark, tmp_path, lines_per_chunk):
    (tmp_path / "export.csv").write_text('\n\n\n"x\n\n\ny",a\n1,2\n3,4\n')
    records_df = read_in_chunks(spark, str(tmp_path), lines_per_chunk=lines_per_chunk)
    assert to_multiset(records_df.select("record_no", "a")) == to_multiset(
        [(1, "2"), (2, "4")]
    )


def test_unclosed_quote_consumes_rest_of_file_except_trailing_newline(read, tmp_path):
    (tmp_path / "export.csv").write_text('a,b\n1,"open\n2,3\n')
    assert to_multiset(read(str(tmp_path)).select(COLUMNS)) == to_multiset(
        [("1", '"open\n2,3', None)]
    )


def test_unicode_noncharacter_is_preserved(read, tmp_path):
    (tmp_path / "export.csv").write_text(
        "a,b,c\n1,An\uffffa,x\n2,Ben,y\n", encoding="utf-8"
    )
    assert to_multiset(read(str(tmp_path)).select(COLUMNS)) == to_multiset(
        [("1", "An\uffffa", "x"), ("2", "Ben", "y")]
    )


def test_read_fails_only_when_record_exceeds_size_limit(read, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_pieces, "MAX_RECORD_BYTES", 200)
    (tmp_path / "full.csv").write_text('a\n"' + "x\n" * 99 + '"\n1\n')
    assert read(str(tmp_path)).count() == 2
    (tmp_path / "over.csv").write_text('a\n"' + "x\n" * 99 + 'x"\n1\n')
    with pytest.raises(PySparkException, match="over.csv has over 200 bytes"):
        read(str(tmp_path)).collect()


def test_oversized_unclosed_quote_fails_before_record_is_reassembled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "MAX_RECORD_BYTES", 200)
    monkeypatch.setattr(
        csv_pieces,
        "_checked_records",
        lambda lines, file: csv_pieces.split_records(lines),
    )
    (tmp_path / "export.csv").write_text('a\n"open\n' + "1\n" * 2_000)
    with pytest.raises(PySparkException, match="Is a quote left open"):
        read_in_chunks(spark, str(tmp_path), lines_per_chunk=20).collect()


def test_with_values_returns_values_in_header_order(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        '"badge, old",_note,b,a\n"7,1",skip,,1,surplus\n'
    )
    records_df = parse_splits(
        read_splits(collect_file_paths(spark, str(tmp_path))), COLUMNS, with_values=True
    )
    assert records_df.first()["values"] == ["7,1", "1"]


def test_missing_columns_are_reported_per_file(spark, tmp_path):
    for name, content in {
        "whole é 1%": 'c,x,"b",a\n',
        "partial": "b,A\n1\n",
        "blank": "\n",
        "empty": "",
    }.items():
        (tmp_path / name).write_text(content)
    missing = missing_columns(collect_file_paths(spark, str(tmp_path)), COLUMNS)
    assert [missing[path] for path in sorted(missing)] == [
        COLUMNS,
        COLUMNS,
        ["a", "c"],
        [],
    ]


def test_header_check_jvm_calls_do_not_scale_with_file_count(spark, tmp_path):
    def count_jvm_calls(num_files: int) -> int:
        for file_no in range(num_files):
            (tmp_path / f"{file_no}.csv").write_text("a,b\n" if file_no % 2 else "")
        file_paths = collect_file_paths(spark, str(tmp_path))
        send_command = GatewayClient.send_command
        with patch.object(
            GatewayClient, "send_command", autospec=True, side_effect=send_command
        ) as mock_send:
            missing = missing_columns(file_paths, COLUMNS)
        assert to_multiset(missing.values()) == {
            ("c",): num_files // 2,
            tuple(COLUMNS): num_files // 2,
        }
        # Exclude Py4J memory commands (prefix "m"), which release objects and depend on garbage collection timing.
        return sum(
            not call.args[1].startswith("m") for call in mock_send.call_args_list
        )

    baseline_calls = count_jvm_calls(2)
    scaled_calls = count_jvm_calls(1_000)
    assert scaled_calls < baseline_calls + 100


def test_small_and_large_files_are_each_read_and_audited_once(spark, tmp_path):
    (tmp_path / "small").write_text("a,b,c\n1\n")
    (tmp_path / "large").write_text("a,x\n" + '1,"2\n"\n1\n1,2,3\n' * 20)
    splits = read_splits(
        collect_file_paths(spark, str(tmp_path)), small_file_bytes=50, lines_per_chunk=7
    )
    assert to_multiset(
        audit_files(splits, "file_path", COLUMNS).drop("file_path")
    ) == to_multiset([(1, 1, 0, 0, 0, True), (60, 20, 20, 2, 1, False)])


def test_small_files_need_no_shuffle(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a\n1\n")
    assert "Exchange" not in get_physical_plan(read_csv(spark, str(tmp_path), COLUMNS))


def test_small_files_are_packed_into_shared_partitions(spark, tmp_path):
    for file_no in range(1_500):
        (tmp_path / f"{file_no}.csv").write_text(f"a\n{file_no}\n")
    (tmp_path / "longer.csv").write_text("a\n" + "x\n" * 40_000)
    records_df = read_csv(spark, str(tmp_path), ["a"]).select("a")
    assert records_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark) + 1
    assert to_multiset(records_df) == to_multiset(
        zip([*map(str, range(1_500)), *"x" * 40_000])
    )


def test_written_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    records = random_records(500, seed=2)
    output_dir = tmp_path / "export"
    write_csv(frame(spark, [("earlier",)], "a string"), str(output_dir), ["a"])
    write_csv(
        frame(spark, records, "a string, b string, c string"), str(output_dir), COLUMNS
    )
    expected = to_multiset([value or None for value in record] for record in records)
    assert (
        to_multiset(read_csv(spark, str(output_dir), COLUMNS).select(COLUMNS))
        == expected
    )
    assert to_multiset(read_written_csv(spark, str(output_dir), COLUMNS)) == expected
    contents = (file.read_bytes().decode() for file in output_dir.glob("*.csv"))
    assert (
        to_multiset(
            row[1:] for content in contents for row in parse_with_python_csv(content)
        )
        == expected
    )


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path), ["id"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_csv(spark.range(1), str(tmp_path / "notes.txt"), ["id"])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_arrival_order_uses_natural_sort_of_file_names(spark, either_join, tmp_path):
    for name, content in {
        "day-10.csv": "a\n4\n5\n",
        "day-9.csv": "a\n2\n3\n",
        "day-002.csv": "a\n1\n",
    }.items():
        (tmp_path / name).write_text(content)
    ordered_df = with_arrival_order(read_csv(spark, str(tmp_path), ["a"]), "row_no")
    assert to_multiset(ordered_df.select("row_no", "a")) == to_multiset(
        (row_no, str(row_no)) for row_no in range(1, 6)
    )
