"""Tests for restoring archived exports to files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowsieve.settings import get_shuffle_partitions
from rowsieve.sources import export_archive
from rowsieve.sources.csv_pieces import collect_file_paths
from rowsieve.sources.export_archive import extract_file_id, restore_files
from tests.support import to_multiset, frame

ARCHIVE_SCHEMA = "file_id bigint, content string"


def read_restored_files(spark, output_dir: Path):
    return to_multiset(
        collect_file_paths(spark, str(output_dir)).select(
            extract_file_id("path"), F.col("content").cast("string")
        )
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restores_one_file_per_row_with_id_in_path(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(
            export_archive, "full_uri", lambda spark, folder: f"hdfs://store{folder}"
        )
    files = [
        (-1, 'a\r\n"é\n🏠"'),
        (0, ""),
        (None, "a\n"),
        (2**63 - 1, None),
        (5, "a\n" * 2_100_000),
        (6, "b"),
    ]
    output_dir = tmp_path / "drop é 1%"
    for batch in (files[:3], [], files[3:]):
        restore_files(frame(spark, batch, ARCHIVE_SCHEMA), str(output_dir))
    assert read_restored_files(spark, output_dir) == to_multiset(
        (file_id, f"{content or ''}\n") for file_id, content in files
    )


def test_small_files_create_no_per_file_directories_or_checksums(spark, tmp_path):
    files = [(i, f"a\n{i}") for i in range(300)]
    restore_files(frame(spark, files, ARCHIVE_SCHEMA), str(tmp_path))
    assert read_restored_files(spark, tmp_path) == to_multiset(
        (file_id, f"{content}\n") for file_id, content in files
    )
    assert (
        len(list(tmp_path.rglob("*"))) <= len(files) + get_shuffle_partitions(spark) + 2
    )
