"""Tests for change detection on input files and directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfmart.sources import files

CSV_PATHS = ("a.csv", "b.csv", "more/c.csv")


@pytest.fixture
def delivery(tmp_path) -> Path:
    for name in CSV_PATHS:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("price\n10\n")
        os.utime(tmp_path / name, (1000, 1000))
    return tmp_path


@pytest.mark.parametrize("part", CSV_PATHS)
def test_version_changes_when_any_file_is_rewritten_with_same_size(
    spark, delivery, part
):
    version_before = files.version(spark, str(delivery))
    (delivery / part).write_text("price\n20\n")
    assert files.version(spark, str(delivery)) != version_before


def test_version_ignores_marker_files_and_incomplete_uploads(spark, delivery):
    version_before = files.version(spark, str(delivery))
    (delivery / "_SUCCESS").touch()
    (delivery / ".upload").mkdir()
    (delivery / ".upload" / "d.csv").write_text("price\n")
    assert files.version(spark, str(delivery)) == version_before
    actual_paths = sorted(file.path for file in files.walk(spark, str(delivery)))
    assert actual_paths == [f"file:{delivery}/{name}" for name in CSV_PATHS]
