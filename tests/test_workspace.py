"""Tests for scratch directories, size-based broadcast joins and concurrent actions."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfmart import workspace
from shelfmart.errors import SettingError
from shelfmart.session import map_concurrently
from tests.builders import make_df
from tests.comparison import get_physical_plan


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Path
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_shared_dir():
    session = make_fake_session(
        "yarn", {workspace.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    first_path, second_path = (
        workspace.new_scratch_path(session, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith("hdfs:///shared/job_")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        workspace.get_checkpoint_dir(make_fake_session("local[2]", {}))
    ).is_dir()
    with pytest.raises(SettingError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_checkpoint_dir(make_fake_session("yarn", {}))


@pytest.mark.parametrize(
    ("limit", "join"),
    [("3KB", "BroadcastHashJoin"), ("2000", "SortMergeJoin"), ("-1", "SortMergeJoin")],
)
def test_measured_size_determines_join_strategy(spark, configure, limit, join):
    configure({workspace.BROADCAST_LIMIT_SETTING: limit})
    df = make_df(
        spark, [(1, "é" * 1000), (2, None), (3, "x" * 9999)], "id BIGINT, text STRING"
    )
    predicate = F.col("id") < 3
    materialized_df, stats = workspace.materialize_with_stats(df, counted=predicate)
    assert stats.rows == 2 and materialized_df.count() == 3
    assert join in get_physical_plan(
        spark.range(10).join(stats.join_side(materialized_df.where(predicate)), "id")
    )


def test_map_concurrently_raises_only_after_all_actions_finish(spark):
    results = []

    def action(seconds: float) -> None:
        time.sleep(seconds)
        results.append(1 / seconds)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, action, [0, 0.25])
    assert results == [4]
