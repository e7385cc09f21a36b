from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from starsieve.session import (
    SHARED_FOLDER_SETTING,
    TUNING_CONFIG,
    run_concurrently,
    get_session,
    overridden,
    make_scratch_path,
    get_shared_folder,
    stage,
    workspace,
)
from starsieve.sources.filesystem import Location


def test_staged_tables_are_written_to_shared_folder(spark):
    (file,) = stage(spark.range(1, numPartitions=1), "one").inputFiles()
    assert Path(get_shared_folder(spark)).name in Path(file).parts


def staged_file(spark) -> Location:
    return Location(spark, *stage(spark.range(1, numPartitions=1), "one").inputFiles())


def test_workspace_cleans_up_only_its_own_staged_files(spark):
    preexisting = staged_file(spark)
    with workspace(spark):
        outer = staged_file(spark)
        with workspace(spark), ThreadPoolExecutor(1) as thread_pool:
            inner = [
                staged_file(spark),
                *run_concurrently(spark, [lambda: staged_file(spark)]),
            ]
            unrelated = thread_pool.submit(staged_file, spark).result()
            persistent = Location(spark, make_scratch_path(spark, "mark", lasting=True))
            assert persistent.claim() and all(file.exists() for file in inner)
        assert outer.exists() and not any(file.exists() for file in inner)
        second_outer = staged_file(spark)
    assert not outer.exists() and not second_outer.exists()
    assert all(
        file.exists()
        for file in (preexisting, unrelated, persistent, staged_file(spark))
    )


def test_workspace_cleans_up_on_error(spark):
    with pytest.raises(KeyError), workspace(spark):
        file = staged_file(spark)
        raise KeyError
    assert not file.exists()


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoints = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoints[-1],
        setCheckpointDir=checkpoints.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    configured_session = make_fake_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    assert Path(get_shared_folder(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session("yarn", {}))


def test_session_config_takes_precedence_over_tuning_defaults(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    assert spark.conf.get(key) == TUNING_CONFIG[key]
    with overridden(spark, {key: "7"}):
        assert get_session().conf.get(key) == "7"


def test_overridden_settings_are_restored(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    original_values = [spark.conf.get(key, None) for key in keys]
    with overridden(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in keys] == original_values
