from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwright.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchTables,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_scratch_tables_use_checkpoint_dir_and_delete_only_their_own_files(spark):
    unrelated_dir = Path(new_scratch_path(spark))
    unrelated_dir.mkdir()
    with ScratchTables(spark) as scratch:
        file = Path(
            scratch.write(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY)) and file.exists()
    assert not file.exists() and unrelated_dir.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
