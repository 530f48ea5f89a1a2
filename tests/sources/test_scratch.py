from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from curul.sources.scratch import materialize, scratch_scope, get_scratch_root


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_scratch_scope_removes_only_tables_created_within_it(spark):
    outer = local_path(materialize(spark.range(3)).inputFiles()[0])
    with scratch_scope():
        inner = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert inner.exists() and inner.is_relative_to(
            local_path(get_scratch_root(spark))
        )
    assert outer.exists() and not inner.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=cluster, conf={"spark.checkpoint.dir": "hdfs:/a"}
            )
        )
        == "hdfs:/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=cluster, conf={}))
