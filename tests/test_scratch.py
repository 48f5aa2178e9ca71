"""Tests that intermediate tables use the shared checkpoint directory and user session settings are preserved."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.jobs import JOBS
from tallyhouse.scratch import materialize, materialized, get_checkpoint_dir
from tallyhouse.session import apply_sql_defaults
from tests.comparison import query_duckdb, assert_same_rows
from tests.failures import losing_shuffles
from tests.sessions import LARGE_SCALE_CONF


def make_fake_session(master, **conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_comes_from_cluster_config():
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.com:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master))


def test_local_session_creates_checkpoint_dir():
    assert Path(get_checkpoint_dir(make_fake_session("local[2]"))).is_dir()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_context_removes_only_its_own_directory_on_exit(spark):
    with materialized(spark.range(5)) as materialized_df:
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert not data_file.parent.exists()
    assert data_file.parent.parent.exists()


@pytest.mark.parametrize(
    "name", ["purchase_intervals", "upsert_customers", "stream_sales_daily"]
)
def test_jobs_recover_from_shuffle_data_loss(spark, configure, small_shop, name):
    configure(LARGE_SCALE_CONF)
    with losing_shuffles(spark):
        assert_same_rows(
            JOBS[name](spark, small_shop), query_duckdb(small_shop, load_query(name))
        )


def test_sql_defaults_do_not_override_explicit_config(spark, configure):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    assert (
        apply_sql_defaults(spark).conf.get("spark.sql.parquet.outputTimestampType")
        == "INT96"
    )
