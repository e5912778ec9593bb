from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import ward
from tests.support.compare import row_multiset, rows
from wardlens import jobs
from wardlens.sources.folders import materialize, shared_folder, materialization_scope
from wardlens.sources.time_dimension import build_time_dimension
from wardlens.sources.warehouse import Warehouse


def test_generated_time_dimension_matches_source_table(spark, small_data):
    generated_df = build_time_dimension(spark)
    source_df = Warehouse.of(spark, small_data).table("dim_time")
    assert generated_df.dtypes == source_df.dtypes
    assert row_multiset(generated_df) == row_multiset(source_df)


def test_table_can_be_overridden_with_dataframe(spark, ward_data):
    warehouse = Warehouse.of(spark, ward_data)
    single_bed_warehouse = warehouse.with_tables(
        fact_event_activity=warehouse.events.filter("location_key = 2")
    )
    assert rows(jobs.repeat_locations(spark, single_bed_warehouse)) == [(2, 6)]
    with pytest.raises(ValueError, match="no such tables: fact"):
        warehouse.with_tables(fact=warehouse.events)


def test_catalog_tables_are_cast_to_declared_schema(spark, ward_data):
    events_df = Warehouse.of(spark, ward_data).events
    downcast_df = events_df.withColumn("staff_key", events_df.staff_key.cast("int"))
    downcast_df.createOrReplaceGlobalTempView("fact_event_activity")
    catalog_df = Warehouse.from_catalog(spark, "global_temp").events
    assert catalog_df.dtypes == events_df.dtypes
    assert rows(catalog_df) == ward.EVENTS


def test_materialize_writes_to_shared_folder_and_cleans_up_scoped_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with materialization_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3)))
    shared_dir = urlparse(shared_folder(spark)).path
    assert all(
        path.is_relative_to(shared_dir) for path in unscoped_paths + scoped_paths
    )
    assert all(path.exists() for path in unscoped_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
