"""Tests for namespace table storage and scratch directories."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tableproof.errors import MissingTableError
from tableproof.session import run_concurrently
from tableproof.sources import files
from tableproof.sources.namespace import Namespace
from tableproof.sources.scratch import materialize, scratch_scope, get_shared_directory
from tableproof.sources.versions import get_versions_directory
from tests.support import inject_task_failure, collect_sorted_rows


def test_replace_overwrites_data_and_schema(namespace, table):
    namespace.replace("t", table("a int", 1, 2))
    namespace.replace("t", table("a int", 3))
    assert collect_sorted_rows(namespace.read("t")) == [(3,)]
    namespace.replace("t", table("`b.c` string, d struct<`x y`: int>", ("x", (1,))))
    assert collect_sorted_rows(namespace.read("t")) == [("x", (1,))]


def test_replace_can_read_from_target_table(namespace, table):
    namespace.replace("t", table("a int", 1))
    for _ in range(3):
        namespace.replace("t", namespace.read("t").selectExpr("a + 1 AS a"))
    assert collect_sorted_rows(namespace.read("t")) == [(4,)]


def test_failed_write_preserves_previous_table_and_label(namespace, table):
    namespace.replace("t", table("a int", 1), label="first")
    for name in ("t", "new"):
        with pytest.raises(PySparkException):
            namespace.replace(
                name, inject_task_failure(table("a int", 2)), label="second"
            )
    assert (
        collect_sorted_rows(namespace.read("t")) == [(1,)]
        and namespace.label("t") == "first"
    )
    assert not namespace.has("new") and namespace.label("new") is None


def test_only_versions_of_the_same_run_are_removed(spark, namespace, table, tmp_path):
    table("a int", 0).write.parquet(str(tmp_path / "input"))
    namespace.attach("t", str(tmp_path / "input"))
    namespace.replace("t", table("a int", 1))
    later_run = Namespace(spark, namespace.name)
    for value in (2, 3, 4):
        later_run.replace("t", table("a int", value))
    retained_values = [
        spark.read.parquet(folder).first().a
        for folder in later_run.superseded_folders()
    ]
    assert retained_values == [1, 3]
    assert spark.read.parquet(str(tmp_path / "input")).count() == 1


def test_append_supports_schema_evolution(namespace, table):
    namespace.append("t", table("a int, b string", (1, "x")))
    namespace.append("t", table("c double, a int", (0.5, 2)))
    namespace.append("t", table("a bigint", 2**40))
    assert namespace.read("t").dtypes == [
        ("a", "bigint"),
        ("b", "string"),
        ("c", "double"),
    ]
    assert collect_sorted_rows(namespace.read("t")) == [
        (1, "x", None),
        (2, None, 0.5),
        (2**40, None, None),
    ]


def test_replace_rejects_table_whose_location_would_contain_new_version(
    namespace, table
):
    table("a int", 1).write.saveAsTable(
        namespace.identifier("t"), path=namespace.location
    )
    with pytest.raises(ValueError, match="cannot be replaced"):
        namespace.replace("t", table("a int", 2))
    assert collect_sorted_rows(namespace.read("t")) == [(1,)]


@pytest.mark.parametrize("table_format", ["parquet", "json"])
def test_metadata_columns_are_returned_but_excluded_from_table(
    spark, namespace, table, table_format
):
    format_namespace = Namespace(spark, namespace.name, table_format)
    annotated_df = format_namespace.replace_keeping(
        "t", table("note string, a int", ("new", 1)), ["note"]
    )
    assert collect_sorted_rows(annotated_df) == [("new", 1)] and collect_sorted_rows(
        format_namespace.read("t")
    ) == [(1,)]


def test_write_modes(namespace, table):
    namespace.write("t", table("a int", 1), "error")
    namespace.write("t", table("a int", 2), "ignore")
    namespace.write("t", table("a int", 3), "append")
    with pytest.raises(FileExistsError):
        namespace.write("t", table("a int", 4), "error")
    with pytest.raises(ValueError, match="merge"):
        namespace.write("t", table("a int", 5), "merge")
    assert collect_sorted_rows(namespace.read("t")) == [(1,), (3,)]


def test_partition_overwrite_preserves_other_partitions(namespace, table):
    namespace.replace_partitions(
        "t", table("p int, a string", (1, "a"), (2, "b"), (3, "c")), "p"
    )
    namespace.replace_partitions("t", table("p int, a string", (2, "B"), (4, "D")), "p")
    namespace.empty_partition("t", "p", 3)
    assert collect_sorted_rows(namespace.read("t").select("p", "a")) == [
        (1, "a"),
        (2, "B"),
        (4, "D"),
    ]


def test_partition_overwrite_rejects_externally_created_table(namespace, table):
    df = table("a string, p int", ("a", 1), ("b", 2))
    df.write.partitionBy("p").saveAsTable(namespace.identifier("t"))
    with pytest.raises(ValueError, match="not created to be replaced by p"):
        namespace.replace_partitions("t", df.filter("p = 2"), "p")
    assert namespace.read("t").count() == 2


def test_other_formats_are_delegated_to_the_catalog(spark, namespace, table):
    json_namespace = Namespace(spark, namespace.name, table_format="json")
    json_namespace.replace("t", table("old int", 1))
    json_namespace.replace("t", table("a int", 2), label="second")
    json_namespace.append("t", table("b string", "x"))
    assert (
        collect_sorted_rows(json_namespace.read("t")) == [(None, "x"), (2, None)]
        and json_namespace.label("t") == "second"
    )
    for rows in ([("a", 1), ("b", 2)], [("B", 2)]):
        json_namespace.replace_partitions("split", table("a string, p int", *rows), "p")
    assert collect_sorted_rows(json_namespace.read("split")) == [("B", 2), ("a", 1)]


def test_missing_tables_and_unsafe_names_raise(namespace, table):
    with pytest.raises(MissingTableError, match="payments"):
        namespace.read("payments")
    with pytest.raises(ValueError, match="letters"):
        namespace.replace("../t", table("a int", 1))


def test_selected_restores_current_database_on_exit(spark, namespace, table):
    namespace.replace("t", table("a int", 1))
    with Namespace(spark, f"spark_catalog.{namespace.name}").selected():
        assert spark.table("t").count() == 1
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_committed_tables_are_recovered_without_a_metastore(
    spark, table, tmp_path, table_format
):
    location = str(tmp_path / "a folder")
    original = Namespace.open(spark, f"first_{table_format}", location, table_format)
    original.replace("plain", table("a int", 1))
    original.replace("plain", table("a int", 2), label="second")
    original.append("plain", table("b string", "x"))
    original.replace("empty", table("a int"))
    original.replace_partitions("split", table("a int, p int", (1, 7)), "p")
    original.replace_partitions("unfilled", table("a int, p date"), "p")
    table("a int", 9).write.save(
        f"{get_versions_directory(location, 'plain')}/v9_stopped", table_format
    )

    reopened = Namespace.open(spark, f"second_{table_format}", location, table_format)
    assert collect_sorted_rows(reopened.read("plain").select("a", "b")) == [
        (None, "x"),
        (2, None),
    ]
    assert reopened.read("empty").isEmpty() and reopened.label("plain") == "second"
    assert reopened.read("unfilled").dtypes == [("a", "int"), ("p", "date")]
    assert reopened.read("unfilled").isEmpty()
    reopened.replace_partitions("split", table("a int, p int", (2, 8)), "p")
    assert collect_sorted_rows(reopened.read("split")) == [(1, 7), (2, 8)]


def test_materialized_rows_are_stable_and_stored_in_shared_directory(spark):
    df = materialize(
        spark.range(5).selectExpr("reflect('java.lang.Math', 'random') AS draw")
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(df)
    shared_dir = urlparse(get_shared_directory(spark)).path
    assert all(urlparse(file).path.startswith(shared_dir) for file in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, materialize, [spark.range(1)])
        assert input_files_exist(scoped_df)
    assert (
        input_files_exist(unscoped_df)
        and not input_files_exist(scoped_df)
        and input_files_exist(materialize(spark.range(1)))
    )


def test_shared_directory_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert get_shared_directory(session) == str(tmp_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_directory_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_directory(session)


def test_existing_directory_cannot_be_marked_temporary(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_directory(spark, str(tmp_path), temporary=True)
