"""Read and write access to the tables in a catalog schema."""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableproof.errors import MissingTableError
from tableproof.functions.expressions import literal, quoted
from tableproof.session import run_concurrently
from tableproof.sources import files
from tableproof.sources.scratch import materialize, generate_unique_path
from tableproof.sources.values import create_local_dataframe
from tableproof.sources.versions import (
    TableDefinition,
    list_committed_versions,
    get_versions_directory,
)

_log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append", "ignore", "error")

# Plain file formats. All other formats are assumed to support atomic overwrites.
FILE_FORMATS = ("parquet", "orc")

_PROPERTY_PREFIX = "tableproof."
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


class Namespace:
    """A catalog schema, named `schema` or `catalog.schema`.

    A file-based table is overwritten by writing a new version directory and then updating its
    catalog location. Readers therefore never see a partial write, an interrupted job leaves
    the previous version intact, and a query can overwrite a table it reads. A `Namespace`
    retains the last two versions it wrote. It never deletes versions from other runs;
    `superseded_folders` lists those for external cleanup. A managed table created elsewhere
    can also be overwritten, in which case its catalog deletes the old files.
    """

    def __init__(
        self, spark: SparkSession, name: str, table_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.name = name
        self.table_format = table_format
        self._schema = ".".join(map(quoted, name.split(".")))
        self._versions: dict[str, files.VersionDirectoryManager] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> Self:
        """Open the namespace, creating the schema if it does not exist.

        A session without a metastore starts with an empty catalog, so in that case tables
        that previous sessions committed at the schema's location are registered again.
        """
        namespace = cls(spark, name, table_format)
        location_clause = f"LOCATION {literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace._schema} {location_clause}")
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            namespace._register_finished_tables()
        _log.info("namespace %s is at %s", name, namespace.location)
        return namespace

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty, uniquely named schema in the cluster's shared directory."""
        location = generate_unique_path(spark, prefix)
        return cls.open(spark, location.rpartition("/")[2], location)

    @cached_property
    def location(self) -> str:
        """The root directory for the schema's tables."""
        return self.spark.catalog.getDatabase(self._schema).locationUri.rstrip("/")

    def identifier(self, table: str) -> str:
        """Return the qualified table name, quoted for SQL."""
        if not re.fullmatch(r"\w+", table, re.ASCII):
            raise ValueError(
                f"table names hold only letters, digits and underscores: {table!r}"
            )
        return f"{self._schema}.{quoted(table)}"

    @contextmanager
    def selected(self) -> Iterator[Self]:
        """Temporarily set this namespace as the session's current catalog and schema."""
        catalog = self.spark.catalog
        previous_namespace = (
            f"{quoted(catalog.currentCatalog())}.{catalog.currentDatabase()}"
        )
        self.spark.sql(f"USE {self._schema}")
        try:
            yield self
        finally:
            self.spark.sql(f"USE {previous_namespace}")

    def has(self, table: str) -> bool:
        """Return whether a committed table with this name exists."""
        return self.spark.catalog.tableExists(self.identifier(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, raising `MissingTableError` if it does not exist."""
        if not self.has(table):
            raise MissingTableError(f"table {table} is missing from {self.name}")
        return self.spark.table(self.identifier(table))

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables and return DataFrames keyed by table name, in input order."""
        return {table: self.read(table) for table in tables}

    def follow(self, table: str) -> DataFrame:
        """Stream an append-only table, raising `MissingTableError` if it does not exist."""
        self.read(table)
        return self.spark.readStream.table(self.identifier(table))

    def label(self, table: str) -> str | None:
        """Return the label from the last overwrite, or None if the table or label is missing."""
        return self._properties(table).get("label") or None

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} USING parquet LOCATION {literal(path)}"
        )

    def check_mode(self, table: str, mode: str) -> None:
        """Fail fast if `write` would reject this write mode for the table."""
        if mode not in WRITE_MODES:
            raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
        if mode == "error" and self.has(table):
            raise FileExistsError(f"table {table} already exists in {self.name}")

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write `df` to a table. `mode` has the same semantics as in `DataFrameWriter`."""
        self.check_mode(table, mode)
        if mode == "overwrite" or not self.has(table):
            self.replace(table, df)
        elif mode == "append":
            self.append(table, df)

    def write_all(
        self, tables: Mapping[str, DataFrame], mode: str = "overwrite"
    ) -> None:
        """Write tables concurrently. Each write commits independently."""
        run_concurrently(
            self.spark, lambda table: self.write(table, tables[table], mode), tables
        )

    def replace(self, table: str, df: DataFrame, label: str = "") -> None:
        """Overwrite a table's data and schema. `label` records which run wrote it."""
        identifier = self.identifier(table)
        if self.table_format in FILE_FORMATS:
            self._store_version(
                table, df, TableDefinition(df.schema, self.table_format, "", label)
            )
        else:
            writer = df.write.format(self.table_format).option(
                "overwriteSchema", "true"
            )
            writer.saveAsTable(identifier, mode="overwrite")
            self._set_properties(table, label=label)
        _log.info("stored %s.%s", self.name, table)

    def replace_keeping(
        self, table: str, df: DataFrame, hidden_columns: Sequence[str]
    ) -> DataFrame:
        """Overwrite a table, excluding `hidden_columns`, and return a DataFrame that includes them.

        For file formats, hidden columns are stored in the files but omitted from the table schema,
        so the data is written only once. The result is readable while this version is retained.
        """
        if self.table_format not in FILE_FORMATS:
            df = materialize(df)
            self.replace(table, df.drop(*hidden_columns))
            return df
        definition = TableDefinition(df.drop(*hidden_columns).schema, self.table_format)
        version_dir = self._store_version(table, df, definition)
        return self.spark.read.load(version_dir, self.table_format, df.schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows with schema evolution, matching columns by name.

        New columns are added to the table, and columns missing from `df` are filled with nulls.
        Existing rows are rewritten only when a column requires type widening.
        """
        if not self.has(table):
            self.replace(table, df)
            return
        existing_df = self.read(table)
        combined_df = existing_df.unionByName(df, allowMissingColumns=True)
        existing_column_count = len(existing_df.columns)
        if combined_df.dtypes[:existing_column_count] != existing_df.dtypes:
            self.replace(table, combined_df)
            return
        aligned_df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
        if new_fields := combined_df.schema.fields[existing_column_count:]:
            columns_ddl = StructType(new_fields).toNullable().toDDL()
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} ADD COLUMNS ({columns_ddl})"
            )
            if version_dir := self._properties(table).get("folder"):
                definition = TableDefinition.load(self.spark, version_dir)
                replace(definition, schema=combined_df.schema).store(
                    self.spark, version_dir
                )
        aligned_df.write.insertInto(self.identifier(table))
        self.spark.catalog.refreshTable(self.identifier(table))
        _log.info("appended to %s.%s", self.name, table)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark stages the new files and moves them into place on commit, so the write is
        idempotent and a partition is not visible until it is complete.
        """
        if not self.has(table):
            self._create_partitioned(table, df, partition_column)
            return
        # Spark takes the overwrite mode from the table, and the default would truncate the table.
        if self._properties(table).get("partitioned_by") != partition_column:
            raise ValueError(
                f"table {table} was not created to be replaced by {partition_column}"
            )
        aligned_df = df.select(*map(quoted, self.read(table).columns))
        aligned_df.write.options(**_DYNAMIC_OVERWRITE_OPTIONS).insertInto(
            self.identifier(table), overwrite=True
        )
        self.spark.catalog.refreshTable(self.identifier(table))

    def empty_partition(self, table: str, partition_column: str, value: object) -> None:
        """Truncate a partition by overwriting it with an empty DataFrame."""
        empty_df = create_local_dataframe(
            self.spark, [], self.read(table).drop(partition_column).schema
        )
        partition_spec = f"PARTITION ({quoted(partition_column)} = {literal(value)})"
        self.spark.sql(
            f"INSERT OVERWRITE {self.identifier(table)} {partition_spec} SELECT * FROM {{nothing}}",
            nothing=empty_df,
        )

    def superseded_folders(self) -> list[str]:
        """List all committed version directories except the latest for each table."""
        versions_by_table = list_committed_versions(self.spark, self.location)
        return [
            path
            for version_dirs in versions_by_table.values()
            for path in version_dirs[:-1]
        ]

    def _properties(self, table: str) -> dict[str, str]:
        """Return the `tableproof.` properties without their prefix, or {} if the table is missing."""
        if not self.has(table):
            return {}
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.identifier(table)}"
        ).collect()
        properties = [
            (key, value)
            for key, value in property_rows
            if key.startswith(_PROPERTY_PREFIX)
        ]
        return {key.removeprefix(_PROPERTY_PREFIX): value for key, value in properties}

    def _set_properties(self, table: str, **properties: str) -> None:
        properties_sql = _format_properties(properties, _PROPERTY_PREFIX)
        self.spark.sql(
            f"ALTER TABLE {self.identifier(table)} SET TBLPROPERTIES ({properties_sql})"
        )

    def _store_version(
        self, table: str, df: DataFrame, definition: TableDefinition
    ) -> str:
        """Write a new version directory, point the table at it, and return its path."""
        identifier = self.identifier(table)
        versions_root = get_versions_directory(self.location, table)
        is_versioned = "folder" in self._properties(table)
        if not is_versioned and self.has(table):
            self._require_apart(table, versions_root)
        version_manager = files.VersionDirectoryManager(
            self.spark, versions_root, keep=2
        )
        with self._versions.setdefault(table, version_manager).new() as version_dir:
            partition_column = definition.partition_column or None
            df.write.save(version_dir, self.table_format, partitionBy=partition_column)
            definition.store(self.spark, version_dir)
            if is_versioned and self._is_defined_as(table, definition):
                self.spark.sql(
                    f"ALTER TABLE {identifier} SET LOCATION {literal(version_dir)}"
                )
                self._set_properties(table, folder=version_dir, label=definition.label)
                self.spark.catalog.refreshTable(identifier)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
                # Reload the definition to verify that DROP TABLE did not delete the new files.
                self._register(
                    table, version_dir, TableDefinition.load(self.spark, version_dir)
                )
        return version_dir

    def _require_apart(self, table: str, path: str) -> None:
        """Reject a path within the existing table's location, where DROP TABLE could delete it."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier(table)}"
        ).collect()
        location = {row.col_name: row.data_type for row in metadata_rows}.get(
            "Location"
        )
        if location and f"{unquote(path)}/".startswith(
            f"{unquote(location).rstrip('/')}/"
        ):
            raise ValueError(
                f"table {table} cannot be replaced: its own folder holds {path}"
            )

    def _is_defined_as(self, table: str, definition: TableDefinition) -> bool:
        properties = self._properties(table)
        current_schema = self.read(table).schema.simpleString()
        return (properties["format"], properties["partitioned_by"], current_schema) == (
            definition.table_format,
            definition.partition_column,
            definition.schema.simpleString(),
        )

    def _create_partitioned(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        if self.table_format in FILE_FORMATS:
            self._store_version(
                table,
                df,
                TableDefinition(df.schema, self.table_format, partition_column),
            )
        else:
            writer = df.write.format(self.table_format).partitionBy(partition_column)
            writer.saveAsTable(self.identifier(table), **_DYNAMIC_OVERWRITE_OPTIONS)
            self._set_properties(table, partitioned_by=partition_column)

    def _register(
        self, table: str, version_dir: str, definition: TableDefinition
    ) -> None:
        identifier = self.identifier(table)
        partition_column = definition.partition_column
        properties = {
            "folder": version_dir,
            "format": definition.table_format,
            "label": definition.label,
            "partitioned_by": partition_column,
        }
        clauses = [
            f"USING {definition.table_format} LOCATION {literal(version_dir)}",
            f"TBLPROPERTIES ({_format_properties(properties, _PROPERTY_PREFIX)})",
        ]
        if partition_column:
            clauses.append(
                f"PARTITIONED BY ({quoted(partition_column)}) OPTIONS ({_format_properties(_DYNAMIC_OVERWRITE_OPTIONS)})"
            )
        columns_ddl = definition.schema.toNullable().toDDL()
        self.spark.sql(f"CREATE TABLE {identifier} ({columns_ddl}) {' '.join(clauses)}")
        if partition_column:
            self.spark.catalog.recoverPartitions(identifier)

    def _register_finished_tables(self) -> None:
        for table, (*_, latest_dir) in list_committed_versions(
            self.spark, self.location
        ).items():
            if not self.has(table):
                self._register(
                    table, latest_dir, TableDefinition.load(self.spark, latest_dir)
                )


def _format_properties(properties: Mapping[str, str], prefix: str = "") -> str:
    return ", ".join(
        f"{literal(prefix + key)} = {literal(value)}"
        for key, value in properties.items()
    )
