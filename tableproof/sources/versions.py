"""Directory layout and metadata for the table versions in a namespace.

    <schema>/tableproof.versions/<table>/v<time>_<random>/

A catalog stores a managed table in `<schema>/<table>` and deletes that directory on DROP TABLE.
Table names cannot contain a dot, so a catalog can never own or delete the versions directory.
"""

import json
import time
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tableproof.sources import files

_DEFINITION_FILE_GLOB = "_definition_*.json"


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table version. Writing it marks the version as committed."""

    schema: StructType
    table_format: str
    partition_column: str = ""
    label: str = ""

    def store(self, spark: SparkSession, version_dir: str) -> None:
        """Write the definition to the version directory, superseding any previous definition."""
        definition_json = json.dumps(vars(self) | {"schema": self.schema.jsonValue()})
        files.write_text_atomic(
            spark, f"{version_dir}/_definition_{time.time_ns()}.json", definition_json
        )

    @classmethod
    def load(cls, spark: SparkSession, version_dir: str) -> Self:
        """Load the latest definition of a committed version."""
        if not (
            definition_paths := files.find(
                spark, f"{version_dir}/{_DEFINITION_FILE_GLOB}"
            )
        ):
            raise FileNotFoundError(
                f"{version_dir} holds no finished version of a table"
            )
        fields = json.loads(files.read_text(spark, definition_paths[-1]))
        return cls(**fields | {"schema": StructType.fromJson(fields["schema"])})


def get_versions_directory(location: str, table: str) -> str:
    """Return the root directory for a table's versions."""
    return f"{location}/tableproof.versions/{table}"


def list_committed_versions(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """Return the committed version directories for each table, oldest first."""
    definition_paths = files.find(
        spark, f"{get_versions_directory(location, '*')}/v*/{_DEFINITION_FILE_GLOB}"
    )
    versions_by_table: dict[str, list[str]] = {}
    for version_dir in dict.fromkeys(
        path.rpartition("/")[0] for path in definition_paths
    ):
        versions_by_table.setdefault(version_dir.split("/")[-2], []).append(version_dir)
    return versions_by_table
