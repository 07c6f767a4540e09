"""YAML settings for a data quality drill."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Self

import yaml

from tableproof.shop import DEFAULT_SEED
from tableproof.sources.generators import RowCounts
from tableproof.sources.namespace import WRITE_MODES


@dataclass(frozen=True)
class Settings:
    """Storage, table size and defect injection settings for a drill.

    `write_mode` applies to the clean tables and `manifest_mode` to the manifest. Corrupted copies
    and profiles are always overwritten.
    """

    namespace: str
    row_counts: RowCounts
    location: str | None = None
    table_format: str = "parquet"
    write_mode: str = "overwrite"
    manifest_mode: str = "append"
    seed: int = DEFAULT_SEED
    run_id: str = "run_001"

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, bool) or not isinstance(value, field.type):
                raise ValueError(f"setting {field.name} has the wrong type: {value!r}")
            if field.name.endswith("_mode") and value not in WRITE_MODES:
                raise ValueError(
                    f"{field.name} must be one of {WRITE_MODES}, not {value!r}"
                )

    @classmethod
    def from_yaml(cls, text: str) -> Self:
        """Parse settings from YAML, raising an error for unknown or missing required keys."""
        try:
            config = yaml.safe_load(text)
        except yaml.YAMLError as error:
            raise ValueError(f"settings are not valid YAML: {error}") from error
        if not isinstance(config, Mapping) or "namespace" not in config:
            raise ValueError("settings must name a namespace")
        if unknown_keys := config.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"unknown settings: {', '.join(sorted(map(str, unknown_keys)))}"
            )
        raw_counts = config.get("row_counts")
        row_counts = RowCounts.from_mapping(
            raw_counts if isinstance(raw_counts, Mapping) else {}
        )
        return cls(**{**config, "row_counts": row_counts})

    def to_yaml(self) -> str:
        """Serialize the settings to YAML."""
        return yaml.safe_dump(asdict(self), sort_keys=False)
