"""Metadata for a fault injection attempt, persisted before any other output is written."""

import json
import time
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Self

from tableproof.operators.injection.manifest import Run
from tableproof.sources import files
from tableproof.sources.namespace import Namespace


@dataclass(frozen=True)
class Attempt:
    """An injection attempt and its plan. Run IDs can be reused, so they do not identify a plan."""

    run_id: str
    injected_at: str
    # Serialized tables, defects and resolved target keys, which implicitly capture the seed.
    plan: str
    # Number of manifest rows with this run ID and timestamp before the attempt started.
    earlier_rows: int
    attempt_id: str = field(
        default_factory=lambda: f"{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    )

    @property
    def run(self) -> Run:
        """The run ID and timestamp written to this attempt's manifest rows."""
        return Run(self.run_id, datetime.fromisoformat(self.injected_at))

    def store(self, namespace: Namespace) -> None:
        """Persist this attempt as the latest in the namespace."""
        path = f"{_folder(namespace)}/{self.attempt_id}.json"
        files.write_text_atomic(namespace.spark, path, json.dumps(asdict(self)))

    @classmethod
    def latest(cls, namespace: Namespace) -> Self | None:
        """Load the most recently started attempt in the namespace, if any."""
        paths = files.find(namespace.spark, f"{_folder(namespace)}/*.json")
        return (
            cls(**json.loads(files.read_text(namespace.spark, paths[-1])))
            if paths
            else None
        )


def _folder(namespace: Namespace) -> str:
    return f"{namespace.location}/tableproof.attempts"
