"""Releases of a stored table.

A job writes new data to fresh folders, then commits one small file that names
all folders of the table.  Readers follow the newest such file, so they see a
run whole or not at all, and a run that dies leaves the table as it was.  The
file is put in place by a rename that fails when another run was faster.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lifeline.sources import storage


class Releases:
    """The releases of the table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _numbers(self) -> list[int]:
        names = storage.list_files(self.spark, f"{self.root}/releases")
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def latest(self) -> dict[str, Any]:
        """What the newest release says; empty before the first one.  ``run``
        is its number."""
        numbers = self._numbers()
        if not numbers:
            return {}
        return json.loads(storage.read_text(self.spark, f"{self.root}/releases/{numbers[-1]:08d}.json"))

    def write(self, data: DataFrame, name: str) -> str:
        """Write ``data`` to a fresh folder, unseen until a release names it."""
        folder = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        data.write.parquet(folder)
        return folder

    def commit(self, after: dict[str, Any], **content: Any) -> dict[str, Any]:
        """Release ``content`` as the successor of ``after``."""
        release = {"run": after.get("run", 0) + 1} | content
        storage.write_new_text(self.spark, f"{self.root}/releases/{release['run']:08d}.json", json.dumps(release))
        return release
