"""Versioned outputs with atomic commits.

A job writes to a new, unreferenced folder, then commits a small JSON record that points to it. A
job that fails before the commit has no effect on readers. Only one writer at a time is supported.
"""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from reelwise.sources.files import (
    count_sequential_paths,
    list_names,
    write_text_atomically,
    read_text,
)


@dataclass(frozen=True)
class Version:
    """A committed version: its data folders and the metadata (`facts`) recorded by its writer."""

    number: int
    folders: list[str]
    facts: dict[str, Any]


@dataclass(frozen=True)
class Versions:
    """Manages the commit log and data folders of the output at `path`."""

    spark: SparkSession
    path: str

    def new_folder(self) -> str:
        """Return a unique data folder path, invisible to readers until it is committed."""
        return self.folder(uuid.uuid4().hex)

    def folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        number = count_sequential_paths(
            self.spark, lambda index: self._record_path(index + 1)
        )
        if not number:
            return None
        record = json.loads(read_text(self.spark, self._record_path(number)))
        folders = [self.folder(name) for name in record["folders"]]
        return Version(record["number"], folders, record["facts"])

    def current(self) -> Version:
        """Return the latest committed version, raising FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version

    def commit(
        self, base_version: Version | None, folders: list[str], **facts: Any
    ) -> Version:
        """Commit `folders` as the version after `base_version`; fail if it already exists."""
        number = base_version.number + 1 if base_version else 1
        folder_names = [folder.rpartition("/")[2] for folder in folders]
        write_text_atomically(
            self.spark,
            json.dumps(
                {"number": number, "folders": folder_names, "facts": facts}, indent=2
            ),
            draft=f"{self.path}/commits/_{uuid.uuid4().hex}",
            path=self._record_path(number),
        )
        return Version(number, folders, facts)

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and aborted runs, for a retention job to delete."""
        version = self.latest()
        all_folders = map(self.folder, list_names(self.spark, f"{self.path}/data"))
        return [
            folder
            for folder in all_folders
            if not version or folder not in version.folders
        ]

    def _record_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:010}.json"
