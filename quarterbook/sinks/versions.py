"""Versioned outputs that can be overwritten without exposing duplicate or partial data.

Overwriting a folder in place leaves nothing readable if the job fails midway. Each write therefore goes to a new
`version=...` folder under `_drafts` and is committed by adding an empty marker file. The versions it replaces are then
moved to `_superseded`, and the new version to the output folder. Spark, Hive and Arrow ignore names that start with an
underscore, so reading the output folder directly returns the current rows.

The library's own readers resolve versions by commit marker, regardless of location. A failure between the two moves
does not affect them, and the next write completes the moves. Each output supports only one writer at a time.
"""

import re

from pyspark.sql import DataFrameWriter, SparkSession

from quarterbook import storage
from quarterbook.errors import MissingInputError

PUBLISHED_MARKER = "_PUBLISHED"

# Number of superseded versions to retain, among those written by this application. If unset, all are retained.
RETENTION_SETTING = "spark.quarterbook.supersededVersions"

_VERSION_NAME_PATTERN = re.compile(r"version=([0-9]{8})-(full|changes)")

# Versions written by this process, as (output root, version name). Only these are eligible for deletion.
_written_here: set[tuple[str, str]] = set()


class VersionedFolder:
    """A versioned output. A `full` version supersedes all earlier ones; a `changes` version is a delta on top."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._drafts = f"{root}/_drafts"
        self._superseded = f"{root}/_superseded"

    def write_draft(self, writer: DataFrameWriter, *, full: bool = True) -> str:
        """Write the next version and return its path. It is not visible to readers until published."""
        versions = self._versions(self._superseded, self._drafts, self.root)
        next_version = (
            int(_VERSION_NAME_PATTERN.fullmatch(max(versions))[1]) + 1
            if versions
            else 1
        )
        name = f"version={next_version:08d}-{'full' if full else 'changes'}"
        writer.save(f"{self._drafts}/{name}", mode="errorifexists")
        _written_here.add((self.root, name))
        return f"{self._drafts}/{name}"

    def publish(self, draft_path: str) -> None:
        """Commit the draft. This invalidates DataFrames read from the versions it replaces."""
        storage.touch(self.spark, f"{draft_path}/{PUBLISHED_MARKER}")
        live_versions = self._live()
        for name, folder in self._versions(self._drafts, self.root).items():
            if name not in live_versions and name < max(live_versions):
                storage.move_into(self.spark, folder, self._superseded)
        self._show(live_versions)
        self._apply_retention()

    def exists(self) -> bool:
        return bool(self._live())

    def live_versions(self) -> list[str]:
        """Return the paths of the current snapshot: the latest published full version, then any later deltas."""
        versions = self._live()
        if not versions:
            raise MissingInputError(f"nothing has been published in {self.root}")
        return list(versions.values())

    def superseded_versions(self) -> list[str]:
        """Return the paths of replaced versions and abandoned drafts, oldest first. These are no longer read."""
        return list(self._versions(self._superseded).values())

    def _show(self, live_versions: dict[str, str]) -> None:
        """Move the live versions to the output root so that direct reads include them."""
        for name, folder in live_versions.items():
            if folder != f"{self.root}/{name}":
                storage.move_into(self.spark, folder, self.root)

    def _apply_retention(self) -> None:
        if (
            retention_count := self.spark.conf.get(RETENTION_SETTING, None)
        ) is not None:
            owned_versions = [
                name
                for name in self._versions(self._superseded)
                if (self.root, name) in _written_here
            ]
            for name in owned_versions[
                : max(len(owned_versions) - int(retention_count), 0)
            ]:
                storage.remove_owned_folder(self.spark, f"{self._superseded}/{name}")

    def _versions(self, *base_paths: str) -> dict[str, str]:
        """Map the name of each version under `base_paths` to its path, oldest first."""
        entries = (
            (name, base)
            for base in base_paths
            for name in storage.list_names(self.spark, base, "version=")
        )
        return {
            name: f"{base}/{name}"
            for name, base in sorted(entries)
            if _VERSION_NAME_PATTERN.fullmatch(name)
        }

    def _live(self) -> dict[str, str]:
        live_versions = {}
        for name, folder in reversed(self._versions(self._drafts, self.root).items()):
            if storage.exists(self.spark, f"{folder}/{PUBLISHED_MARKER}"):
                live_versions = {name: folder, **live_versions}
                if name.endswith("full"):
                    break
        return live_versions
