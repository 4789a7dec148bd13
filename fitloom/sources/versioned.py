"""Versioned, write-once outputs, so that a step retried after a crash neither loses nor duplicates data."""

import io
import uuid
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.operators.joins import upsert
from fitloom.operators.ordering import desc, first_per_group
from fitloom.runtime.storage import list_names, pin, read_bytes, write_bytes


class VersionedTableStore:
    """Versioned Parquet tables in one folder. A version is committed once its marker file exists."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _paths(self) -> dict[int, str]:
        markers = [
            name
            for name in list_names(self.spark, f"{self.folder}/complete")
            if name[0].isdigit()
        ]
        return {
            int(name.partition("-")[0]): f"{self.folder}/{name}" for name in markers
        }

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(self._paths())

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        if version not in self._paths():
            name = f"{version:012d}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self.folder}/{name}")
            write_bytes(self.spark, f"{self.folder}/complete/{name}", b"")

    def read(self, versions: Iterable[int] | None = None) -> DataFrame | None:
        """Read the given versions (default: all). Returns ``None`` if there are no versions."""
        paths = self._paths()
        selected_paths = [
            paths[version] for version in (paths if versions is None else versions)
        ]
        return self.spark.read.parquet(*selected_paths) if selected_paths else None

    def latest(self) -> DataFrame | None:
        """Read the version with the highest number."""
        return self.read(self.numbers()[-1:])


class UpsertTable:
    """A merge-on-read table that supports upserts by key.

    An upsert writes only its delta, and reads keep the latest row per key. Every ``rewrite_every``-th upsert compacts
    the whole table, which bounds how much a read must merge; do not change that interval for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str | Sequence[str],
        rewrite_every: int = 32,
    ):
        self._versions = VersionedTableStore(spark, folder)
        self._key = key
        self._rewrite_every = rewrite_every

    def upsert(self, version: int, df: DataFrame) -> bool:
        """Apply change batch ``version``, which must have unique keys. Returns ``False`` if it was already applied."""
        applied_versions = self._versions.numbers()
        if version in applied_versions:
            return False
        if applied_versions and version < applied_versions[-1]:
            raise ValueError(
                f"Change batch {version} comes before batch {applied_versions[-1]}, which is already applied."
            )
        if applied_versions and len(applied_versions) % self._rewrite_every == 0:
            df = upsert(self.read(), pin(df), self._key)
        self._versions.write(
            version, df.withColumn("_version", lit(version).cast("long"))
        )
        return True

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or ``None`` before the first upsert."""
        applied_versions = self._versions.numbers()
        if not applied_versions:
            return None
        active_versions = applied_versions[
            (len(applied_versions) - 1) // self._rewrite_every * self._rewrite_every :
        ]
        df = self._versions.read(active_versions)
        return (
            first_per_group(df, self._key, desc("_version"), 1)
            if active_versions[1:]
            else df
        ).drop("_version")


class ModelStateStore:
    """Versioned model state in one folder. Each version is a set of named arrays small enough to fit in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def numbers(self) -> list[int]:
        """Return the saved version numbers in ascending order."""
        return [
            int(name.removesuffix(".npz"))
            for name in list_names(self.spark, self.folder)
            if name.endswith(".npz")
        ]

    def save(self, version: int, arrays: dict) -> None:
        """Save the arrays as a new version."""
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        write_bytes(self.spark, f"{self.folder}/{version:012d}.npz", buffer.getvalue())

    def latest(self) -> dict[str, np.ndarray] | None:
        """Load the arrays of the highest version. Returns ``None`` if none were saved."""
        versions = self.numbers()
        if not versions:
            return None
        content = read_bytes(self.spark, f"{self.folder}/{versions[-1]:012d}.npz")
        return dict(np.load(io.BytesIO(content), allow_pickle=False))
