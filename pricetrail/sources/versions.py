"""Atomic commits using versioned metadata files.

Spark's overwrite mode deletes the old files before writing the new ones, so a job that fails in
between leaves nothing to read. Instead, data is staged in a new subfolder and then committed by a
small numbered metadata file that lists the current subfolders. Readers see either the old version
or the new one, never a mix. Each folder supports only one writer at a time.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from pricetrail.errors import ConcurrentWriteError, MissingSourceError
from pricetrail.sources.files import Location

# Identifies the source of a write: a delivery number, a streaming batch ID, or a run name.
Batch = int | str

_DRAFT_NAME = re.compile(r"(\d{10})-[0-9a-f]{12}")
_NUMBERED_NAME = re.compile(r"(.*-)(0|[1-9][0-9]*)")


class BatchLog:
    """The batch IDs recorded in a version's metadata, oldest first.

    Consecutive IDs are stored as a range `[prefix, first, last]` to keep stream metadata bounded.
    """

    def __init__(self, metadata: dict):
        self._runs = [self._run(entry) for entry in metadata.get("batches", [])]

    @staticmethod
    def _run(batch: Batch | list) -> list | str:
        if isinstance(batch, int):
            return [None, batch, batch]
        if isinstance(batch, str) and (parts := _NUMBERED_NAME.fullmatch(batch)):
            return [parts[1], int(parts[2]), int(parts[2])]
        return batch

    def __contains__(self, batch: Batch | None) -> bool:
        if not isinstance(entry := self._run(batch), list):
            return entry in self._runs
        runs = (run for run in self._runs if isinstance(run, list))
        return any(
            prefix == entry[0] and first <= entry[1] <= last
            for prefix, first, last in runs
        )

    def __iter__(self) -> Iterator[Batch]:
        for run in self._runs:
            if isinstance(run, str):
                yield run
                continue
            prefix, first, last = run
            yield from (f"{prefix}{n}" if prefix else n for n in range(first, last + 1))

    def plus(self, batch: Batch | None) -> list:
        """Return the log entries with `batch` appended, for the next version's metadata."""
        match self._runs[-1:], self._run(batch):
            case [[prefix, first, last]], [new_prefix, n, _] if (new_prefix, n) == (
                prefix,
                last + 1,
            ):
                return [*self._runs[:-1], [prefix, first, n]]
        return self._runs if batch is None else [*self._runs, self._run(batch)]


def _version_metadata_file(spark: SparkSession, path: str, number: int) -> Location:
    return Location(spark, f"{path}/_versions/{number:010d}.json")


@dataclass(frozen=True)
class Version:
    """A committed version of a folder, with its metadata in `note`.

    Version 0 has empty metadata and means that nothing has been committed.
    """

    spark: SparkSession
    path: str
    number: int
    note: dict

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "Version":
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not _version_metadata_file(spark, path, number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        metadata = (
            json.loads(_version_metadata_file(spark, path, number).read_text())
            if number
            else {}
        )
        return cls(spark, path, number, metadata)

    @classmethod
    def required(cls, spark: SparkSession, path: str) -> "Version":
        version = cls.latest(spark, path)
        if not version.number:
            raise MissingSourceError(f"Nothing has been published at {path}.")
        return version

    def draft_name(self) -> str:
        """Generate a staging folder name for the next version that sorts after earlier versions."""
        return f"{self.number + 1:010d}-{uuid4().hex[:12]}"

    def publish_next(self, metadata: dict) -> "Version":
        if not _version_metadata_file(
            self.spark, self.path, self.number + 1
        ).create_text(json.dumps(metadata)):
            raise ConcurrentWriteError(
                f"{self.path} was changed by another job; run again."
            )
        return Version(self.spark, self.path, self.number + 1, metadata)


@contextmanager
def replacing(
    spark: SparkSession, path: str, batch: Batch | None = None
) -> Iterator[str]:
    """Yield a staging folder, and commit it as the new contents of `path` if the block succeeds."""
    version = Version.latest(spark, path)
    name = version.draft_name()
    yield f"{path}/{name}"
    version.publish_next({"folder": name, "batches": [] if batch is None else [batch]})


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the folder most recently committed at `path` by `replacing`."""
    return f"{path}/{Version.required(spark, path).note['folder']}"


def list_published_batches(spark: SparkSession, path: str) -> list[Batch]:
    """Return the batch IDs in the current version at `path`, oldest first."""
    return list(BatchLog(Version.latest(spark, path).note))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the subfolders at `path` that are neither current nor still being written.

    The library doesn't delete them because it can't tell whether they still have active readers.
    """
    version = Version.required(spark, path)
    metadata_json = json.dumps(version.note)
    matches = filter(None, map(_DRAFT_NAME.search, Location(spark, path).children()))
    return [
        f"{path}/{match.string}"
        for match in matches
        if match[0] not in metadata_json and int(match[1]) <= version.number
    ]
