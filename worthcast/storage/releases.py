"""Publish outputs as immutable, versioned releases.

Each run writes a new numbered folder (``v000001``, ``v000002`` and so on) and commits it with a ``_RELEASE.json``
marker file. Readers use the highest-numbered folder with a marker, so interrupted runs are never visible. No data is
moved or deleted; ``list_superseded_folders`` tells an operator what is safe to delete. The ``_LATEST`` file points
to where the search starts, so reads and writes do not slow down as releases accumulate.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from worthcast.errors import ConcurrentWriteError, NotPublishedError
from worthcast.storage import files

MARKER_FILE = "_RELEASE.json"
LATEST_FILE = "_LATEST"
# Metadata key listing the earlier releases whose files a release still references.
DEPENDENCIES_KEY = "builds_on"


@dataclass(frozen=True)
class Release:
    """A numbered folder under ``root``. ``notes`` is the metadata stored in its marker file."""

    root: str
    number: int
    notes: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The folder name under ``root``."""
        return f"v{self.number:06d}"

    def path(self, relative_path: str) -> str:
        """Return the full path of a file or folder in this release."""
        return f"{self.root}/{self.name}/{relative_path}"


@contextmanager
def publish(spark: SparkSession, root: str) -> Iterator[Release]:
    """Open a new release and commit it as the current one if the block exits without an error."""
    release = Release(root, _get_max_release_number(spark, root) + 1)
    if not files.create_if_absent(spark, release.path("_STARTED")):
        raise ConcurrentWriteError(f"another job is writing to {root}")
    files.overwrite_text(
        spark, f"{root}/{LATEST_FILE}", json.dumps({"number": release.number})
    )
    yield release
    if _get_max_release_number(spark, root) != release.number:
        raise ConcurrentWriteError(f"a later job has started writing to {root}")
    files.write_text(
        spark, release.path(MARKER_FILE), json.dumps(release.notes, indent=1)
    )


def find_release(spark: SparkSession, root: str) -> Release | None:
    """Return the latest committed release under ``root``, or ``None`` if there is none."""
    for number in range(_get_max_release_number(spark, root), 0, -1):
        marker_path = Release(root, number).path(MARKER_FILE)
        if files.exists(spark, marker_path):
            return Release(
                root, number, json.loads(files.read_text(spark, marker_path))
            )
    return None


def require_release(
    spark: SparkSession, root: str, output_label: str = "output"
) -> Release:
    """Return the latest committed release under ``root``, or raise ``NotPublishedError``."""
    release = find_release(spark, root)
    if release is None:
        raise NotPublishedError(f"there is no complete {output_label} in {root}")
    return release


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List older release folders under ``root``, including abandoned ones, that the current release does not use."""
    current = require_release(spark, root)
    older_names = [
        Release(root, number).name
        for number in sorted(_list_release_numbers(spark, root))
        if number < current.number
    ]
    return [
        f"{root}/{name}"
        for name in older_names
        if name not in current.notes.get(DEPENDENCIES_KEY, ())
    ]


def _get_max_release_number(spark: SparkSession, root: str) -> int:
    """Return the highest allocated release number, or 0.

    Falls back to listing ``root`` only if ``LATEST_FILE`` is missing, unreadable or stale.
    """
    if files.exists(spark, f"{root}/{LATEST_FILE}"):
        with suppress(ValueError, Py4JJavaError):
            number = json.loads(files.read_text(spark, f"{root}/{LATEST_FILE}"))[
                "number"
            ]
            release_exists, next_exists = (
                files.exists(spark, Release(root, number + offset).path(""))
                for offset in (0, 1)
            )
            if release_exists and not next_exists:
                return number
    return max(_list_release_numbers(spark, root), default=0)


def _list_release_numbers(spark: SparkSession, root: str) -> list[int]:
    return [
        int(name[1:])
        for name in files.list_names(spark, root)
        if re.fullmatch(r"v\d{6,}", name)
    ]
