"""A commit log with optimistic concurrency control: each version can be published only once."""

import json
import logging
import random
import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from candleflow.sources import files

# Maximum attempts per update, and the maximum backoff after the first failure.
MAX_COMMIT_ATTEMPTS = 5
PAUSE_SECONDS = 1.0

_VERSION_FILE_PATTERN = re.compile(r"(\d+)\.json")
_Result = TypeVar("_Result")


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one read its base version. It is safe to retry."""


def retried(update: Callable[[], _Result]) -> _Result:
    """Run ``update``, retrying on write conflicts. It must reload its base version on each call.

    Uses exponential backoff with jitter so that competing writers do not retry in lockstep.
    Conflicts are logged and retried; a conflict on the last of ``MAX_COMMIT_ATTEMPTS`` is raised.
    """
    for attempt in range(MAX_COMMIT_ATTEMPTS - 1):
        try:
            return update()
        except ConcurrentWriteError as conflict:
            logging.getLogger(__name__).warning("%s; starting over", conflict)
            time.sleep(random.uniform(0, PAUSE_SECONDS * 2**attempt))
    return update()


@dataclass(frozen=True)
class CommitLog:
    """A log of small, immutable JSON commit files, numbered from 1."""

    folder: str

    def uri(self, number: int) -> str:
        """Return the URI of a version's commit file."""
        return f"{self.folder}/{number:010}.json"

    def read(self, number: int) -> dict:
        """Read the content of a version's commit file."""
        return json.loads(files.read_bytes(self.uri(number)))

    def publish(self, number: int, content: dict) -> None:
        """Commit a version, or raise :class:`ConcurrentWriteError` if it already exists."""
        try:
            files.create_new(self.uri(number), json.dumps(content).encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another writer has taken {self.uri(number)}"
            ) from error

    def times(self) -> dict[int, datetime]:
        """Return the commit time of each retained version."""
        matches = (
            (_VERSION_FILE_PATTERN.fullmatch(info.base_name), info)
            for info in files.entries(self.folder)
        )
        return {int(match[1]): info.mtime for match, info in matches if match}

    def last_from(self, known: int = 0) -> int:
        """Find the latest version number without listing the directory.

        Assumes no version from ``known`` onward has been deleted. Uses exponential search, which
        takes a single request when there are no new commits.
        """
        step = 1
        while files.get_file_info(self.uri(known + step)):
            known, step = known + step, 2 * step
        while step := step // 2:
            if files.get_file_info(self.uri(known + step)):
                known += step
        return known
