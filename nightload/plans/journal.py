"""Checkpointing of completed steps, so that an interrupted load can resume."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from nightload.sources.files import Location
from nightload.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Stopped(Exception):
    """Raised when the load stops after the step named by ``stop_after``."""


class Timing(NamedTuple):
    """Wall-clock start and end times of a job or step."""

    name: str
    started: datetime
    finished: datetime

    @property
    def elapsed(self) -> timedelta:
        """The duration of the job or step."""
        return self.finished - self.started


def run_timed(name: str, action: Callable[[], None]) -> Timing:
    """Run ``action``, then log and return its start, end and elapsed time."""
    started = datetime.now(UTC)
    action()
    timing = Timing(name, started, datetime.now(UTC))
    logger.info("%s: started %s, finished %s, elapsed %s", *timing, timing.elapsed)
    return timing


class Journal:
    """Stores one checkpoint file with timings per completed step, under ``_journal/<name>`` in the warehouse.

    A step can be interrupted after it runs but before it is checkpointed, so steps must be idempotent.
    ``stop_after`` names a step to stop at exactly that point, to pause a load or test a restart.
    """

    def __init__(self, warehouse: Warehouse, name: str, stop_after: str | None = None):
        self._folder = Location(warehouse.spark, f"{warehouse.path}/_journal/{name}")
        self._stop_after = stop_after

    def finished(self) -> set[str]:
        """Return the names of the checkpointed steps."""
        return {filename.removesuffix(".json") for filename in self._folder.names()}

    def step(self, name: str, action: Callable[[], None]) -> None:
        """Run a step and write its checkpoint, skipping the step if the checkpoint already exists."""
        checkpoint_file = self._folder / f"{name}.json"
        if checkpoint_file.exists():
            logger.info("%s: already finished", name)
            return
        timing = run_timed(name, action)
        if name == self._stop_after:
            raise Stopped(name)
        checkpoint_file.create_json(
            {
                "started": timing.started.isoformat(),
                "finished": timing.finished.isoformat(),
                "elapsed_seconds": timing.elapsed.total_seconds(),
            }
        )
