"""Claims on days, so that runs that overlap load each day once.

A claim is an empty file in a folder of its own for each day.  A run creates its
file, waits until the file system's clock has moved on, and lists the folder: the
oldest claim that has not lapsed wins.  Every run sees the same files and times, so
all agree on the winner; nothing but a shared file system that lists new files at
once is needed.  A run that dies leaves its claims behind until they lapse.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from daytide.sources.files import list_times, remove_file, touch

#: How long a claim holds if its run never gives it back: longer than any load takes.
LEASE_SECONDS = 6 * 3600
#: File systems may keep times in whole milliseconds.
CLOCK_STEP = 0.02


class Claims:
    """The claims of one run in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, lease: float = LEASE_SECONDS) -> None:
        self.spark, self.folder, self.lease = spark, folder, lease
        self.token = uuid.uuid4().hex
        self._made: dict[str, str] = {}

    def take(self, names: Iterable[str]) -> set[str]:
        """Claim each of ``names``; returns those won.  Claims already held stay held."""
        wanted = set(names)
        for name in wanted.difference(self._made):
            # The name of the file tells other runs how long the claim holds.
            path = f"{self.folder}/{name}/{self.token}_{int(1000 * self.lease)}"
            touch(self.spark, path)
            self._made[name] = path
        time.sleep(CLOCK_STEP)
        won = {name for name in wanted if self._holds(name)}
        self.give_back(wanted - won)
        return won

    def _holds(self, name: str) -> bool:
        found = list_times(self.spark, f"{self.folder}/{name}")
        own = self._made[name].rsplit("/", 1)[1]
        # The own file's time stands for now: it comes from the same clock as the others.
        now = found.get(own)
        if now is None:
            return False
        live = [(made, file) for file, made in found.items() if file == own or made + int(file.rsplit("_", 1)[1]) > now]
        return min(live)[1] == own

    def give_back(self, names: Iterable[str] | None = None) -> None:
        """Remove this run's claims on ``names``, by default on all."""
        for name in list(self._made) if names is None else names:
            remove_file(self.spark, self._made.pop(name))
