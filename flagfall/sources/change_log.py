"""Track which pickup days each table version changed, so that downstream outputs can be refreshed."""

import json
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import SparkSession

from flagfall.sources import filesystem


@dataclass(frozen=True)
class ChangeLog:
    """An append-only log of sequentially numbered changes, each recorded before and after it is applied.

    A change with no end entry is assumed to have affected every day listed in its begin entry.
    """

    spark: SparkSession
    folder: str

    def begin(self, days: Collection[date]) -> int:
        """Record the days that a change may affect and return its ID."""
        change_id = self._latest() + 1
        self._write(f"{change_id}.begun", days)
        return change_id

    def end(self, change_id: int, days: Collection[date]) -> None:
        """Record the days that a completed change affected."""
        self._write(f"{change_id}.ended", days)

    def claim(self, load_id: str) -> bool:
        """Register a load and return whether this is its first attempt."""
        name = f"{quote(load_id, safe='')}.load"
        is_first_attempt = not self._has(name)
        if is_first_attempt:
            self._write(name, [])
        return is_first_attempt

    def days_since(self, version: int, year: int) -> set[date]:
        """Return the days in ``year`` affected by changes after ``version``."""
        return {
            day
            for change_id in range(self._latest(), version, -1)
            for day in self._days(change_id, year)
        }

    def version(self, year: int) -> int:
        """Return the ID of the latest change that affected ``year``, or 0 if there is none."""
        return next(
            (
                change_id
                for change_id in range(self._latest(), 0, -1)
                if self._days(change_id, year)
            ),
            0,
        )

    def _latest(self) -> int:
        """Find the latest change ID by binary search, since streaming adds too many entries to list on every batch."""
        upper_bound = 1
        while self._has(f"{upper_bound}.begun"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda change_id: not self._has(f"{change_id}.begun"),
        )

    def _has(self, name: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{name}")

    def _days(self, change_id: int, year: int) -> list[date]:
        name = (
            f"{change_id}.ended"
            if self._has(f"{change_id}.ended")
            else f"{change_id}.begun"
        )
        days = map(
            date.fromisoformat,
            json.loads(filesystem.read_text(self.spark, f"{self.folder}/{name}")),
        )
        return [day for day in days if day.year == year]

    def _write(self, name: str, days: Collection[date]) -> None:
        filesystem.write_text_atomic(
            self.spark, self.folder, name, json.dumps(sorted(map(date.isoformat, days)))
        )
