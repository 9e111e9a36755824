"""A durable log of completed steps, which lets a job be restarted or replayed safely."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderlake.sources import filesystem


@dataclass(frozen=True)
class Journal:
    """Tracks progress with one marker file per completed step. Markers are empty, so writing one is atomic."""

    spark: SparkSession
    folder: str

    def __contains__(self, step: str | int) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{step}")

    def __iter__(self) -> Iterator[str]:
        return filesystem.list_child_names(self.spark, self.folder)

    def record(self, step: str | int) -> None:
        """Mark a step as completed. Call this only after all of the step's writes are committed."""
        filesystem.touch(self.spark, f"{self.folder}/{step}")

    def numbers(self) -> list[int]:
        """Return the numeric entries (steps and nested journals) in ascending order."""
        return sorted(int(name) for name in self if name.removeprefix("-").isdigit())

    def last_number(self) -> int:
        """Return the last entry in the sequence 1, 2, 3, ..., or 0 if none. Uses binary search to avoid a listing."""
        upper_bound = 1
        while upper_bound in self:
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: number not in self
        )

    def begin_chapter(self) -> int:
        """Start a nested journal for a new job run and return its sequence number."""
        run_no = self.last_number() + 1
        self.chapter(run_no).record("started")
        return run_no

    def chapter(self, name: str | int) -> Journal:
        """Return the nested journal with the given name."""
        return Journal(self.spark, f"{self.folder}/{name}")
