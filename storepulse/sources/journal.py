"""A journal of finished steps, for jobs that change several tables.

A run is a numbered sequence of steps.  A finished step leaves an empty file
``<run>/<step>`` in the journal's folder, and a finished run one named ``done``.
After a stop the next call takes up the unfinished run and does only the steps
without a file, so each step must give the same result when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

DONE = "done"


class RunJournal:
    """The steps finished so far, kept in ``folder`` on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._folder = folder.rstrip("/")
        self.run = self._current_run()

    def _current_run(self) -> int:
        """The last run if it is unfinished, otherwise the next; runs count from 1."""
        root = self._path(self._folder)
        names = [s.getPath().getName() for s in self._files.listStatus(root)] if self._files.exists(root) else []
        last = max((int(name) for name in names if name.isdigit()), default=0)
        return last if last and not self._files.exists(self._path(f"{self._folder}/{last}/{DONE}")) else last + 1

    def finished(self, step: str) -> bool:
        return self._files.exists(self._path(f"{self._folder}/{self.run}/{step}"))

    def once(self, step: str, work: Callable[[], object]) -> None:
        """Do ``work`` unless this run has finished ``step`` before."""
        if not self.finished(step):
            work()
            self._mark(step)

    def close(self) -> None:
        """Mark the run as finished; the next journal on this folder begins a new one."""
        self._mark(DONE)

    def _mark(self, step: str) -> None:
        self._files.create(self._path(f"{self._folder}/{self.run}/{step}"), True).close()
