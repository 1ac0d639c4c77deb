"""The step log, which has one row per step attempt and is used to resume interrupted runs.

Each row is a small JSON file written without a Spark job, so failures are logged even when the
executors are down. Spark reads the files as a single table. The log is append-only.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.merge import union_all
from daybook.paths import StoragePath
from daybook.schemas import STEP_LOG

# Step attempt statuses.
SUCCESS = "success"
UP_FOR_RETRY = "up_for_retry"
FAILED = "failed"

# Additional status for a run that was stopped on request.
STOPPED = "stopped"

_RUN_PREFIX = "run_id="

# Spark skips files that start with an underscore.
_PARAMETERS = "_parameters"
_STARTED_PREFIX = "_begun-"
_RUN_OUTCOME_PREFIX = "_ending-"


@dataclass(frozen=True)
class StepAttempt:
    """A step log entry. The status is ``None`` until the attempt ends; timestamps are ISO 8601 strings."""

    event_name: str
    attempt: int
    execution_datetime: str
    event_datetime: str | None = None
    event_status: str | None = None
    error_message: str | None = None
    row_count: int | None = None
    details: dict[str, Any] = field(default_factory=dict)
    inputs: str = ""


@dataclass(frozen=True)
class RunOutcome:
    """The overall outcome of a run. A run records an additional outcome each time it is resumed."""

    started: str
    ended: str
    status: str
    error: str | None = None


class StepLog:
    """The log of all runs in a warehouse. ``history_path`` points to an earlier Parquet log that this one continues."""

    def __init__(self, folder: StoragePath, history_path: str | None = None) -> None:
        self._spark = folder.spark
        self._folder = folder
        self._history = history_path

    def read(self, run_id: int | None = None) -> DataFrame:
        """Read the full log or a single run of this warehouse, including ``attempt`` and ``details`` where available."""
        self._folder.make_folder()
        reader = self._spark.read.schema(
            f"{STEP_LOG.schema}, attempt int, details map<string, string>"
        )
        folder = self._folder if run_id is None else self._run_folder(run_id)
        log_df = reader.option("basePath", str(self._folder)).json(str(folder))
        if self._history and run_id is None:
            log_df = union_all(log_df, self._read_history())
        return log_df.select(*STEP_LOG.columns, "attempt", "details")

    def run_ids(self) -> list[int]:
        """Return the IDs of the runs started in this warehouse, oldest first."""
        return sorted(
            int(name.removeprefix(_RUN_PREFIX)) for name in self._folder.names()
        )

    def add_run(self, parameters: dict[str, str]) -> int:
        """Record a new run and return its ID, which is the highest existing ID plus one."""
        run_id = max(self.run_ids() or [self._last_historic_run_id()]) + 1
        (self._run_folder(run_id) / _PARAMETERS).publish_json(parameters)
        return run_id

    def parameters(self, run_id: int) -> dict[str, str]:
        path = self._run_folder(run_id) / _PARAMETERS
        return path.read_json() if path.exists() else {}

    def add_ending(self, run_id: int, outcome: RunOutcome) -> None:
        (
            self._run_folder(run_id)
            / f"{_RUN_OUTCOME_PREFIX}{len(self.endings(run_id)):06d}"
        ).publish_json(asdict(outcome))

    def endings(self, run_id: int) -> list[RunOutcome]:
        """Return a run's outcomes, oldest first. An execution that is in progress or was killed has no outcome."""
        folder = self._run_folder(run_id)
        return [
            RunOutcome(**(folder / name).read_json())
            for name in folder.names()
            if name.startswith(_RUN_OUTCOME_PREFIX)
        ]

    def add(self, run_id: int, attempt: StepAttempt) -> None:
        """Record the start of an attempt, or its result if it has a status."""
        prefix = "" if attempt.event_status else _STARTED_PREFIX
        file_name = f"{prefix}{attempt.event_name}-{attempt.attempt}.json"
        (self._run_folder(run_id) / file_name).publish_json(asdict(attempt))

    def attempts(self, run_id: int) -> list[StepAttempt]:
        """Return a run's attempts, including those that started but never finished."""
        folder = self._run_folder(run_id)
        file_names = [name for name in folder.names() if name.endswith(".json")]
        superseded_names = {_STARTED_PREFIX + name for name in file_names}
        return [
            StepAttempt(**(folder / name).read_json())
            for name in file_names
            if name not in superseded_names
        ]

    def _last_historic_run_id(self) -> int:
        return (
            (self._read_history().agg(F.max("run_id")).first()[0] or 0)
            if self._history
            else 0
        )

    def _read_history(self) -> DataFrame:
        return self._spark.read.schema(STEP_LOG.schema).parquet(self._history)

    def _run_folder(self, run_id: int) -> StoragePath:
        return self._folder / f"{_RUN_PREFIX}{run_id}"
