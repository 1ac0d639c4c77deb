"""Job runs. Each step is logged, retried on failure, and skipped on resume if it succeeded with the same inputs."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import wraps
from hashlib import sha256
from typing import Any, Concatenate, ParamSpec

from daybook.schemas import TableSpec
from daybook.sources.steplog import (
    FAILED,
    STOPPED,
    SUCCESS,
    UP_FOR_RETRY,
    StepAttempt,
    RunOutcome,
)
from daybook.sources.warehouse import Warehouse

MAX_ATTEMPTS = 3
RUN_STARTED = "run_started"
RUN_FINISHED = "run_finished"

# A step returns the number of rows processed, or a mapping of metrics that includes "row_count".
StepResult = int | Mapping[str, Any] | None
Arguments = ParamSpec("Arguments")
Step = Callable[Concatenate["Run", Arguments], StepResult]


class StepError(Exception):
    """A step failure with metrics to log alongside the error message."""

    def __init__(self, message: str, **details: Any) -> None:
        super().__init__(message)
        self.details = details


class RunStopped(Exception):
    """Raised when a stop is requested. The step is not retried, but the run can be resumed."""


class Run:
    """A single run of a job against a warehouse. Different steps may run in different threads."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: int,
        should_stop: Callable[[], bool] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.run_id = run_id
        self._log = warehouse.log
        self._should_stop = should_stop
        self._attempts: Counter[str] = Counter()
        self._done_earlier: dict[str, str] = {}
        self._inputs: dict[str, str] = {}

    @property
    def inputs(self) -> str:
        """A digest of the external inputs that steps have read so far, or an empty string if there are none."""
        return _digest(sorted(self._inputs.items())) if self._inputs else ""

    def resume(self) -> None:
        """Restore the run's state from the step log and mark interrupted attempts as failed."""
        for attempt in sorted(
            self._log.attempts(self.run_id), key=lambda entry: entry.attempt
        ):
            self._attempts[attempt.event_name] += 1
            self._done_earlier.pop(attempt.event_name, None)
            if attempt.event_status == SUCCESS:
                self._done_earlier[attempt.event_name] = attempt.inputs
            elif attempt.event_status is None:
                self._end(
                    attempt, 0, FAILED, error="the process ended during this attempt"
                )

    def stop_if_asked(self) -> None:
        if self._should_stop and self._should_stop():
            raise RunStopped(f"run {self.run_id} was asked to stop")

    def step(
        self, name: str, action: Callable[[], StepResult], reads: object = None
    ) -> None:
        """Run ``action``, which must be idempotent, unless it succeeded before the run was resumed.

        ``reads`` describes the step's external inputs, such as a list of files. If they have changed,
        the step is rerun, along with every later step that reads only from the warehouse.
        """
        if reads is not None:
            self._inputs[name] = _digest(reads)
        input_digest = self.inputs if reads is None else self._inputs[name]
        if self._done_earlier.get(name) == input_digest:
            return
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            self.stop_if_asked()
            attempt = replace(self._next_attempt(name), inputs=input_digest)
            start_time = time.monotonic()
            self._log.add(self.run_id, attempt)
            try:
                result = action()
            except BaseException as error:
                should_retry = (
                    attempts_left
                    and isinstance(error, Exception)
                    and not isinstance(error, RunStopped)
                )
                details = error.details if isinstance(error, StepError) else None
                message = _format_error(error)
                self._end(
                    attempt,
                    time.monotonic() - start_time,
                    UP_FOR_RETRY if should_retry else FAILED,
                    details,
                    message,
                )
                if not should_retry:
                    raise
            else:
                self._end(attempt, time.monotonic() - start_time, SUCCESS, result)
                return

    def note(self, name: str) -> None:
        """Log a marker step that has no action."""
        if name not in self._done_earlier:
            self._end(self._next_attempt(name), 0, SUCCESS)

    def _next_attempt(self, name: str) -> StepAttempt:
        self._attempts[name] += 1
        return StepAttempt(name, self._attempts[name], datetime.now().isoformat())

    def _end(
        self,
        attempt: StepAttempt,
        elapsed_seconds: float,
        status: str,
        result: StepResult = None,
        error: str | None = None,
    ) -> None:
        # The duration comes from a monotonic clock, so the end time never precedes the start time.
        ended_at = datetime.fromisoformat(attempt.execution_datetime) + timedelta(
            seconds=elapsed_seconds
        )
        details = dict(result) if isinstance(result, Mapping) else {"row_count": result}
        row_count = details.pop("row_count", None)
        self._log.add(
            self.run_id,
            replace(
                attempt,
                event_datetime=ended_at.isoformat(),
                event_status=status,
                error_message=error,
                row_count=row_count,
                details=details,
            ),
        )


def _digest(value: object) -> str:
    return sha256(repr(value).encode()).hexdigest()[:16]


@contextmanager
def logged_run(
    warehouse: Warehouse,
    job: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    resume: bool = False,
    should_stop: Callable[[], bool] | None = None,
) -> Iterator[Run]:
    """Yield a run of ``job``, logging its start, its final status and any error.

    With ``resume``, continue the warehouse's latest run if it is unfinished and has the same job and
    parameters. ``should_stop`` is polled wherever the run can stop without losing work.
    """
    run_parameters = {"job": job} | {
        name: str(value) for name, value in (parameters or {}).items()
    }
    unfinished_run_id = (
        _find_unfinished_run_id(warehouse, run_parameters) if resume else None
    )
    if unfinished_run_id is None:
        run = Run(warehouse, warehouse.log.add_run(run_parameters), should_stop)
    else:
        run = Run(warehouse, unfinished_run_id, should_stop)
        run.resume()
    started_at = datetime.now().isoformat()
    run.note(RUN_STARTED)
    try:
        yield run
    except BaseException as error:
        status = STOPPED if isinstance(error, RunStopped) else FAILED
        warehouse.log.add_ending(
            run.run_id,
            RunOutcome(
                started_at, datetime.now().isoformat(), status, _format_error(error)
            ),
        )
        raise
    run.note(RUN_FINISHED)
    warehouse.log.add_ending(
        run.run_id, RunOutcome(started_at, datetime.now().isoformat(), SUCCESS)
    )


def _format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


def _find_unfinished_run_id(
    warehouse: Warehouse, run_parameters: dict[str, str]
) -> int | None:
    log = warehouse.log
    last_run_id = max(log.run_ids(), default=None)
    if last_run_id is None or log.parameters(last_run_id) != run_parameters:
        return None
    return (
        None
        if any(
            attempt.event_name == RUN_FINISHED for attempt in log.attempts(last_run_id)
        )
        else last_run_id
    )


def step(name: str) -> Callable[[Step[Arguments]], Step[Arguments]]:
    """Decorate a function to execute as a step of the run passed as its first argument. Its result is logged."""

    def decorator(action: Step[Arguments]) -> Step[Arguments]:
        @wraps(action)
        def wrapper(
            run: Run, *args: Arguments.args, **kwargs: Arguments.kwargs
        ) -> None:
            run.step(name, lambda: action(run, *args, **kwargs))

        return wrapper

    return decorator


@step("prepare_tables")
def prepare_tables(run: Run, *specs: TableSpec) -> None:
    """Create the given tables if they do not exist."""
    for spec in specs:
        run.warehouse.table(spec).create_if_missing()
