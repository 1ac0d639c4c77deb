"""Tests for step logging, retries and resuming runs. The error messages are synthetic."""

import pytest

from daybook.runs import RunStopped, logged_run
from daybook.sources.steplog import StepAttempt


def make_failing_action(num_failures: int):
    failures = iter(range(num_failures))

    def action() -> int:
        if next(failures, None) is not None:
            raise OSError('it\'s "gone"\nreally')
        return 42

    return action


def collect_log_events(warehouse):
    rows = warehouse.log.read().orderBy("run_id", "execution_datetime").collect()
    assert all(row.execution_datetime <= row.event_datetime for row in rows)
    return [(row.run_id, row.event_name, row.event_status) for row in rows]


def test_step_is_retried_and_every_attempt_is_logged(warehouse):
    with logged_run(warehouse, "job") as run:
        run.step("work", make_failing_action(2))
    attempts = (
        warehouse.log.read().where("event_name = 'work'").orderBy("attempt").collect()
    )
    assert [
        (row.event_status, row.error_message, row.row_count) for row in attempts
    ] == [
        *[("up_for_retry", 'OSError: it\'s "gone"\nreally', None)] * 2,
        ("success", None, 42),
    ]


def test_run_fails_after_third_failed_attempt(warehouse):
    with pytest.raises(OSError), logged_run(warehouse, "job") as run:
        run.step("work", make_failing_action(3))
        run.step("later", make_failing_action(0))
    attempts = [
        (1, "work", status) for status in ("up_for_retry", "up_for_retry", "failed")
    ]
    assert collect_log_events(warehouse) == [(1, "run_started", "success"), *attempts]
    (outcome,) = warehouse.log.endings(1)
    assert (
        outcome.status == "failed"
        and outcome.error.startswith("OSError")
        and outcome.started <= outcome.ended
    )


def test_resuming_stopped_run_skips_completed_steps(warehouse):
    completed_steps = []

    def run_job(should_stop=None):
        with logged_run(warehouse, "job", resume=True, should_stop=should_stop) as run:
            run.step("first", lambda: completed_steps.append("first"))
            run.step("second", lambda: completed_steps.append("second"))
        return run.run_id

    with pytest.raises(RunStopped):
        run_job(should_stop=lambda: bool(completed_steps))
    assert (run_job(), completed_steps) == (1, ["first", "second"])
    assert [outcome.status for outcome in warehouse.log.endings(1)] == [
        "stopped",
        "success",
    ]
    assert (run_job(), completed_steps) == (2, ["first", "second"] * 2)


def test_resuming_with_different_parameters_starts_new_run(warehouse):
    with pytest.raises(RunStopped), logged_run(
        warehouse, "job", {"day": 1}, should_stop=lambda: True
    ) as run:
        run.step("work", make_failing_action(0))
    with logged_run(warehouse, "job", {"day": 2}, resume=True) as run:
        assert run.run_id == 2


def test_resuming_logs_interrupted_attempt_as_failed(warehouse):
    run_id = warehouse.log.add_run({"job": "job"})
    warehouse.log.add(run_id, StepAttempt("work", 1, "2018-02-01T00:00:00"))
    with logged_run(warehouse, "job", resume=True) as run:
        run.step("work", make_failing_action(0))
    assert [row for row in collect_log_events(warehouse) if row[1] == "work"] == [
        (1, "work", "failed"),
        (1, "work", "success"),
    ]
