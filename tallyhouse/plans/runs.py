"""Record completed tasks so that an interrupted run can be resumed."""

import json
import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Task(NamedTuple):
    """A pipeline step that overwrites one table and returns its row count."""

    name: str
    table: Table
    write: Callable[[], int]


class TaskResult(NamedTuple):
    row_count: int
    was_skipped: bool


def run_tasks(
    warehouse: Warehouse, run_id: str, tasks: Sequence[Task]
) -> dict[str, TaskResult]:
    """Run the tasks in order and record each one once its table is committed. An error aborts the remaining tasks.

    When a `run_id` is reused, tasks are skipped up to the first one whose table does not match a recorded version,
    because the task never completed or the table was partially written or later overwritten by another run.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"a run id is made of letters, digits, '_', '.' and '-': {run_id!r}"
        )
    results: dict[str, TaskResult] = {}
    upstream_versions: list[int | None] = []
    for task in tasks:
        record_path = warehouse.root / f"_runs/{run_id}/{task.name}.json"
        record = _read_task_record(record_path)
        is_finished = record is not None and record["versions"] == [
            *upstream_versions,
            task.table.version(),
        ]
        if not is_finished:
            record = {
                "row_count": task.write(),
                "versions": [*upstream_versions, task.table.version()],
            }
            record_path.write_text(json.dumps(record))
        upstream_versions = record["versions"]
        results[task.name] = TaskResult(record["row_count"], is_finished)
        log.info(
            "%s %s: %d rows",
            "skipped" if is_finished else "wrote",
            task.name,
            record["row_count"],
        )
    return results


def _read_task_record(record_path: Location) -> dict | None:
    try:
        record = json.loads(record_path.read_text()) if record_path.exists() else None
    except json.JSONDecodeError:
        return None
    return record if record and None not in record["versions"] else None
