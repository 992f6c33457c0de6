"""Crash-safe replacement of a table's directories with staged output.

New files are first written to a staging directory. The directories to swap are then recorded in a manifest and
moved one at a time; if interrupted, the table's next writer completes the swap. Replaced directories are archived
in `_replaced/<table>/<swap>/old` next to the table rather than deleted.
"""

import json
import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from tallyhouse.sources.filesystem import Location

WHOLE_TABLE = ""


class FolderSwap:
    """A single swap of directories in `table`. Stage output in `new`, then call `commit`."""

    def __init__(self, table: Location, name: str | None = None):
        self._table = table
        self._name = (
            name or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        self._home = _history_dir(table) / self._name
        self.new = self._home / "new"

    def commit(self, written: Collection[str], emptied: Collection[str] = ()) -> None:
        """Swap in the `written` directories and archive the `emptied` ones. Paths are relative to the table."""
        manifest = self._home / "folders.json"
        manifest.write_text(
            json.dumps(
                {
                    "name": self._name,
                    "written": sorted(written),
                    "emptied": sorted(emptied),
                }
            )
        )
        manifest.move_to(_pending_manifest_path(self._table))
        self.finish_pending(self._table)

    @classmethod
    def finish_pending(cls, table: Location) -> None:
        """Complete the last committed swap if it is still pending, such as after an interruption."""
        pending_path = _pending_manifest_path(table)
        if not pending_path.exists():
            return
        manifest = json.loads(pending_path.read_text())
        swap = cls(table, manifest["name"])
        for folder in manifest["emptied"]:
            swap._retire(folder)
        for folder in manifest["written"]:
            if (swap.new / folder).exists():
                swap._retire(folder)
                (swap.new / folder).move_to(table / folder)
        pending_path.move_to(swap._home / "folders.json")

    def _retire(self, folder: str) -> None:
        if (self._table / folder).exists():
            (self._table / folder).move_to(self._home / f"old/{folder}")


def _history_dir(table: Location) -> Location:
    return table.parent / f"_replaced/{table.name}"


def _pending_manifest_path(table: Location) -> Location:
    return _history_dir(table) / "pending.json"
