"""Persist a run's progress so that it can resume after a crash."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from tillhouse.storage.store import TableStore, validate_label
from tillhouse.storage.table import AUDIT

log = logging.getLogger(__name__)


class RunLedger:
    """Track completed steps with one marker file each, stored alongside the tables.

    A crash can occur between a step's last write and its marker, so steps must be idempotent.
    """

    def __init__(self, store: TableStore, run_id: str):
        self.run_id = validate_label(run_id)
        self._folder = store.folder

    def has(self, step: str) -> bool:
        return self._folder.exists(self._marker(step))

    def record(self, step: str, note: str = "") -> None:
        self._folder.create_text(
            self._marker(step), f"{datetime.now(UTC).isoformat()} {note}\n"
        )

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run the step and mark it complete, unless this run has already completed it."""
        if self.has(step):
            log.info("Run %s has already finished %s", self.run_id, step)
            return
        action()
        self.record(step)

    def _marker(self, step: str) -> str:
        return f"{AUDIT}/runs/{self.run_id}/{step}"
