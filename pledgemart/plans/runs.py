"""Track writes by run id so that an interrupted job can resume."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pledgemart.sources.stored import CommitMetadata, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A logical run. Retries with the same `run_id` skip writes that have already completed."""

    as_of: datetime
    run_id: str | None = None

    def has_written(self, table: StoredTable) -> bool:
        """Return whether this run already published the table, syncing its catalog entry if so."""
        if self.run_id is None or table.notes() != self._stamp:
            return False
        log.info("Run %s has already written %s", self.run_id, table.path)
        table.sync_catalog()
        return True

    def write_once(
        self, table: StoredTable, df: DataFrame, is_laid_out: bool = False
    ) -> None:
        """Overwrite a table unless an earlier attempt of this run has already written it."""
        if not self.has_written(table):
            table.replace(df, self._stamp, is_laid_out)

    @property
    def _stamp(self) -> CommitMetadata:
        return {"run_id": self.run_id}
