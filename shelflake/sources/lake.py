"""Folder layout of one lake: three layers, a quarantine and job state."""

from __future__ import annotations

from dataclasses import dataclass

from shelflake import settings


@dataclass(frozen=True)
class Lake:
    """Locations of the layer tables, job state and catalog of one lake.

    ``root`` must be a folder every executor can reach (a shared file system
    or object store), never a machine-local temporary folder.
    """

    root: str
    database: str = settings.DATABASE

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._at("bronze", "products")

    @property
    def silver(self) -> str:
        return self._at("silver", "products")

    @property
    def quarantine(self) -> str:
        return self._at("silver", "rejected")

    @property
    def gold(self) -> str:
        return self._at("gold", "dashboard_mart")

    @property
    def text_mart(self) -> str:
        return self._at("gold", "product_texts")

    @property
    def price_periods(self) -> str:
        return self._at("gold", "price_periods")

    @property
    def column_summaries(self) -> str:
        """One mergeable summary of every silver column per scrape date."""
        return self._at("silver", "column_summaries")

    @property
    def ledger(self) -> str:
        """Run files already loaded into bronze: (path, load_id)."""
        return self._at("state", "ledger")

    @property
    def intents(self) -> str:
        """Files a bronze load is about to write: (load_id, path)."""
        return self._at("state", "intents")

    @property
    def undone(self) -> str:
        """Loads taken back, whose ledger entries no longer count: (load_id)."""
        return self._at("state", "undone")

    @property
    def marks(self) -> str:
        """Saved high-water marks: (stage, mark, written_at), newest wins."""
        return self._at("state", "marks")

    @property
    def catalog_dir(self) -> str:
        return self._at("catalog", self.database)

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of a streaming query."""
        return self._at("checkpoints", name)
