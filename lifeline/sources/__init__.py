"""Readers for the raw snapshot tables and loaders for raw JSON files."""

from lifeline.sources.tables import (
    RAW_TABLES, read_table, character_snapshots, ranking_pages,
    world_snapshots, identity_overrides,
)

__all__ = ["RAW_TABLES", "read_table", "character_snapshots", "ranking_pages",
           "world_snapshots", "identity_overrides"]
