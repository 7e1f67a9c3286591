"""Table abstractions that jobs write to."""

from ledgerlake.tables.base import MergeCounts, Table
from ledgerlake.tables.catalog import CatalogTable
from ledgerlake.tables.versioned import VersionedTable
from ledgerlake.tables.warehouse import Warehouse

__all__ = ["CatalogTable", "MergeCounts", "Table", "VersionedTable", "Warehouse"]
