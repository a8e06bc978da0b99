"""Register table folders as external tables in the Spark catalog."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from peakrisk.schemas import to_ddl
from peakrisk.sources.tables import VERIFY_CHECKSUM_OPTION, Table
from peakrisk.storage import Location, ManagedFolder

# The table comment records the lake root and whether that location is user-specified or temporary.
_CHOSEN = "Part of the lake "
_THROWAWAY = "Part of the throwaway output "

# Jobs in the same application share a catalog, and updating an entry takes several statements.
_CATALOG_LOCK = threading.RLock()


def qualified_name(table: Table) -> str:
    return f"{table.spec.layer}.{table.spec.name}"


def register(table: Table) -> str | None:
    """Register the table and its current partitions as ``layer.name``, and return that name.

    The table is external: no data is copied, and recreating or dropping it leaves the files intact. Register again to
    pick up new partitions. A temporary output never replaces the entry of a table in a user-specified location; in
    that case, return None.
    """
    with _CATALOG_LOCK:
        return None if _outranking(table) else _point_at(table)


@contextmanager
def named(tables: Sequence[Table]) -> Iterator[None]:
    """Register the tables, overriding entries that :func:`register` would preserve and restoring those on exit."""
    with _CATALOG_LOCK:
        tables_to_restore = list(filter(None, map(_outranking, tables)))
        try:
            for table in tables:
                _point_at(table)
            yield
        finally:
            for original_table in tables_to_restore:
                _point_at(original_table)


def _comment(table: Table) -> str | None:
    """Return the comment of the catalog entry with this table's name, or None if there is no such entry."""
    catalog = table.spark.catalog
    name = qualified_name(table)
    if not catalog.tableExists(name):
        return None
    entry = catalog.getTable(name)
    if entry.tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is taken by something other than an external table, which will not be dropped."
        )
    return entry.description or ""


def _outranking(table: Table) -> Table | None:
    """If ``table`` is temporary, return any published table registered under its name from a user-specified root."""
    if not (
        isinstance(table.root, ManagedFolder)
        and (comment := _comment(table))
        and comment.startswith(_CHOSEN)
    ):
        return None
    registered_table = Table(
        Location(table.spark, comment.removeprefix(_CHOSEN)), table.spec
    )
    return registered_table if registered_table.is_published() else None


def _point_at(table: Table) -> str:
    spark = table.spark
    spec = table.spec
    name = qualified_name(table)
    comment = (
        _THROWAWAY if isinstance(table.root, ManagedFolder) else _CHOSEN
    ) + table.root.uri
    if _comment(table) != comment:
        # Dropping a database deletes its folder, so keep that separate from the table data.
        managed_folder = table.root / f"{spec.layer}/_managed"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {spec.layer} LOCATION :folder",
            {"folder": managed_folder.uri},
        )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(spec.columns)}) USING parquet OPTIONS ('{VERIFY_CHECKSUM_OPTION}' 'true') "
            f"PARTITIONED BY ({', '.join(spec.partition_by)}) LOCATION :folder COMMENT :comment",
            {"folder": table.location.uri, "comment": comment},
        )
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    return name
