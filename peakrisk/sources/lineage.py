"""Detect whether a published table is up to date with its inputs.

After refreshing a table, a job stores a fingerprint of each input in the table's folder. The table is current as long
as those fingerprints still match.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product

from pyspark.sql import functions as F

from peakrisk.schemas import (
    GOLD_DEMAND,
    GOLD_JOINED,
    GOLD_SCORED,
    GOLD_WEATHER,
    LOAD_FOLDER,
    SILVER_LOAD,
    SILVER_WEATHER,
    WEATHER_FOLDER,
    TableSpec,
)
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, ManagedFolder

_RULE_FILES = ("header_rules.parquet", "state_areas.parquet")
_TABLE_INPUTS: dict[str, tuple[TableSpec | str, ...]] = {
    SILVER_LOAD.name: ("load_readings.parquet", "load_files.parquet", LOAD_FOLDER),
    SILVER_WEATHER.name: (
        "weather_readings.parquet",
        "station_files.parquet",
        WEATHER_FOLDER,
        *_RULE_FILES,
    ),
    GOLD_DEMAND.name: (SILVER_LOAD,),
    GOLD_WEATHER.name: (SILVER_WEATHER,),
    GOLD_JOINED.name: (GOLD_DEMAND, GOLD_WEATHER),
    GOLD_SCORED.name: (GOLD_JOINED,),
}


class Lineage:
    """Tracks the inputs under one root folder. Source file fingerprints are cached on first access."""

    def __init__(self, root: Location):
        self._root = root
        self._deliveries: dict[str, list | None] = {}

    def fingerprints(self, spec: TableSpec) -> dict[str, object]:
        """Return fingerprints of the table's direct and transitive inputs that exist under this root."""
        fingerprints = {}
        for source in _TABLE_INPUTS[spec.name]:
            if isinstance(source, TableSpec):
                fingerprints |= self.fingerprints(source) | {
                    source.name: Table(self._root, source).written_at()
                }
            else:
                if source not in self._deliveries:
                    self._deliveries[source] = _fingerprint(self._root / source)
                fingerprints[source] = self._deliveries[source]
        return {
            name: fingerprint
            for name, fingerprint in fingerprints.items()
            if fingerprint is not None
        }

    def changes(self, table: Table) -> set[str]:
        """Return the inputs added or modified since :meth:`vouch`. Deleted inputs do not count as changes."""
        recorded = self._recorded(table)
        return {
            name
            for name, fingerprint in self.fingerprints(table.spec).items()
            if recorded.get(name) != fingerprint
        }

    def is_current(self, table: Table) -> bool:
        return table.is_published() and not self.changes(table)

    def vouch(self, table: Table) -> None:
        if table.is_published() and self.changes(table):
            self._record(table).write_text(json.dumps(self.fingerprints(table.spec)))

    def follow(self, table: Table, parent: Table) -> None:
        """Mark ``table`` as up to date with ``parent`` only, regardless of the state of the parent's own inputs."""
        if parent.spec.name in self.changes(table):
            self._record(table).write_text(
                json.dumps(
                    self._recorded(table) | {parent.spec.name: parent.written_at()}
                )
            )

    def _recorded(self, table: Table) -> dict[str, object]:
        lineage_file = self._record(table)
        return (
            json.loads(lineage_file.read_text() or "{}")
            if lineage_file.exists()
            else {}
        )

    def _record(self, table: Table) -> Location:
        return table.location / (
            "_inputs.json"
            if table.root.uri == self._root.uri
            else "_outside_inputs.json"
        )


def _fingerprint(location: Location) -> list | None:
    """Fingerprint immutable landed files by count and size, and replaceable input tables by a file metadata hash."""
    if not location.exists():
        return None
    if not location.uri.endswith(".parquet"):
        return list(location.files_and_bytes())
    files = location.spark.read.load(
        location.uri, "binaryFile", recursiveFileLookup=True
    )
    return list(
        files.agg(
            F.bit_xor(F.xxhash64("_metadata.file_name", "length", "modificationTime"))
        ).first()
    )


@contextmanager
def bringing_up_to_date(
    root: Location, *specs: TableSpec, source: Lineage | None = None
) -> Iterator[None]:
    """Record input fingerprints for the given tables under ``root`` if the block succeeds.

    Files that arrive while the block runs still count as changes. If ``source`` is given, its inputs are recorded too,
    so later runs from that source can skip the rebuild. Temporary outputs are never reused, so they are not tracked.
    """
    lineages = (
        []
        if isinstance(root, ManagedFolder)
        else [Lineage(root), *filter(None, [source])]
    )
    for lineage, spec in product(lineages, specs):
        lineage.fingerprints(spec)
    yield
    for lineage, spec in product(lineages, specs):
        lineage.vouch(Table(root, spec))
