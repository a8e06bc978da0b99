from dataclasses import replace
from types import SimpleNamespace

import pytest

from peakrisk.schemas import TableSpec, to_ddl
from peakrisk.sources.catalog import register
from peakrisk.sources.tables import Table
from peakrisk.storage import Location, materialize, scratch_scope, get_shared_folder
from tests.builders import snapshot_folder, collect_rows

SPEC = TableSpec(
    "trial",
    "items",
    {"area": "string", "mes": "string", "id": "int", "value": "int"},
    ("area", "id"),
    ("area", "mes"),
)
INITIAL_ROWS = [
    ("S", "01", 1, 10),
    ("S", "01", 2, 20),
    ("s", "01", 1, 30),
    ("", "02", 1, 40),
    ("a/b%41=:é", "02", 1, 50),
]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), to_ddl(SPEC.columns))


@pytest.fixture
def table(root, rows):
    return Table(root, SPEC).overwrite(rows(*INITIAL_ROWS))


def content(table: Table) -> list[tuple]:
    return sorted(collect_rows(table.read()))


def test_partition_values_round_trip(table):
    assert content(table) == sorted(INITIAL_ROWS)


def test_empty_string_and_null_share_partition(root, rows):
    spec = replace(SPEC, partition_by=("mes", "area"))
    values = [(area, month, 1, 0) for area in "ABCDEFGHIJ" for month in ("", None)]
    assert collect_rows(
        Table(root, spec).overwrite(rows(*values)).read().groupBy("mes").count()
    ) == [(None, 20)]


def test_may_be_blank_column_distinguishes_empty_string_from_null(root, rows):
    spec = replace(SPEC, may_be_blank=("mes",))
    table = Table(root, spec).overwrite(
        rows(("S", "", 1, 0), ("S", None, 2, 0), ("S", "", 3, 0))
    )
    table.upsert(rows(("S", None, 3, 1)))
    assert collect_rows(table.read().orderBy("id"), "mes", "value") == [
        ("", 0),
        (None, 0),
        (None, 1),
    ]


def test_unwritten_table_reads_as_empty(root):
    table = Table(root, SPEC)
    assert not table.is_published()
    assert (table.read().columns, content(table)) == (list(SPEC.columns), [])


def test_upsert_rewrites_only_affected_partitions(table, rows, output):
    def snapshot_unaffected_partitions() -> dict:
        return {
            path: file
            for path, file in snapshot_folder(output).items()
            if "=" in path and "area=S/" not in path
        }

    before = snapshot_unaffected_partitions()
    table.upsert(rows(("S", "01", 2, 21), ("S", "03", 3, 60)))
    assert content(table) == sorted(
        [INITIAL_ROWS[0], ("S", "01", 2, 21), ("S", "03", 3, 60), *INITIAL_ROWS[2:]]
    )
    assert snapshot_unaffected_partitions() == before
    assert not list(output.glob("trial/items/_pending/*"))


def test_upsert_reads_only_affected_partitions(table, rows, output):
    # Corrupt an unaffected partition so that any attempt to read it fails.
    next(output.glob("trial/items/area=s/mes=01/*.parquet")).write_bytes(b"not Parquet")
    table.upsert(rows(("S", "01", 2, 21), ("", "02", 1, 41)))
    assert sorted(
        collect_rows(
            table.partitions_of(rows(INITIAL_ROWS[0], INITIAL_ROWS[3])), "value"
        )
    ) == [(10,), (21,), (41,)]


def test_partitions_can_be_emptied(table, rows):
    table.replace(rows(*INITIAL_ROWS[1:]).drop("value"), rows())
    assert content(table) == INITIAL_ROWS[:1]


def test_recovery_applies_interrupted_upsert_exactly_once(
    table, rows, output, monkeypatch
):
    def truncate_partition_and_fail(self, _df):
        rows().drop("area", "mes").write.parquet(
            str(output / "trial/items/area=S/mes=01"), "overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite_partitions", truncate_partition_and_fail)
        table.upsert(rows(("S", "01", 2, 21)))
    assert content(table) == sorted(INITIAL_ROWS[2:])

    assert content(table.recover()) == sorted(
        [INITIAL_ROWS[0], ("S", "01", 2, 21), *INITIAL_ROWS[2:]]
    )
    table.upsert(rows(("S", "01", 2, 22)))
    assert ("S", "01", 2, 22) in content(table.recover())


def test_reregistering_discovers_new_partitions_without_modifying_files(
    spark, table, rows, output
):
    name = register(table)
    assert spark.table(name).count() == len(INITIAL_ROWS)
    table.upsert(rows(("N", "12", 1, 70)))
    before = snapshot_folder(output)
    assert collect_rows(
        spark.table(register(table)).where("area = 'N'"), "mes", "value"
    ) == [("12", 70)]
    assert snapshot_folder(output) == before


def test_register_does_not_drop_managed_table_on_name_conflict(spark, root, rows):
    spec = replace(SPEC, layer="occupied")
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.items")
    with pytest.raises(ValueError, match="occupied.items"):
        register(Table(root, spec).overwrite(rows(*INITIAL_ROWS)))
    assert spark.table("occupied.items").count() == 3


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        materialized_df = materialize(spark.range(5))
        file = Location(spark, materialized_df.inputFiles()[0])
        assert materialized_df.count() == 5 and file.uri.startswith(
            get_shared_folder(spark).uri
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
