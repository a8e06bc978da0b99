import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peakrisk.errors import DataQualityError, MissingInputError
from peakrisk.operators.readings import current_load
from peakrisk.plans.silver_load import (
    QUARANTINE_FOLDER,
    load_current,
    load_file_audit,
    load_json_scan,
    load_schema_check,
    load_silver,
)
from peakrisk.sources.load_json import parse_load_files
from tests.builders import (
    snapshot_folder,
    make_load_file,
    make_load_reading,
    make_load_record,
    collect_rows,
    write_tables,
)
from tests.comparison import assert_same_table

EARLY = "2025-02-01T00-00-00Z"
LATE = "2025-02-02T00-00-00Z"


def test_json_fields_match_exactly_and_duplicate_keys_keep_last_value(spark, source):
    body = """[{"val_cargaglobal": 1, "val_cargaglobal": "2.5", "VAL_CARGAMMGD": 3,
                "val_consistencia": true, "cod_areacarga": 7}, 5]"""
    records_df = load_json_scan(
        spark, source(load_files=[make_load_file(body)])
    ).orderBy("record_no")
    columns = [
        "record_no",
        "carga_global_mwmed",
        "carga_mmgd_mwmed",
        "consistencia_mwmed",
        "area_carga",
    ]
    assert collect_rows(records_df, *columns) == [
        (1, 2.5, None, None, None),
        (2, None, None, None, None),
    ]


def test_deduplication_keeps_entire_latest_ingested_record(
    spark, source, output, reported
):
    files = [
        make_load_file([make_load_record(load=1, val_cargammgd=9)], EARLY),
        make_load_file([make_load_record(load=2), make_load_record(load=3)], LATE),
    ]
    silver_df = load_silver(spark, source(load_files=files), output=str(output))
    assert collect_rows(silver_df, "carga_global_mwmed", "carga_mmgd_mwmed") == [
        (3.0, None)
    ]
    metrics = reported("silver load")
    assert (metrics["rows_before_dedup"], metrics["rows_after_dedup"]) == (3, 1)


def test_partitions_by_utc_timestamp_not_reference_date(spark, source, output):
    record = make_load_record("2025-02-01T02:30:00.000Z", dat_referencia="2025-01-31")
    silver_df = load_silver(
        spark, source(load_files=[make_load_file([record])]), output=str(output)
    )
    assert collect_rows(silver_df, "data_referencia", "ano", "mes") == [
        (date(2025, 1, 31), "2025", "02")
    ]
    assert list(
        (output / "silver/carga_verificada/area_carga=S/ano=2025/mes=02").glob(
            "*.snappy.parquet"
        )
    )


def test_invalid_input_is_quarantined_with_reason(spark, source, output):
    files = [
        make_load_file(
            [make_load_record(), make_load_record(load="n/d", area=None)], EARLY
        ),
        make_load_file("{}", LATE),
    ]
    assert load_silver(spark, source(load_files=files), output=str(output)).count() == 1
    quarantine_df = spark.read.parquet(str(output / QUARANTINE_FOLDER))
    assert set(collect_rows(quarantine_df, "record_no", "reason")) == {
        (2, "null_area,null_load"),
        (None, "not_list"),
    }


def test_strict_mode_fails_before_writing_even_for_superseded_record(
    spark, source, output
):
    folder = source(
        load_files=[
            make_load_file([make_load_record(load="n/d")], EARLY),
            make_load_file([make_load_record()], LATE),
        ]
    )
    with pytest.raises(DataQualityError, match="'null_load': 1"):
        load_silver(spark, folder, output=str(output), strict=True)
    assert not output.exists()
    with pytest.raises(DataQualityError, match="'null_load': 1"):
        load_file_audit(spark, folder, strict=True)


def test_error_names_required_fields_missing_from_all_records(
    spark, source, output, caplog
):
    folder = source(
        load_files=[make_load_file([{"cod_areacarga": "S", "dat_referencia": None}])]
    )
    with pytest.raises(
        DataQualityError, match="fields din_referenciautc, val_cargaglobal"
    ):
        load_silver(spark, folder, output=str(output))
    with pytest.raises(
        DataQualityError, match="fields din_referenciautc, val_cargaglobal"
    ):
        load_schema_check(spark, folder, strict=True)
    assert load_schema_check(spark, folder).count() == 10
    assert "val_cargammgd" in caplog.text


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ([], "no landed load file"),
        ([make_load_file([make_load_record()], name="other.json")], "no landed"),
        ([make_load_file([])], "no record"),
    ],
)
def test_missing_or_empty_input_raises(spark, source, files, complaint):
    with pytest.raises(MissingInputError, match=complaint):
        load_silver(spark, source(load_files=files))


def test_rerun_removes_stale_partitions(spark, tmp_path, output):
    for area in ("S", "N"):
        folder = write_tables(
            tmp_path / area, load_files=[make_load_file([make_load_record(area=area)])]
        )
        silver_df = load_silver(spark, folder, output=str(output))
    assert collect_rows(silver_df, "area_carga") == [("N",)]
    assert not any("area_carga=S" in path for path in snapshot_folder(output))


def test_landed_files_match_packed_table(spark, source, tmp_path):
    files = [
        make_load_file([make_load_record(area="São")], "a b+c%20é"),
        make_load_file(json.dumps({}), LATE),
        make_load_file([1], name="x.json"),
    ]
    for file in files:
        path = tmp_path / "the lake" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"], "utf-8")
    assert_same_table(
        load_file_audit(spark, str(tmp_path / "the lake")),
        load_file_audit(spark, source(load_files=files)),
    )


def test_table_files_are_unioned_by_name_with_missing_columns_as_null(spark, source):
    folder = source(
        load_readings=[make_load_reading("2025-01-01T10:00", 1.0, carga_mmgd_mwmed=0.5)]
    )
    other = pq.read_table(f"{folder}/load_readings.parquet").drop_columns(
        ["area_carga", "carga_mmgd_mwmed"]
    )
    pq.write_table(
        other.append_column("area_carga", [["N"]]),
        f"{folder}/load_readings.parquet/other.parquet",
    )
    assert sorted(
        collect_rows(load_current(spark, folder), "area_carga", "carga_mmgd_mwmed")
    ) == [("N", None), ("S", 0.5)]


def test_deduplication_prefers_null_ingestion_time_and_ignores_invalid_records(
    spark, source
):
    readings = [
        make_load_reading(
            "2025-01-01T10:00", 1.0, ingested=None, carga_mmgd_mwmed=math.inf
        ),
        make_load_reading("2025-01-01T10:00", 2.0, ingested="2030-01-01"),
        make_load_reading("2025-01-01T11:00", -3.0, ingested="2025-01-02"),
        make_load_reading("2025-01-01T11:00", math.nan, ingested="2025-01-03"),
    ]
    current_df = load_current(spark, source(load_readings=readings * 2))
    assert sorted(
        collect_rows(current_df, "carga_global_mwmed", "carga_mmgd_mwmed")
    ) == [(-3.0, None), (1.0, None)]
    assert_same_table(current_load(current_df), current_df)


def test_array_exceeding_variant_size_limit_is_fully_parsed(spark):
    record = F.lit(json.dumps(make_load_record(note="PADDING")))
    padded = F.replace(
        record, F.lit("PADDING"), F.repeat(F.col("id").cast("string"), 10_000)
    )
    body = F.concat(
        F.lit("["), F.repeat(F.concat(padded, F.lit(",")), 14_999), padded, F.lit("]")
    )
    result = parse_load_files(
        spark.range(1).select(F.lit("data.json").alias("file_path"), body.alias("body"))
    )
    assert collect_rows(
        result.groupBy("file_status", "carga_global_mwmed").count()
    ) == [("processed", 100.0, 15_000)]
