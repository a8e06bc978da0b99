"""Check the invariants shared by all jobs on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from peakrisk.cli import all_jobs
from peakrisk.crosscheck import load_sql_statements
from peakrisk.errors import MissingInputError
from tests.builders import plan_of
from tests.comparison import assert_same_table, connect_duckdb

JOBS_REQUIRING_OPTIONS = {"merge_load_delivery", "refresh_weather_snapshots"}
JOBS_REQUIRING_FILES = {
    "load_json_scan",
    "load_silver",
    "weather_silver",
    "raw_to_risk",
    "ingest_to_gold",
}
JOBS = {
    name: job for name, job in all_jobs().items() if name not in JOBS_REQUIRING_OPTIONS
}
STATEMENTS = load_sql_statements()

SORT_KEYS = {
    "monthly_demand_check": ["ano", "mes", "area_carga"],
    "weather_profile_check": ["area_carga"],
    "level_counts": [("qtd_dias", "descending")],
    "top_critical_days": ["rank_no"],
    "dashboard_dataset": ["data_referencia"],
    "slice_series": ["slice_id", "data_referencia"],
    "slice_level_distribution": ["slice_id", "nivel_ordem"],
    "slice_monthly_summary": ["slice_id", "ano", "mes"],
}


class JobResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(
    scope="module", params=["sample_source", "awkward_source", "empty_source"]
)
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def outcomes(spark, request, tables):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on such small inputs."""
    source = request.getfixturevalue(tables)

    def run_job(name: str) -> JobResult:
        result_df = JOBS[name](spark, source)
        plan = plan_of(result_df)
        return JobResult(result_df.toArrow(), plan)

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", JOBS)
def test_job_output_and_query_plan(request, tables, outcomes, name):
    is_empty = tables == "empty_source"
    if is_empty and name in JOBS_REQUIRING_FILES:
        assert isinstance(outcomes[name].exception(), MissingInputError)
        return

    rows, plan = outcomes[name].result()
    assert rows.num_rows > 0 or is_empty
    if name in STATEMENTS:
        assert_same_table(
            rows,
            connect_duckdb(request.getfixturevalue(tables))
            .sql(STATEMENTS[name])
            .to_arrow_table(),
        )
    if name in SORT_KEYS:
        assert rows.equals(
            rows.sort_by(
                [
                    key if isinstance(key, tuple) else (key, "ascending")
                    for key in SORT_KEYS[name]
                ]
            )
        )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
