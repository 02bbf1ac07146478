"""Compare job results with their DuckDB reference SQL and validate their physical plans."""

import importlib
import importlib.util
import re
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from claimstar.jobs import JOBS
from claimstar.plans.analysis.summaries import calendar_rollup
from claimstar.session import configured
from tests.support import assert_same_rows, run_sql


def get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{name.upper()}_SQL", None
        )
    return None


STATED_IN_SQL = [name for name in JOBS if get_reference_sql(name)]
FOLDER_INPUT_JOBS = ["star_load_folder", "csv_folder_scan"]
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def run_jobs(
    spark, job_names, data_dir: str, broadcast_threshold: str = "10MB"
) -> dict[str, Future]:
    """Run jobs concurrently in separate Spark sessions, since small inputs leave most cores idle."""

    def run_job(name: str):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        result_df = JOBS[name](session, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def selected(request, test_name: str) -> list[str]:
    """Return the job names that the given test is parametrised with in this pytest session."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    """Return job results on the sample data, checking each Parquet write's plan for unscalable operators."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, path, **options):
        assert not re.search(
            UNSCALABLE_OPERATOR_PATTERN,
            writer._df._jdf.queryExecution().sparkPlan().toString(),
        ), path
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        return run_jobs(
            spark,
            selected(request, "test_sample_tables_give_what_sql_gives"),
            sample_dir,
        )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return run_jobs(
        spark,
        selected(request, "test_odd_rows_without_broadcasts_give_what_sql_gives"),
        odd_dir,
        "-1",
    )


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_dir):
    return run_jobs(
        spark, selected(request, "test_empty_tables_give_only_fixed_rows"), empty_dir
    )


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_sample_tables_give_what_sql_gives(name, on_sample, sample_dir):
    rows, plan = on_sample[name].result()
    assert_same_rows(rows, run_sql(get_reference_sql(name), sample_dir))
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_odd_rows_without_broadcasts_give_what_sql_gives(name, on_odd_rows, odd_dir):
    rows, _ = on_odd_rows[name].result()
    assert len(rows), "the odd tables must give the job something to find"
    assert_same_rows(rows, run_sql(get_reference_sql(name), odd_dir))


@pytest.mark.parametrize("name", FOLDER_INPUT_JOBS)
def test_empty_input_folder_raises(name, spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        JOBS[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in FOLDER_INPUT_JOBS]
)
def test_empty_tables_give_only_fixed_rows(name, on_nothing):
    unknown_member_counts = {
        "dim_date_build": 1,
        "dim_assure_upsert": 1,
        "dim_intermediaire_upsert": 1,
    }
    per_table_or_column_counts = {
        "star_load_incremental": 7,
        "star_key_audit": 7,
        "extract_column_profile": 145,
    }
    rows, _ = on_nothing[name].result()
    assert len(rows) == (unknown_member_counts | per_table_or_column_counts).get(
        name, 0
    )


def test_calendar_rollup_prunes_unused_columns(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = (
            calendar_rollup(spark, sample_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    scanned_columns = {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "datesurv",
        "date_ouverture",
        "date_cloture",
        "mnt_reserve",
        "mnt_reglement",
    }
