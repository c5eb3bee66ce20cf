"""Run every job on three data sets and compare its result with the equivalent SQL statement, if there is one."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from quarterbook.plans import sql
from quarterbook.plans.catalog import JOBS, get_jobs_without_required_options
from quarterbook.schemas import INPUT_TABLES
from tests.support.building import write_tables
from tests.support.comparing import assert_matches_statement, get_query_plan
from tests.support.settings import LARGE_DATA_SETTINGS, changed_settings
from tests.support.watching import written_plans


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    """Write empty input tables, except for the single registry row that publishing jobs require."""
    tables = {name: [] for name in INPUT_TABLES if name != "despesas_agregadas"}
    tables["registry_rows"] = [(1, "101")]
    tables["registry_files"] = [
        ("a.csv", "2025-01-01", b"Reg_ANS;CNPJ;Razao_Social;Modalidade;UF\n101")
    ]
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="class")
def data_dir(request) -> str:
    return request.getfixturevalue(request.cls.data)


@pytest.fixture(scope="class")
def runs(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield futures holding the query plans and result of each job selected for the test class.

    Jobs run concurrently because each small job uses only a few cores.
    """

    def run_job(name: str):
        spark.sparkContext.setJobGroup(name, name)
        df = JOBS[name](spark, data_dir)
        return [*plans_by_group[name], get_query_plan(df)], df.toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with changed_settings(
        spark, request.cls.settings
    ), written_plans() as plans_by_group, ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in selected_jobs}


class SqlComparisonBase:
    @pytest.mark.parametrize("name", get_jobs_without_required_options())
    def test_job(self, runs, data_dir, name):
        plans, result = runs[name].result()
        if sql.exists(name):
            assert_matches_statement(result, name, data_dir)
        else:
            assert (result.num_rows == 0) == (self.data == "empty_dir")
        for unscalable_node in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert not any(unscalable_node in plan for plan in plans)


class TestOnSampleData(SqlComparisonBase):
    data, settings = "sample_dir", {}


class TestOnAwkwardDataWithoutBroadcasts(SqlComparisonBase):
    data, settings = "awkward_dir", LARGE_DATA_SETTINGS


class TestOnEmptyTables(SqlComparisonBase):
    data, settings = "empty_dir", {}


def test_no_unused_sql_statements():
    sql_files = list(Path(sql.__file__).parent.glob("*.sql"))
    all_sql = "".join(file.read_text(encoding="utf-8") for file in sql_files)
    fragments = [
        file.stem
        for file in sql_files
        if file.stem not in JOBS and not file.stem.startswith("exact_")
    ]
    assert [name for name in fragments if "{{" + name + "}}" not in all_sql] == []
