"""Tests for ad hoc SQL queries against the warehouse."""

import pytest
from pyspark.errors import ParseException

from chartmill.plans.adhoc import register_views, warehouse_sql
from chartmill.schemas import STORED_TABLES
from tests.comparing import collect_rows


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT count(*) FROM run_log;", [(150,)]),
        ("SELECT count(*) FROM run_log; -- total", [(150,)]),
        ("SHOW COLUMNS IN run_log", [(name,) for name in STORED_TABLES["run_log"]]),
        (
            "DESCRIBE run_log",
            [
                (name, data_type, None)
                for name, data_type in STORED_TABLES["run_log"].items()
            ],
        ),
        ("SELECT transform(array('reflect'), word -> upper(word))[0]", [("REFLECT",)]),
        ("SELECT '{patients}' -- braces and a comment", [("{patients}",)]),
        ("WITH patients AS (SELECT 7) SELECT * FROM patients", [(7,)]),
        (
            "SELECT DISTINCT is_abnormal FROM observations ORDER BY 1 DESC",
            [(True,), (False,)],
        ),
    ],
)
def test_queries_return_expected_rows(spark, awkward, statement, expected):
    assert collect_rows(warehouse_sql(spark, awkward, statement)) == expected


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE patients",
        "INSERT INTO patients SELECT * FROM patients",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; DROP TABLE patients",
        "SELECT 1) INSERT INTO patients (SELECT 1",
    ],
)
def test_rejects_non_query_statements(spark, awkward, statement):
    with pytest.raises(ParseException):
        warehouse_sql(spark, awkward, statement)


def test_explain_returns_query_plan(spark, awkward):
    ((plan,),) = collect_rows(
        warehouse_sql(
            spark, awkward, "/* why */ explain formatted SELECT gender FROM patients;"
        )
    )
    assert "Scan parquet" in plan


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT TRANSFORM(1) USING 'touch <path>' AS (x)",
        "WITH made AS (SELECT TRANSFORM(1) USING 'touch <path>' AS (x)) SELECT (SELECT max(x) FROM made)",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT * FROM patients WHERE city IN (SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'random'))",
        "EXPLAIN SELECT reflect('java.lang.Math', 'random') FROM VALUES (1)",
        "SELECT CASE WHEN true THEN transform(array(1), x -> reflect('java.lang.Math', 'random')) END",
        "SELECT try_reflect('java.lang.Math', 'random')",
        "FROM patients INSERT OVERWRITE DIRECTORY '<path>' USING csv SELECT city",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '<path>' USING csv SELECT * FROM one",
        "EXPLAIN EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '<path>' USING csv SELECT 1\"",
    ],
)
def test_rejects_embedded_writes_and_code_execution(
    spark, awkward, tmp_path, statement
):
    with pytest.raises((ParseException, ValueError)):
        warehouse_sql(
            spark, awkward, statement.replace("<path>", str(tmp_path / "written"))
        )
    assert list(tmp_path.iterdir()) == []


def test_unloaded_tables_are_empty_with_expected_schema(spark, tmp_path):
    for name, columns in STORED_TABLES.items():
        result_df = warehouse_sql(spark, str(tmp_path), f"SELECT * FROM {name}")
        assert (result_df.dtypes, result_df.count()) == (list(columns.items()), 0)


def test_views_exist_only_after_explicit_registration(spark, awkward):
    session = spark.newSession()
    warehouse_sql(session, awkward, "SELECT * FROM patients")
    assert session.catalog.listTables() == []
    register_views(session, awkward)
    assert {view.name for view in session.catalog.listTables()} == set(STORED_TABLES)
