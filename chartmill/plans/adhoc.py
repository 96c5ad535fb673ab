"""Ad hoc SQL queries over the warehouse tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from chartmill.schemas import STORED_TABLES
from chartmill.session import bind_to_session, clone_session
from chartmill.sources.datasets import read_table

# Disallowed plan nodes, keyed by Spark class name. Both can execute arbitrary code.
_FORBIDDEN_PLAN_NODES = {
    "ScriptTransformation": "TRANSFORM",
    "CallMethodViaReflection": "reflect and java_method",
}

_EXPLAIN_PATTERN = re.compile(
    r"(?:\s|--[^\n]*|/\*.*?\*/)*+EXPLAIN\s*(?:FORMATTED|EXTENDED|CODEGEN|COST)?",
    re.I | re.S,
)

# Per observation category: result counts, and how many of its patients appear in each of the other tables.
CATEGORY_REACH = """
WITH tested AS (
    SELECT category, patient_id, count(*) AS results, count_if(is_abnormal) AS abnormal
    FROM observations
    GROUP BY category, patient_id
),
found AS (
    SELECT patient_id,
           bool_or(source = 'patients') AS known,
           bool_or(source = 'medications') AS prescribed,
           bool_or(source = 'encounters') AS seen
    FROM (
        SELECT patient_id, 'patients' AS source FROM patients
        UNION ALL SELECT patient_id, 'medications' FROM medications
        UNION ALL SELECT patient_id, 'encounters' FROM encounters
    )
    GROUP BY patient_id
)
SELECT category,
       sum(results) AS total_results,
       sum(abnormal) AS abnormal_count,
       count_if(known) AS known_patients,
       count_if(prescribed) AS prescribed_patients,
       count_if(seen) AS seen_patients,
       (SELECT max(run_at) FROM run_log WHERE resource = 'observations' AND status = 'success') AS last_success_at
FROM tested LEFT JOIN found USING (patient_id)
GROUP BY category
"""


def warehouse_sql(
    spark: SparkSession, folder: str, statement: str = CATEGORY_REACH
) -> DataFrame:
    """Run read-only Spark SQL over patients, observations, medications, encounters, run_log and rejects.

    The statement may be a query, EXPLAIN of a query, DESCRIBE or SHOW. Other statements are rejected before
    execution, as are queries that run a script or call Java. The views are registered in a cloned session,
    so the caller's own views are unaffected. A query can still read anything the session has access to.
    """
    isolated_session = clone_session(spark)
    register_views(isolated_session, folder)
    _require_read_only(isolated_session, statement)
    return bind_to_session(isolated_session.sql(statement), spark)


def _require_read_only(spark: SparkSession, statement: str) -> None:
    """Raise unless Spark's parser and analyzer confirm that the statement is read-only."""
    state = spark._jsparkSession.sessionState()
    plan = state.sqlParser().parsePlan(statement)
    if plan.nodeName().startswith(("Describe", "Show")):
        return
    if plan.nodeName() == "ExplainCommand":
        # Validate the explained query too, since planning alone can evaluate parts of it.
        plan = plan.logicalPlan()
        statement = _EXPLAIN_PATTERN.sub("", statement, count=1)
    # `parseQuery` does not accept a trailing semicolon. Both parses must produce the same root node type.
    if (
        state.sqlParser().parseQuery(statement.replace(";", " ")).nodeName()
        != plan.nodeName()
    ):
        raise ValueError("only queries, EXPLAIN, DESCRIBE and SHOW are allowed")
    skip_mode = spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    analyzed_json = state.executePlan(plan, skip_mode).analyzed().toJSON()
    if forbidden_match := re.search(
        rf'"class":"[\w.]*\.({"|".join(_FORBIDDEN_PLAN_NODES)})"', analyzed_json
    ):
        raise ValueError(
            f"a read-only query cannot use {_FORBIDDEN_PLAN_NODES[forbidden_match[1]]}"
        )


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the current snapshot of each table as a temporary view for interactive use."""
    for name in STORED_TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
