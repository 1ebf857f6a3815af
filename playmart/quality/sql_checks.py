"""User-defined SQL quality checks. A check passes only if its query's first value is zero."""

import logging
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from playmart.errors import QualityCheckError
from playmart.operators.frames import create_small_df
from playmart.session import run_concurrently

log = logging.getLogger(__name__)

_REPORT_SCHEMA = {"check_name": "string", "observed": "bigint", "outcome": "string"}
_OUTCOME_EXPR = """
    CASE WHEN count(*) = 0 THEN 'no_rows'
         WHEN max(cell_0) IS NULL THEN 'null_cell'
         WHEN try_cast(max(cell_0) AS double) = 0 THEN 'passed'
         ELSE 'nonzero' END AS outcome"""


def run_sql_checks(spark: SparkSession, checks: Mapping[str, str]) -> DataFrame:
    """Run the named SQL checks concurrently and return one report row per check.

    Each row has ``check_name``, ``observed`` (the first column of the query's first row) and
    ``outcome``. A query error is reported as ``error: <reason>`` and does not affect other checks.
    """

    def run_check(name: str, sql: str) -> tuple:
        try:
            result = spark.sql(sql)
            first_row = result.toDF(
                *(f"cell_{i}" for i in range(len(result.columns)))
            ).limit(1)
            return (
                name,
                *first_row.selectExpr(
                    "try_cast(max(cell_0) AS bigint)", _OUTCOME_EXPR
                ).first(),
            )
        except (PySparkException, Py4JJavaError) as error:
            log.debug("Check %s could not be run", name, exc_info=True)
            return name, None, f"error: {str(error).strip().splitlines()[0]}"

    report_rows = run_concurrently(
        spark, [partial(run_check, *check) for check in checks.items()]
    )
    return create_small_df(spark, _REPORT_SCHEMA, report_rows)


def require_all_zero(report: DataFrame) -> None:
    """Raise ``QualityCheckError`` listing the report's failed checks, if there are any."""
    failures = [
        f"{name}: {outcome}" + ("" if observed is None else f" ({observed})")
        for name, observed, outcome in report.filter("outcome != 'passed'").collect()
    ]
    if failures:
        raise QualityCheckError(sorted(failures))
