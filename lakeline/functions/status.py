"""Classification of pipeline and result states. States compare exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pipeline states that count as a successful or a failed end of an ingestion run.
SUCCEEDED_STATES = ("success", "partialSuccess")
FAILED_STATES = ("failed", "error")
TERMINAL_STATES = SUCCEEDED_STATES + FAILED_STATES

# Result statuses of a model or test that count as a failure, and as a clean pass.
FAILED_RESULT_STATUSES = ("error", "fail")
PASSED_RESULT_STATUSES = ("success", "pass")


def pipeline_outcome(state: Column) -> Column:
    """'succeeded', 'failed' or 'pending' for a pipeline state (NULL is pending)."""
    return (F.when(state.isin(*SUCCEEDED_STATES), F.lit("succeeded"))
            .when(state.isin(*FAILED_STATES), F.lit("failed"))
            .otherwise(F.lit("pending")))


def is_failed_result(status: Column) -> Column:
    """True for 'error' or 'fail', false otherwise (NULL included)."""
    return F.coalesce(status.isin(*FAILED_RESULT_STATUSES), F.lit(False))
