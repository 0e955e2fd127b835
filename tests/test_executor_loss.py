"""Test that job results are unaffected when executor data is lost mid-run."""

import pytest

from starloom.plans import bias_models, bias_models_sql, holdouts, holdouts_sql
from tests.helpers import assert_same_rows, run_sql
from tests.losses import losing_executors


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(holdouts.warm_holdout, holdouts_sql.WARM_HOLDOUT, id="holdout"),
        pytest.param(
            bias_models.predict_bias_year,
            bias_models_sql.PREDICT_BIAS_YEAR,
            id="bias model",
        ),
    ],
)
def test_salted_jobs_match_reference_sql_after_executor_loss(
    spark, awkward, no_broadcasts, job, statement
):
    with losing_executors(spark):
        result = job(spark, awkward).toArrow()
    assert_same_rows(result, run_sql(statement, awkward))
