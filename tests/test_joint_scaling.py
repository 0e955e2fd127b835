"""Test that the joint fit's disk usage is independent of the number of iterations."""

from starloom.models.joint import fit_jointly
from tests.usage import list_checkpoints, generate_skewed_ratings


def test_retains_only_initial_and_final_effect_checkpoints(spark):
    checkpoints_before = list_checkpoints(spark)
    model = fit_jointly(generate_skewed_ratings(spark, 1000), tolerance=0.005)
    assert len(list_checkpoints(spark) - checkpoints_before) <= 4
    assert model.users.rows.count() == 100
