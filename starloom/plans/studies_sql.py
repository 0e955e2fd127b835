"""DuckDB reference query for the bias model study."""

from starloom.plans.common_sql import (
    PENALTY_GRID_CTE,
    SPLIT_CTES,
    YEAR_FIT_CTE,
    build_bias_fit_cte,
    query,
    rmse_sql,
    build_scored_cte,
    trials,
)

BIAS_MODEL_STUDY = query(
    SPLIT_CTES,
    PENALTY_GRID_CTE,
    "train AS (SELECT * FROM labelled WHERE split = 'train')",
    trials(
        "SELECT *, 0 AS run FROM train",
        "SELECT *, 0 AS run FROM labelled WHERE split = 'test'",
    ),
    f"""
best AS MATERIALIZED (
    SELECT lambda_movie, lambda_user FROM penalties LEFT JOIN trials USING (lambda_movie, lambda_user)
    GROUP BY ALL ORDER BY {rmse_sql('estimate')}, lambda_movie, lambda_user LIMIT 1
)""",
    build_bias_fit_cte(
        "train", "(SELECT lambda_movie FROM best)", "(SELECT lambda_user FROM best)"
    ),
    YEAR_FIT_CTE,
    build_scored_cte("labelled"),
    f"""
SELECT method, split, lambda_movie, lambda_user, count(rating) AS n,
       {rmse_sql('mu + b_movie + b_user + year_weight * b_year')} AS rmse
FROM (VALUES ('test'), ('validation')) splits(split) LEFT JOIN scored USING (split),
     (VALUES ('bias', 0), ('bias_year', 1)) methods(method, year_weight), best
GROUP BY ALL""",
)
