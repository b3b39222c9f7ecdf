"""Reference SQL for the deterministic model-side jobs, written for DuckDB over the stored tables."""

from gridpanel.operators.series import WIDE_FEATURES
from gridpanel.plans.panel_sql import HORIZON_TRAINING_TABLE_SQL, WIDE_TRAINING_TABLE_SQL

_TRAIN = f"SELECT * FROM ({WIDE_TRAINING_TABLE_SQL}) WHERE date <= DATE '2025-01-01'"

STANDARDIZED_FEATURES_SQL = f"WITH w AS ({_TRAIN})\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std, count(*) AS n FROM w"
    for f in WIDE_FEATURES)

PERSISTENCE_SKILL_SQL = f"""
WITH e AS (SELECT year(date)::INT AS year, label AS obs, soil_moisture AS pred, soil_moisture - label AS e
           FROM ({HORIZON_TRAINING_TABLE_SQL}))
SELECT year, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias,
       CASE WHEN var_pop(obs) > 0 THEN 1 - sum(e * e) / (count(*) * var_pop(obs)) END AS r2,
       sqrt(greatest(avg(e * e) - avg(e) * avg(e), 0)) AS ubrmse,
       100 * avg(CASE WHEN abs(pred) + abs(obs) <> 0 THEN 2 * abs(e) / (abs(pred) + abs(obs)) END) AS smape
FROM e GROUP BY ROLLUP (year)
"""

EXPANDING_YEAR_FOLDS_SQL = f"""
WITH y AS (SELECT year(date)::INT AS year, count(*) AS n FROM ({_TRAIN}) GROUP BY 1),
r AS (SELECT year, n, row_number() OVER (ORDER BY year) AS i FROM y)
SELECT a.i::INT AS fold,
       (SELECT list(b.year ORDER BY b.year) FROM r b WHERE b.i <= a.i) AS train_years,
       c.year AS test_year,
       (SELECT sum(b.n) FROM r b WHERE b.i <= a.i)::BIGINT AS n_train, c.n::BIGINT AS n_test
FROM r a JOIN r c ON c.i = a.i + 1
"""
