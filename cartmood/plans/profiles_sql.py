"""DuckDB SQL for the exact (non-approximate) feature profiling reports."""

from itertools import combinations

from cartmood.learning.rows import FEATURES, NUMERIC_FEATURES
from cartmood.plans.basetables_sql import BASETABLE_SCORING, BASETABLE_TRAINING
from cartmood.plans.evaluation_sql import roc_auc_sql
from cartmood.plans.features_sql import (
    MODEL_ROWS,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)

FEATURE_PROFILE = f"""
SELECT feature, count(DISTINCT value) + count(DISTINCT level) AS distinct_values,
       distinct_values <= 1 AS is_constant,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS std_value
FROM unnest({list(FEATURES)}) AS features(feature)
LEFT JOIN ({unpivot_numeric_sql(MODEL_ROWS)} UNION ALL BY NAME {unpivot_categorical_sql(MODEL_ROWS)}) USING (feature)
GROUP BY feature
"""

FEATURE_AUC = f"""
WITH numbers AS ({unpivot_numeric_sql(MODEL_ROWS)})
SELECT feature, avg(value) FILTER (label = 1) AS positive_mean,
       avg(value) FILTER (label = 0) AS negative_mean, auc_roc
FROM unnest({list(NUMERIC_FEATURES)}) AS features(feature)
LEFT JOIN numbers USING (feature)
LEFT JOIN ({roc_auc_sql("FROM numbers", "feature", "value")}) USING (feature)
GROUP BY feature, auc_roc
"""

FEATURE_CORRELATIONS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({MODEL_ROWS})),
ranked AS (
    SELECT row_no, feature, value,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM ({unpivot_numeric_sql("FROM numbered")})
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.value, b.value), 'NaN') AS pearson,
           nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
    FROM ranked AS a JOIN ranked AS b USING (row_no)
    GROUP BY ALL
)
SELECT * FROM (VALUES {", ".join(map(str, combinations(NUMERIC_FEATURES, 2)))})
    AS pairs(feature_a, feature_b)
LEFT JOIN measured USING (feature_a, feature_b)
"""

HOLDOUT_FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT * EXCLUDE (review), true AS trained FROM ({BASETABLE_TRAINING})
    UNION ALL SELECT *, false FROM ({BASETABLE_SCORING})
), shares AS (
    SELECT feature, count(*) FILTER (trained) AS ours, count(*) FILTER (NOT trained) AS theirs,
           ours / nullif(sum(ours) OVER (PARTITION BY feature), 0)
               - theirs / nullif(sum(theirs) OVER (PARTITION BY feature), 0) AS gap
    FROM ({unpivot_categorical_sql("FROM sides")})
    WHERE level <> ''
    GROUP BY feature, level
), measured AS (
    SELECT feature, sum(ours) AS ours, sum(theirs) AS theirs, sum(abs(gap)) / 2 AS drift
    FROM shares GROUP BY feature
    UNION ALL
    SELECT feature, count(value) FILTER (trained), count(value) FILTER (NOT trained),
           (avg(value) FILTER (NOT trained) - avg(value) FILTER (trained))
               / nullif(stddev_samp(value) FILTER (trained), 0)
    FROM ({unpivot_numeric_sql("FROM sides")}) GROUP BY feature
)
SELECT feature, coalesce(ours, 0)::BIGINT AS training_count,
       coalesce(theirs, 0)::BIGINT AS holdout_count, drift
FROM unnest({list(FEATURES)}) AS features(feature) LEFT JOIN measured USING (feature)
"""
