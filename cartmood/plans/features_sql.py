"""DuckDB SQL equivalents of the feature jobs, where possible: DuckDB has no chi-square p-value."""

from cartmood.learning.rows import FEATURES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from cartmood.plans.basetables_sql import BASETABLE_TRAINING


def unpivot_numeric_sql(query: str) -> str:
    """Return SQL that unpivots the numeric features into ``feature`` and ``value`` columns."""
    values = ", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)
    return f"""
    SELECT *, unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{values}]) AS value FROM ({query})
    """


def unpivot_categorical_sql(query: str) -> str:
    """Return SQL that unpivots the categorical features into ``feature`` and ``level`` columns."""
    levels = ", ".join(CATEGORICAL_FEATURES)
    return f"""
    SELECT *, unnest({list(CATEGORICAL_FEATURES)}) AS feature, unnest([{levels}]) AS level FROM ({query})
    """


HAS_ALL_FEATURES = " AND ".join(
    f"coalesce({name}::VARCHAR, '') <> ''" for name in FEATURES
)

MODEL_ROWS = f"""
SELECT * EXCLUDE (review), (review = 'positive')::DOUBLE AS label
FROM ({BASETABLE_TRAINING})
WHERE {HAS_ALL_FEATURES}
"""

TRAIN_VAL_TEST_SPLIT = f"""
SELECT order_id, label,
       CASE WHEN ticket < 70 THEN 'train' WHEN ticket < 85 THEN 'validation' ELSE 'test' END
           AS split
FROM (SELECT *, ('0x' || md5('42:' || order_id)[:8])::BIGINT % 100 AS ticket FROM ({MODEL_ROWS}))
"""

CLASS_WEIGHTS = f"""
SELECT label, row_count, row_count / sum(row_count) OVER () AS share, class_weight,
       row_count * class_weight AS weighted_rows,
       weighted_rows / sum(weighted_rows) OVER () AS weighted_share
FROM (SELECT label, count(*) AS row_count, if(label = 0, 2.5, 1.0)::DOUBLE AS class_weight
      FROM ({MODEL_ROWS}) GROUP BY label)
"""

STRING_INDEX = f"""
SELECT *,
       (row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, level) - 1)::INT
           AS level_index,
       level_index + 1 = count(*) OVER (PARTITION BY feature) AS is_last
FROM (SELECT feature, level, count(*) AS row_count FROM ({unpivot_categorical_sql(MODEL_ROWS)}) GROUP BY ALL)
"""

FEATURE_NAMES = f"""
SELECT (row_number() OVER (ORDER BY list_position({list(FEATURES)}, feature), level_index) - 1)::INT
           AS slot,
       concat_ws('_', feature, level) AS name, feature, level
FROM (SELECT feature, level, level_index FROM ({STRING_INDEX}) WHERE NOT is_last
      UNION ALL SELECT unnest({list(NUMERIC_FEATURES)}), NULL, 0)
"""

FEATURE_MATRIX = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({MODEL_ROWS})),
names AS ({FEATURE_NAMES}),
entries AS (
    SELECT row_no, slot, value FROM ({unpivot_numeric_sql("FROM numbered")}) JOIN names USING (feature)
    UNION ALL
    SELECT row_no, slot, 1 FROM ({unpivot_categorical_sql("FROM numbered")}) JOIN names USING (feature, level)
)
SELECT order_id, label, (SELECT count(*) FROM names)::INT AS slot_count,
       list(slot ORDER BY slot) AS slots, list(value ORDER BY slot) AS slot_values
FROM numbered JOIN entries USING (row_no)
WHERE value <> 0
GROUP BY row_no, order_id, label
"""

CAP_RARE_CATEGORIES = f"""
SELECT order_id, if(level_index < 100, categories, 'other') AS categories,
       level_index >= 100 AS is_folded
FROM ({MODEL_ROWS}) JOIN ({STRING_INDEX}) ON feature = 'categories' AND level = categories
"""

# Pearson's statistic is n * (sum of observed^2 / (row total * column total) - 1).
CHI2_BINNED_SCORES = f"""
WITH binned AS (
    SELECT feature, label,
           10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
               // count(*) OVER (PARTITION BY feature) AS bin
    FROM ({unpivot_numeric_sql(MODEL_ROWS)})
), cells AS (
    SELECT feature, bin, label, count(*) AS observed,
           sum(count(*)) OVER (PARTITION BY feature, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY feature, label) AS with_label
    FROM binned
    GROUP BY feature, bin, label
)
SELECT feature, count(DISTINCT bin)::INT AS bin_count,
       sum(observed) * (sum(observed * observed / (in_bin * with_label)) - 1) AS statistic,
       (count(DISTINCT bin) - 1) * (count(DISTINCT label) - 1) AS degrees_of_freedom
FROM cells
GROUP BY feature
"""
