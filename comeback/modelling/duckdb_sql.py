"""DuckDB reference queries for the metrics, used to independently validate the Spark jobs."""

from comeback.features.duckdb_sql import LABELS

_WITH_SCORED = f"""
WITH scored AS (
    SELECT scorer, customer_id, label, max(result) AS result
    FROM outside_scores JOIN ({LABELS}) USING (customer_id)
    WHERE result BETWEEN 0 AND 1 GROUP BY ALL)"""

WEIGHTED_LOGLOSS = f"""{_WITH_SCORED}
SELECT scorer, count(*) AS customers, sum(label)::BIGINT AS positives,
       sum(-3 * label * ln(p) - (1 - label) * ln(1 - p)) / count(*) AS loss
FROM (SELECT *, least(greatest(result, 1e-15), 1 - 1e-15) AS p FROM scored) GROUP BY scorer"""

SCORE_RANKING_AUC = f"""{_WITH_SCORED},
levels AS (
    SELECT scorer, sum(label) AS returned, sum(1 - label) AS lost,
           sum(sum(1 - label)) OVER (PARTITION BY scorer ORDER BY result) AS lost_so_far
    FROM scored GROUP BY scorer, result)
SELECT scorer, sum(returned)::BIGINT AS positives, sum(lost)::BIGINT AS negatives,
       sum(returned * (lost_so_far - lost / 2)) / nullif(positives * negatives, 0) AS auc
FROM levels GROUP BY scorer"""

SCORE_LIFT_DECILES = f"""{_WITH_SCORED},
ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY scorer) AS overall_rate,
           1 + 10 * (row_number() OVER (PARTITION BY scorer ORDER BY result DESC, customer_id) - 1)
               // count(*) OVER (PARTITION BY scorer) AS tenth
    FROM scored)
SELECT scorer, tenth::INT AS decile, count(*) AS customers, avg(result) AS mean_result,
       avg(label) AS repurchase_rate, avg(label) / nullif(max(overall_rate), 0) AS lift
FROM ranked GROUP BY scorer, tenth"""

# Max-min formula for isotonic regression: the fit at i is the max over a <= i of the min over
# b >= i of the weighted mean on [a, b].
CALIBRATED_SCORES = f"""{_WITH_SCORED},
levels AS (
    SELECT scorer, result, sum(3 * label) AS hits, sum(2 * label + 1) AS weight,
           sum(sum(3 * label)) OVER so_far AS all_hits,
           sum(sum(2 * label + 1)) OVER so_far AS all_weight
    FROM scored GROUP BY scorer, result WINDOW so_far AS (PARTITION BY scorer ORDER BY result)),
means AS (
    SELECT scorer, b.result,
           min((b.all_hits - a.all_hits + a.hits) / (b.all_weight - a.all_weight + a.weight))
               OVER (PARTITION BY scorer, a.result ORDER BY b.result DESC) AS lowest
    FROM levels a JOIN levels b USING (scorer) WHERE a.result <= b.result),
fit AS (SELECT scorer, result AS level, max(lowest) AS p FROM means GROUP BY ALL),
sheets AS (
    SELECT scorer, customer_id, max(result) AS result FROM outside_scores
    WHERE customer_id IS NOT NULL AND result BETWEEN 0 AND 1 GROUP BY ALL)
SELECT scorer, customer_id, label, result,
       coalesce(max(p) FILTER (level <= result), min(p)) AS calibrated
FROM sheets LEFT JOIN ({LABELS}) USING (customer_id) LEFT JOIN fit USING (scorer)
GROUP BY 1, 2, 3, 4"""
