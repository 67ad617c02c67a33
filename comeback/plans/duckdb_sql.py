"""DuckDB reference query used to independently validate the score sheet published by Spark."""

PUBLISHED_SCORE_SHEET = """
SELECT customer_id, result, row_number() OVER (ORDER BY customer_id) AS position
FROM (SELECT DISTINCT customer_id FROM order_lines WHERE customer_id IS NOT NULL)
LEFT JOIN (
    SELECT customer_id, max(result) AS result FROM outside_scores
    WHERE scorer = 'panel' AND result BETWEEN 0 AND 1 GROUP BY customer_id) USING (customer_id)"""
