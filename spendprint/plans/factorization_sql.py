"""DuckDB SQL for the co-occurrence grid used to train purchase embeddings."""

COOCCURRENCE_GRID = """
    WITH cells AS (
        SELECT *,
               unnest((SELECT list(DISTINCT subsector_id) FROM hist_transactions)) AS subsector_id
        FROM (SELECT DISTINCT city_id, merchant_category_id, state_id FROM hist_transactions))
    SELECT city_id, merchant_category_id, state_id, subsector_id,
           count(row_no) AS purchases, ln(1 + count(row_no)) AS num
    FROM cells
    LEFT JOIN hist_transactions USING (city_id, merchant_category_id, state_id, subsector_id)
    GROUP BY ALL
"""
