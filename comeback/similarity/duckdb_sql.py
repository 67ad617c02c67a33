"""DuckDB reference queries used to independently validate the similarity and corpus jobs."""

from comeback.similarity.corpus import ENTRIES_PER_PART

_WITH_PURCHASES = """
WITH words AS (
    SELECT DISTINCT goods_id, order_pay_time::DATE AS order_pay_date, customer_id
    FROM order_lines
    WHERE customer_id IS NOT NULL AND goods_id IS NOT NULL AND order_pay_time < '2014-01-01'),
purchases AS (SELECT DISTINCT goods_id, customer_id FROM words),
items AS (SELECT goods_id, count(*) AS buyers FROM purchases GROUP BY goods_id),
pairs AS (
    SELECT a.goods_id AS item_a, b.goods_id AS item_b, count(*) AS shared_buyers
    FROM purchases a JOIN purchases b USING (customer_id) GROUP BY ALL),
sized AS (
    SELECT pairs.*, a.buyers AS buyers_a, b.buyers AS buyers_b,
           shared_buyers / sqrt(a.buyers * b.buyers) AS cosine
    FROM pairs JOIN items a ON a.goods_id = item_a JOIN items b ON b.goods_id = item_b)"""

ITEM_INDEX = f"""{_WITH_PURCHASES}
SELECT goods_id, row_number() OVER (ORDER BY goods_id) - 1 AS item_index FROM items"""

ITEM_BUYER_SETS = f"""{_WITH_PURCHASES}
SELECT goods_id, list(customer_id ORDER BY customer_id) AS goods_userlist,
       count(*) AS goods_usercount
FROM purchases GROUP BY goods_id"""

ITEM_BUYER_SEQUENCES = f"""{_WITH_PURCHASES}
SELECT goods_id,
       row_number() OVER (PARTITION BY goods_id ORDER BY order_pay_date, customer_id) AS position,
       order_pay_date, customer_id
FROM words"""

ITEM_BUYER_DOCUMENTS = f"""{_WITH_PURCHASES}
SELECT goods_id, string_agg(customer_id, ' ' ORDER BY order_pay_date, customer_id) AS document,
       count(*) AS words
FROM words GROUP BY goods_id"""

ITEM_BUYER_TERM_COUNTS = f"""{_WITH_PURCHASES}
SELECT goods_id, customer_id, dense_rank() OVER (ORDER BY customer_id) - 1 AS term_index,
       count(*) AS term_count
FROM words GROUP BY goods_id, customer_id"""

ITEM_COOCCURRENCE = f"{_WITH_PURCHASES} SELECT * FROM pairs"

ITEM_COSINE = f"{_WITH_PURCHASES} SELECT item_a, item_b, cosine FROM sized"

ITEM_JACCARD = f"""{_WITH_PURCHASES}
SELECT item_a, item_b, shared_buyers / (buyers_a + buyers_b - shared_buyers) AS jaccard
FROM sized"""

MOST_SIMILAR_ITEMS = f"""{_WITH_PURCHASES}
SELECT item_a AS goods_id,
       row_number() OVER (
           PARTITION BY item_a
           ORDER BY shared_buyers::HUGEINT * shared_buyers * (1::HUGEINT << 64) // buyers_b DESC,
                    item_b)::INT AS rank,
       item_b AS neighbour_id, shared_buyers, cosine
FROM sized WHERE item_a <> item_b QUALIFY rank <= 10"""

BUYER_SET_OVERLAP = f"""{_WITH_PURCHASES}
SELECT item_a, item_b, coalesce(a.buyers, 0) AS buyers_a, coalesce(b.buyers, 0) AS buyers_b,
       coalesce(pairs.shared_buyers, 0) AS shared_buyers,
       buyers_a + buyers_b - coalesce(pairs.shared_buyers, 0) AS combined_buyers
FROM (SELECT DISTINCT * FROM goods_pairs WHERE item_a IS NOT NULL AND item_b IS NOT NULL)
LEFT JOIN pairs USING (item_a, item_b)
LEFT JOIN items a ON a.goods_id = item_a
LEFT JOIN items b ON b.goods_id = item_b"""

ITEM_BUYER_SET_PARTS = f"""{_WITH_PURCHASES}
SELECT goods_id, (position - 1) // {ENTRIES_PER_PART} + 1 AS part,
       list(customer_id ORDER BY position) AS goods_userlist, count(*) AS goods_usercount
FROM (SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY customer_id) AS position
      FROM purchases)
GROUP BY ALL"""

ITEM_BUYER_DOCUMENT_PARTS = f"""
SELECT goods_id, (position - 1) // {ENTRIES_PER_PART} + 1 AS part,
       string_agg(customer_id, ' ' ORDER BY position) AS document, count(*) AS words
FROM ({ITEM_BUYER_SEQUENCES}) GROUP BY ALL"""

RECOMMENDED_ITEMS = f"""{_WITH_PURCHASES},
candidates AS (
    SELECT customer_id, neighbour_id AS goods_id, sum(cosine) AS score, count(*) AS supporting_items
    FROM purchases JOIN ({MOST_SIMILAR_ITEMS}) USING (goods_id) GROUP BY 1, 2)
SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY round(score, 9) DESC, goods_id)::INT AS rank,
       goods_id, score, supporting_items
FROM candidates ANTI JOIN purchases USING (customer_id, goods_id) QUALIFY rank <= 10"""
