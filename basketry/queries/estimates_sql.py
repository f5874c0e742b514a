"""DuckDB reference SQL for the exact values that `basketry.queries.estimates` approximates."""

from basketry.queries.common_sql import (
    CANDIDATES,
    RATINGS_LOG,
    LOG_VIEWS,
    PAIRS,
    frequent_itemsets_cte,
    matching_baskets_cte,
    label,
)

EXACT_SUPPORTS = f"""
WITH RECURSIVE {LOG_VIEWS}, {frequent_itemsets_cte(0.079)}
SELECT {label('itemset')}, support FROM frequent"""

EXACT_PAIR_COUNTS = f"WITH {LOG_VIEWS}, {PAIRS} SELECT a, b, n_both, n_baskets FROM pairs, total WHERE a < b"

EXACT_AUDIENCES = f"""
WITH {RATINGS_LOG}
SELECT movie_id, period, count(DISTINCT user_id)
FROM (SELECT *, unnest([coalesce(year(rated_on)::VARCHAR, 'undated'), 'all']) AS period FROM log) GROUP BY ALL"""

EXACT_CANDIDATE_COUNTS = f"""
WITH {LOG_VIEWS}, {CANDIDATES}, {matching_baskets_cte('candidates')},
extremes AS (
    SELECT itemset, min(coalesce(n, 0)) AS least_seen, max(coalesce(n, 0)) AS most_seen
    FROM (SELECT itemset, unnest(itemset) AS item FROM candidates) LEFT JOIN audiences USING (item) GROUP BY itemset)
SELECT {label('itemset')}, count(basket_id), least_seen, most_seen FROM extremes LEFT
JOIN held USING (itemset) GROUP BY ALL"""

SORTED_SIZES = f"""
WITH {LOG_VIEWS}
SELECT 'basket_size', list_sort(list(len(items))) FROM baskets
UNION ALL SELECT 'audience_size', list_sort(list(n)) FROM audiences"""
