"""DuckDB reference SQL for the queries in `basketry.queries.runs`."""

from basketry.queries.common_sql import (
    BLOCK_RATINGS,
    CANDIDATES,
    BASKET_FILE_VIEWS,
    LOG_VIEWS,
    RAW_RATINGS,
    RULES,
    SELECT_FREQUENT,
    STORED_ITEMSETS,
    frequent_itemsets_cte,
    matching_baskets_cte,
    label,
    view_ctes,
)

MINE_RATING_BLOCKS = f"""
WITH RECURSIVE {BLOCK_RATINGS}, {view_ctes('block_ratings')}, {frequent_itemsets_cte(0.1)}, {RULES}
SELECT {label('itemset')} AS itemset, consequent, k, support, support / antecedent_support AS confidence FROM rules
UNION ALL
SELECT {label('itemset')}, itemset[1], k, support, NULL FROM frequent WHERE k = 1"""

MINE_RAW_EXPORTS = f"""
WITH RECURSIVE {RAW_RATINGS}, {view_ctes('raw_ratings')}, {frequent_itemsets_cte(0.15)}, {RULES}
SELECT concat('iteration_', k, '/itemsets') AS folder, {label('itemset')} AS label, support AS measure FROM frequent
UNION ALL
SELECT concat('iteration_', k, '/probabilities'), concat('[', array_to_string(antecedent, ', '), '] -> ', consequent),
    support / antecedent_support
FROM rules"""

MINE_CAPPED_BLOCKS = f"""
WITH RECURSIVE {BLOCK_RATINGS}, {view_ctes('block_ratings WHERE movie_id <= 10000 AND user_id < 40000')},
    {frequent_itemsets_cte(0.1)}
SELECT {label('itemset')} AS itemset, k, support_count, n_baskets AS n_users, support FROM frequent"""

MINE_LEVEL_TREE = f"""
WITH RECURSIVE {RAW_RATINGS}, {view_ctes('raw_ratings')}, {frequent_itemsets_cte(0.1)}, {RULES},
candidates AS MATERIALIZED (
    SELECT itemset FROM frequent WHERE k = 1
    UNION
    SELECT list_sort(list_distinct(a.itemset || b.itemset)) FROM frequent a JOIN frequent b USING (k)
    WHERE len(list_distinct(a.itemset || b.itemset)) = k + 1),
{matching_baskets_cte('candidates')},
trimmed AS (
    SELECT basket_id, string_agg(itemset[1], ',' ORDER BY itemset) AS movies
    FROM held WHERE len(itemset) = 1 GROUP BY basket_id)
SELECT concat('iteration_', k, '/itemsets') AS folder, {label('itemset')} AS label, support AS measure,
    NULL::TEXT AS movies
FROM frequent
UNION ALL
SELECT concat('iteration_', k, '/probabilities'), concat('[', array_to_string(antecedent, ', '), '] -> ', consequent),
    support / antecedent_support, NULL
FROM rules
UNION ALL
SELECT concat('join_iteration_', len(itemset)), {label('itemset')}, NULL, NULL FROM candidates WHERE len(itemset) > 1
UNION ALL
SELECT concat('iteration_', k, '/users'), basket_id::TEXT, NULL, movies
FROM (SELECT DISTINCT len(itemset) AS k, basket_id FROM held) JOIN trimmed USING (basket_id)"""

COUNT_BLOCK_USERS = f"""
WITH {BLOCK_RATINGS}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_views,
    count(DISTINCT (file_name, block_no)) AS n_blocks
FROM block_ratings"""

BUILD_FIRST_LEVEL = f"""
WITH {BLOCK_RATINGS}, {view_ctes('block_ratings')}
SELECT basket_id AS user_id, string_agg(item, ',' ORDER BY item) AS movies, count(*)::INT AS n_movies
FROM views WHERE item IN (SELECT item FROM audiences, total WHERE n / n_baskets > 0.1::DOUBLE) GROUP BY basket_id"""

JOIN_LEVEL_CANDIDATES = f"""
WITH {STORED_ITEMSETS},
unions AS (
    SELECT run_id, k + 1 AS k, list_sort(list_distinct(a.itemset || b.itemset)) AS members
    FROM stored a JOIN stored b USING (run_id, k))
SELECT DISTINCT run_id, {label('members')} AS itemset, k FROM unions WHERE len(members) = k"""

COUNT_LEVEL_CANDIDATES = f"""
WITH RECURSIVE {BASKET_FILE_VIEWS}, {view_ctes('filed')}, {CANDIDATES}, {frequent_itemsets_cte(0.1)}, {RULES}
SELECT {label('itemset')} AS itemset, consequent, k, support_count, support, support / antecedent_support AS confidence
FROM rules SEMI JOIN candidates USING (itemset)"""

RESUME_MINING = f"WITH RECURSIVE {BASKET_FILE_VIEWS}, {view_ctes('filed')}, {frequent_itemsets_cte(0.1)} {SELECT_FREQUENT}"

MINING_LEVEL_REPORT = f"""
WITH RECURSIVE {LOG_VIEWS}, {frequent_itemsets_cte(0.1)},
candidates AS MATERIALIZED (
    SELECT [item] AS itemset FROM audiences
    UNION
    SELECT list_sort(list_distinct(a.itemset || b.itemset)) FROM frequent a JOIN frequent b USING (k)
    WHERE len(list_distinct(a.itemset || b.itemset)) = k + 1),
{matching_baskets_cte('candidates')},
matches AS (
    SELECT len(itemset) AS k, count(*) AS n_matches,
        count(DISTINCT basket_id) FILTER (len(itemset) > 1 OR itemset IN (SELECT itemset FROM frequent)) AS n_baskets
    FROM held GROUP BY 1),
levels AS (SELECT 1 AS k UNION SELECT k + 1 FROM frequent GROUP BY k HAVING count(*) > 1)
SELECT k,
    (SELECT count(*) FROM candidates WHERE len(itemset) = levels.k) AS n_candidates,
    coalesce(n_matches, 0) AS n_matches,
    coalesce(n_baskets, 0) AS n_baskets,
    (SELECT count(*) FROM frequent WHERE frequent.k = levels.k) AS n_itemsets,
    (SELECT count(*) * levels.k FROM frequent WHERE frequent.k = levels.k AND frequent.k > 1) AS n_rules
FROM levels LEFT JOIN matches USING (k)"""
