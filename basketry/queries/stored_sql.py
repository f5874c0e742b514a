"""DuckDB reference SQL for the queries in `basketry.queries.stored`."""

from basketry.queries.common_sql import (
    CANDIDATES,
    BASKET_FILE_VIEWS,
    LOG_VIEWS,
    PUBLISHED_RULES,
    STORED_ITEMSETS,
    matching_baskets_cte,
    label,
    view_ctes,
)

_SUBSETS_CTE = """
splits AS (
    SELECT *, list_filter(itemset, lambda member: member <> left_out) AS subset
    FROM (SELECT *, unnest(itemset) AS left_out FROM stored WHERE k > 1))"""

_CANDIDATE_MATCH_CTES = f"{BASKET_FILE_VIEWS}, {view_ctes('filed')}, {CANDIDATES}, {matching_baskets_cte('candidates')}"

READ_BASKET_FILES = f"""
WITH {BASKET_FILE_VIEWS}
SELECT user_id, {label('list_sort(list(DISTINCT movie_id))')} AS movies, count(DISTINCT movie_id)::INT AS n_movies,
    count(DISTINCT (file_name, line_no)) AS n_lines
FROM filed GROUP BY user_id"""

READ_ITEMSET_FILES = f"""
WITH {STORED_ITEMSETS}
SELECT run_id, {label('itemset')} AS itemset, k, support, n_lines FROM stored"""

READ_CANDIDATE_FILES = f"WITH {CANDIDATES} SELECT {label('itemset')} AS itemset, k, n_lines FROM candidates"

READ_RULE_FILES = f"""
WITH {PUBLISHED_RULES}
SELECT {label('p.antecedent')} AS antecedent, consequent, len(p.antecedent)::INT + 1 AS k, confidence
FROM published p"""

AUDIT_STORED_ITEMSETS = f"""
WITH {STORED_ITEMSETS}, {_SUBSETS_CTE}
SELECT s.run_id, {label('s.itemset')} AS itemset, left_out,
    CASE WHEN p.support IS NULL THEN 'missing_subset' ELSE 'support_too_high' END AS problem,
    s.support, p.support AS subset_support
FROM splits s LEFT JOIN stored p ON p.run_id = s.run_id AND p.itemset = s.subset
WHERE p.support IS NULL OR s.support > p.support"""

PRUNE_CANDIDATES = f"""
WITH {STORED_ITEMSETS},
extended AS (
    SELECT run_id, list_sort(list_append(itemset, item)) AS members
    FROM stored JOIN (SELECT DISTINCT run_id, unnest(itemset) AS item FROM stored) USING (run_id)
    WHERE NOT list_contains(itemset, item)),
complete AS (SELECT run_id, members FROM extended GROUP BY ALL HAVING count(*) = len(members))
SELECT c.run_id, {label('members')} AS itemset, len(members)::INT AS k, s.support IS NOT NULL AS is_stored
FROM complete c LEFT JOIN stored s ON s.run_id = c.run_id AND s.itemset = members"""

RULES_FROM_STORED_ITEMSETS = f"""
WITH {STORED_ITEMSETS}, {_SUBSETS_CTE}
SELECT s.run_id, {label('subset')} AS antecedent, left_out AS consequent, s.k, s.support,
    s.support / p.support AS confidence
FROM splits s JOIN stored p ON p.run_id = s.run_id AND p.itemset = s.subset"""

COMPARE_STORED_RUNS = f"""
WITH {STORED_ITEMSETS},
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM (SELECT DISTINCT run_id FROM stored)
    QUALIFY previous_run_id IS NOT NULL),
compared AS (
    SELECT r.run_id, previous_run_id, itemset AS members,
        max(s.support) FILTER (s.run_id = r.run_id) AS support,
        max(s.support) FILTER (s.run_id = previous_run_id) AS previous_support
    FROM runs r JOIN stored s ON s.run_id IN (r.run_id, previous_run_id) GROUP BY ALL)
SELECT run_id, {label('members')} AS itemset, previous_run_id,
    CASE WHEN previous_support IS NULL THEN 'new' WHEN support IS NULL THEN 'gone' ELSE 'kept' END AS status,
    support, previous_support
FROM compared"""

MATCH_CANDIDATES = f"""
WITH {_CANDIDATE_MATCH_CTES}
SELECT basket_id AS user_id, {label('h.itemset')} AS itemset, len(h.itemset)::INT AS k FROM held h"""

REDUCE_BASKETS = f"""
WITH {_CANDIDATE_MATCH_CTES}
SELECT k, basket_id AS user_id, {label('items')} AS movies, len(items)::INT AS n_movies
FROM (SELECT DISTINCT basket_id, len(itemset)::INT AS k FROM held) JOIN baskets USING (basket_id)"""

CANDIDATE_SUPPORT = f"""
WITH {LOG_VIEWS}, {CANDIDATES}, {matching_baskets_cte('candidates')}
SELECT {label('members')} AS itemset, len(members)::INT AS k, support_count, support_count / n_baskets AS support
FROM (SELECT itemset AS members, count(*) AS support_count FROM held GROUP BY ALL), total"""
