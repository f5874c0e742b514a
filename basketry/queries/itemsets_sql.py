"""DuckDB reference SQL for the expected results of `basketry.queries.itemsets`."""

from basketry.queries.common_sql import (
    RATINGS_LOG,
    LOG_VIEWS,
    SELECT_FREQUENT,
    frequent_itemsets_cte,
    label,
)

_FREQUENT = f"{LOG_VIEWS}, {frequent_itemsets_cte(0.1)}"
_SELECT_SUPERSETS = "SELECT 1 FROM frequent f WHERE f.k > frequent.k AND list_has_all(f.itemset, frequent.itemset)"

FREQUENT_ITEMSETS = f"WITH RECURSIVE {_FREQUENT} {SELECT_FREQUENT}"

FREQUENT_ITEMSETS_MAX_SIZE = f"WITH RECURSIVE {LOG_VIEWS}, {frequent_itemsets_cte(0.01, max_size=3)} {SELECT_FREQUENT}"

LEVEL_STATS = f"""
WITH RECURSIVE {_FREQUENT}
SELECT k, count(*) AS n_itemsets, CASE WHEN k > 1 THEN k * count(*) ELSE 0 END AS n_rules,
    len(list_distinct(flatten(list(itemset)))) AS n_movies
FROM frequent GROUP BY k"""

CLOSED_ITEMSETS = f"{FREQUENT_ITEMSETS} WHERE NOT EXISTS ({_SELECT_SUPERSETS} AND f.support_count = frequent.support_count)"

MAXIMAL_ITEMSETS = f"{FREQUENT_ITEMSETS} WHERE NOT EXISTS ({_SELECT_SUPERSETS})"

MINIMAL_RARE_ITEMSETS = f"""
WITH RECURSIVE {_FREQUENT},
extended AS (
    SELECT list_sort(list_append(itemset, item)) AS members, len(list_intersect(s.holders, i.holders)) AS n, s.n_baskets
    FROM frequent s JOIN frequent_items i ON NOT list_contains(itemset, item))
SELECT {label('members')} AS itemset, len(members)::INT AS k, n AS support_count, n / n_baskets AS support
FROM extended GROUP BY members, n, n_baskets HAVING count(*) = k AND support <= 0.1::DOUBLE"""

# The 500th-highest support count among itemsets of the 33 most-viewed movies is a lower bound on the 500th overall.
TOP_ITEMSETS = f"""
WITH RECURSIVE {LOG_VIEWS},
holders AS MATERIALIZED (
    SELECT item, list(basket_id) AS users, row_number() OVER (ORDER BY count(*) DESC, item) <= 33 AS is_popular
    FROM views GROUP BY item),
popular AS (
    SELECT [item] AS members, users FROM holders WHERE is_popular
    UNION ALL
    SELECT list_append(members, item), list_intersect(p.users, h.users)
    FROM popular p JOIN holders h ON is_popular AND item > members[-1] WHERE len(members) < 4),
bar AS (
    SELECT CASE WHEN count(*) = 3 THEN greatest(min(n), 1) ELSE 1 END AS least_count
    FROM (SELECT len(users) AS n FROM popular
    QUALIFY row_number() OVER (PARTITION BY len(members) ORDER BY n DESC) = 500)),
grown AS (
    SELECT [item] AS members, users FROM holders, bar WHERE len(users) >= least_count
    UNION ALL
    SELECT list_append(members, item), list_intersect(g.users, h.users) AS shared
    FROM grown g JOIN (SELECT * FROM holders, bar WHERE len(users) >= least_count) h ON item > members[-1]
    WHERE len(members) < 4 AND len(shared) >= least_count)
SELECT len(members)::INT AS k, row_number() OVER (PARTITION BY k ORDER BY len(users) DESC, members)::INT AS place,
    {label('members')} AS itemset, len(users) AS support_count
FROM grown WHERE k > 1 QUALIFY place <= 500"""

SUPPORT_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {LOG_VIEWS}, {frequent_itemsets_cte(0.05)}
SELECT threshold_pct, k, count(*) AS n_itemsets, CASE WHEN k > 1 THEN k * count(*) ELSE 0 END AS n_rules,
    len(list_distinct(flatten(list(itemset)))) AS n_movies, len(list_distinct(flatten(list(holders)))) AS n_users
FROM frequent JOIN (SELECT unnest([5, 10, 15, 20, 30]) AS threshold_pct) ON support > threshold_pct / 100
GROUP BY threshold_pct, k"""

ITEMSETS_PER_YEAR = f"""
WITH RECURSIVE {RATINGS_LOG},
views AS (SELECT DISTINCT year(rated_on)::INT AS rated_year, user_id AS basket_id, movie_id AS item FROM log),
{frequent_itemsets_cte(0.1, by='rated_year')}
SELECT population AS rated_year, {label('itemset')} AS itemset, k, support_count, support FROM frequent
WHERE support_count >= 5"""

EMERGING_ITEMSETS = f"""
WITH RECURSIVE {RATINGS_LOG},
views AS (SELECT DISTINCT rated_on >= DATE '2023-01-01' AS is_late, user_id AS basket_id, movie_id AS item FROM log),
baskets AS (SELECT is_late, list(item) AS items FROM views GROUP BY is_late, basket_id),
{frequent_itemsets_cte(0.1, by='is_late')}
SELECT {label('members')} AS itemset, len(members)::INT AS k,
    count(*) FILTER (NOT is_late AND list_has_all(items, members))
        / greatest(count(*) FILTER (NOT is_late), 1) AS early_support,
    count(*) FILTER (is_late AND list_has_all(items, members)) / greatest(count(*) FILTER (is_late), 1) AS late_support,
    late_support / nullif(early_support, 0) AS growth
FROM (SELECT DISTINCT itemset AS members FROM frequent), baskets GROUP BY members"""

MOVIE_GENRE_ITEMSETS = f"""
WITH RECURSIVE {RATINGS_LOG},
tags AS (
    SELECT movie_id, lower(trim(name, ' ')) AS genre
    FROM (SELECT movie_id, unnest(genres) AS name FROM movies) WHERE genre <> ''),
views AS (
    SELECT user_id AS basket_id, {{'genre': '', 'movie': movie_id}} AS item FROM log
    UNION SELECT user_id, {{'genre': genre, 'movie': 0}} FROM log JOIN tags USING (movie_id)),
{frequent_itemsets_cte(0.1, max_size=3)},
mixed AS (
    SELECT [m.movie FOR m IN itemset IF m.genre = ''] AS ids, [m.genre FOR m IN itemset IF m.genre <> ''] AS names,
        k, support_count, support
    FROM frequent)
SELECT coalesce({label('ids')}, '') AS movies, coalesce(array_to_string(names, '|'), '') AS genres, k, support_count,
    support
FROM mixed WHERE NOT EXISTS (SELECT 1 FROM tags WHERE list_contains(ids, movie_id) AND list_contains(names, genre))"""

VIEWING_SEQUENCES = f"""
WITH RECURSIVE {RATINGS_LOG},
firsts AS MATERIALIZED (
    SELECT user_id, movie_id, min(rated_on) AS day
    FROM log WHERE rated_on IS NOT NULL GROUP BY ALL),
total AS (SELECT count(DISTINCT user_id) AS n_users FROM firsts),
followers AS (
    SELECT [movie_id] AS movies, user_id, day FROM firsts
    UNION ALL
    SELECT list_append(movies, movie_id) AS longer, user_id, firsts.day
    FROM followers JOIN firsts USING (user_id), total WHERE firsts.day > followers.day
    QUALIFY count(*) OVER (PARTITION BY longer) / n_users > 0.1::DOUBLE)
SELECT {label('movies')} AS movie_sequence, len(movies)::INT AS k, count(*) AS support_count,
    count(*) / n_users AS support
FROM followers, total WHERE len(movies) > 1 GROUP BY movies, n_users"""
