"""DuckDB reference SQL for the expected results of `basketry.queries.ratings`."""

from basketry.queries.common_sql import (
    BASKET_FILE_VIEWS,
    RATINGS_LOG,
    LOG_VIEWS,
    frequent_itemsets_cte,
    label,
)

MOVIE_SUPPORT = f"""
WITH {LOG_VIEWS}
SELECT item AS movie_id, n AS support_count, n / n_baskets AS support, support > 0.1::DOUBLE AS is_frequent
FROM audiences, total"""

KEEP_FREQUENT_MOVIES = f"""
WITH {LOG_VIEWS}
SELECT movie_id, user_id, rating, rated_on FROM log
WHERE movie_id IN (SELECT item FROM audiences, total WHERE n / n_baskets > 0.1::DOUBLE)"""

BUILD_BASKETS = f"""
WITH {LOG_VIEWS}
SELECT basket_id AS user_id, {label('items')} AS movies, len(items)::INT AS n_movies FROM baskets"""

MERGE_BASKETS = f"""
WITH {RATINGS_LOG}, {BASKET_FILE_VIEWS},
merged AS (
    SELECT user_id, movie_id, bool_or(was_stored) AS was_stored
    FROM (SELECT user_id, movie_id, true AS was_stored FROM filed UNION ALL SELECT user_id, movie_id, false FROM log)
    GROUP BY ALL)
SELECT user_id, string_agg(movie_id, ',' ORDER BY movie_id) AS movies, count(*)::INT AS n_movies,
    count(*) FILTER (NOT was_stored)::INT AS n_added,
    CASE WHEN NOT bool_or(was_stored) THEN 'inserted' WHEN bool_and(was_stored) THEN 'unchanged'
        ELSE 'updated' END AS status
FROM merged GROUP BY user_id"""

UPSERT_LATEST_RATINGS = f"""
WITH {RATINGS_LOG}
SELECT user_id, movie_id, rating, rated_on, loaded_at FROM log
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_on DESC NULLS LAST, loaded_at DESC, rating DESC NULLS LAST) = 1"""

REFRESH_ITEMSETS = f"""
WITH RECURSIVE {LOG_VIEWS},
old_views AS (SELECT DISTINCT user_id AS basket_id, movie_id AS item FROM log WHERE loaded_at < TIMESTAMP '2024-01-01'),
old_baskets AS (SELECT list(item) AS items FROM old_views GROUP BY basket_id),
{frequent_itemsets_cte(0.1, views='old_views', name='earlier')}, {frequent_itemsets_cte(0.1, name='later')},
compared AS (
    SELECT itemset AS members, k,
        CASE WHEN earlier.support IS NULL THEN 'entered' WHEN later.support IS NULL THEN 'left'
            ELSE 'stayed' END AS status
    FROM earlier FULL JOIN later USING (itemset, k))
SELECT {label('members')} AS itemset, k,
    (SELECT count(*) FROM old_baskets WHERE list_has_all(items, members)) AS old_count,
    (SELECT count(*) FROM baskets WHERE list_has_all(items, members)) AS new_count,
    status
FROM compared"""

RATING_LOAD_PROFILE = """
SELECT date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS n_missing_id,
    count(*) FILTER (rating IS NULL) AS n_unrated,
    count(*) FILTER (rating < 1 OR rating > 5) AS n_off_scale,
    count(*) FILTER (rated_on IS NULL) AS n_undated,
    count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unknown_movie,
    count(*) FILTER (loaded_at::DATE - rated_on > 1) AS n_late,
    count(*) - count(DISTINCT (movie_id, user_id, rating, rated_on, loaded_at)) AS n_copies
FROM ratings GROUP BY 1"""
