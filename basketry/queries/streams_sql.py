"""DuckDB batch reference SQL for the final results of the queries in `basketry.queries.streams`."""

from basketry.queries.common_sql import (
    BLOCK_RATINGS,
    RATINGS_LOG,
    PUBLISHED_RULES,
    SELECT_FREQUENT,
    SESSIONS,
    frequent_itemsets_cte,
    label,
    view_ctes,
)
from basketry.queries.stored_sql import CANDIDATE_SUPPORT

_BASKET_AGGREGATES = f"{label('list_sort(list(DISTINCT movie_id))')} AS movies, count(DISTINCT movie_id)::INT AS n_movies"

STREAM_INGEST_BLOCKS = f"""
WITH {BLOCK_RATINGS}
SELECT movie_id, count(*) AS n_views, count(DISTINCT user_id) AS n_users,
    n_users / (SELECT count(DISTINCT user_id) FROM block_ratings) AS support
FROM block_ratings GROUP BY movie_id"""

STREAM_DISTINCT_VIEWS = f"WITH {RATINGS_LOG} SELECT DISTINCT user_id, movie_id FROM log"

STREAM_BASKETS = f"WITH {RATINGS_LOG} SELECT user_id, {_BASKET_AGGREGATES}, max(rated_on) AS last_rated_on FROM log GROUP BY user_id"

STREAM_CANDIDATE_SUPPORT = CANDIDATE_SUPPORT

STREAM_WINDOW_ITEMSETS = f"""
WITH RECURSIVE {RATINGS_LOG}, {view_ctes('log WHERE loaded_at > (SELECT max(loaded_at) FROM log) - INTERVAL 365 DAY')},
{frequent_itemsets_cte(0.1)}
{SELECT_FREQUENT}"""

STREAM_TRENDING_MOVIES = f"""
WITH {RATINGS_LOG},
dated AS (SELECT *, date_trunc('week', rated_on)::DATE AS week_start FROM log WHERE rated_on IS NOT NULL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, movie_id)::INT AS place, movie_id,
    n_users, n_users / n_all AS support
FROM (SELECT week_start, movie_id, count(DISTINCT user_id) AS n_users FROM dated GROUP BY ALL)
JOIN (SELECT week_start, count(DISTINCT user_id) AS n_all FROM dated GROUP BY ALL) USING (week_start)
QUALIFY place <= 10"""

STREAM_SESSION_BASKETS = f"""
WITH {RATINGS_LOG}, {SESSIONS}
SELECT user_id, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, {_BASKET_AGGREGATES}
FROM sittings GROUP BY user_id, sitting"""

STREAM_RULE_TRIGGERS = f"""
WITH {RATINGS_LOG}, {PUBLISHED_RULES},
firsts AS (SELECT user_id, movie_id, min(loaded_at) AS since FROM log GROUP BY ALL),
completions AS (
    SELECT user_id, consequent, confidence, max(since) AS fired_at
    FROM (SELECT *, unnest(antecedent) AS movie_id FROM published WHERE confidence >= 0.8::DOUBLE)
    JOIN firsts USING (movie_id)
    GROUP BY user_id, antecedent, consequent, confidence HAVING count(*) = len(antecedent))
SELECT c.user_id, consequent AS movie_id, fired_at, confidence
FROM completions c ANTI JOIN firsts f ON f.user_id = c.user_id AND f.movie_id = consequent AND since <= fired_at
QUALIFY row_number() OVER (PARTITION BY c.user_id, consequent ORDER BY fired_at, confidence DESC) = 1"""
