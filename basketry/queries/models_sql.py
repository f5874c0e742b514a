"""DuckDB reference SQL for the exact results and baselines of `basketry.queries.models`."""

from basketry.queries.common_sql import (
    RATINGS_LOG,
    RULES,
    frequent_itemsets_cte,
    matching_baskets_cte,
    view_ctes,
)

RULE_RECOMMENDER = f"""
WITH RECURSIVE {RATINGS_LOG}, {view_ctes('log WHERE (user_id::HUGEINT + movie_id) % 10 <> 0')},
{frequent_itemsets_cte(0.01, max_size=3)}, {RULES}, {matching_baskets_cte('rules', 'antecedent')},
scored AS (
    SELECT basket_id AS user_id, consequent AS movie_id, max(support_count / antecedent_count) AS score
    FROM rules JOIN held USING (antecedent) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place, movie_id, score,
    EXISTS (SELECT 1 FROM log WHERE log.user_id = s.user_id AND log.movie_id = s.movie_id) AS is_hit
FROM scored s ANTI JOIN views ON basket_id = user_id AND item = movie_id QUALIFY place <= 10"""

LATEST_RATINGS = f"""
WITH {RATINGS_LOG}
SELECT user_id, movie_id,
    first(rating ORDER BY rated_on DESC NULLS LAST, rating DESC) FILTER (rating BETWEEN 1 AND 5) AS rating
FROM log GROUP BY ALL"""
