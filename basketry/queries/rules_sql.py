"""DuckDB reference SQL for the queries in `basketry.queries.rules`."""

from basketry.queries.common_sql import (
    RATINGS_LOG,
    LOG_VIEWS,
    PUBLISHED_RULES,
    RULES,
    SESSIONS,
    frequent_itemsets_cte,
    matching_baskets_cte,
    label,
    view_ctes,
)

_MINED_RULE_CTES = f"{LOG_VIEWS}, {frequent_itemsets_cte(0.1)}, {RULES}"
_MATCHED_RULE_CTES = (
    f"{LOG_VIEWS}, {PUBLISHED_RULES}, {matching_baskets_cte('published', 'antecedent')}"
)
_ANTECEDENT = f"{label('r.antecedent')} AS antecedent"

ASSOCIATION_RULES = f"""
WITH RECURSIVE {_MINED_RULE_CTES}
SELECT {_ANTECEDENT}, consequent, k, support, support / antecedent_support AS confidence FROM rules r"""

RULE_MEASURES = f"""
WITH RECURSIVE {_MINED_RULE_CTES}
SELECT {_ANTECEDENT}, consequent, r.support, r.support / antecedent_support AS confidence,
    confidence / c.support AS lift,
    r.support - antecedent_support * c.support AS leverage,
    CASE WHEN r.support_count < antecedent_count THEN (1 - c.support) / (1 - confidence) END AS conviction
FROM rules r JOIN frequent c ON c.itemset = [consequent]"""

TOP_RULES_PER_ANTECEDENT = f"""
WITH RECURSIVE {_MINED_RULE_CTES}
SELECT {_ANTECEDENT},
    row_number() OVER (PARTITION BY r.antecedent ORDER BY support_count DESC, consequent)::INT AS place,
    consequent, title, support_count / antecedent_count AS confidence
FROM rules r LEFT JOIN movies ON movie_id = consequent QUALIFY place <= 3"""

NON_REDUNDANT_RULES = f"""
WITH RECURSIVE {_MINED_RULE_CTES},
simpler AS (
    SELECT antecedent, consequent, support_count, antecedent_count FROM rules
    UNION ALL SELECT [], itemset[1], support_count, n_baskets FROM frequent WHERE k = 1)
SELECT {_ANTECEDENT}, consequent, r.support_count / r.antecedent_count AS confidence,
    max(s.support_count / s.antecedent_count) AS best_simpler
FROM rules r JOIN simpler s USING (consequent)
WHERE len(s.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, s.antecedent)
GROUP BY ALL HAVING bool_and(r.support_count * s.antecedent_count > s.support_count * r.antecedent_count)"""

OPINION_RULES = f"""
WITH RECURSIVE {RATINGS_LOG},
opinions AS (
    SELECT user_id, rating,
        {{'movie': movie_id, 'text': concat(CASE WHEN rating > 3 THEN '+' ELSE '-' END, movie_id)}} AS opinion
    FROM log WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_on DESC NULLS LAST, rating DESC) = 1),
{view_ctes('opinions WHERE rating <> 3', item='opinion')}, {frequent_itemsets_cte(0.02)}, {RULES}
SELECT {label('[member.text FOR member IN r.antecedent]')} AS antecedent, r.consequent.text AS consequent, support,
    support / antecedent_support AS confidence
FROM rules r"""

SITTING_RULES = f"""
WITH RECURSIVE {RATINGS_LOG}, {SESSIONS}, {view_ctes('sittings', "concat(user_id, ' ', sitting)")},
{frequent_itemsets_cte(0.002)}, {RULES}
SELECT {_ANTECEDENT}, consequent, r.support, r.support / antecedent_support AS confidence,
    confidence / c.support AS lift
FROM rules r JOIN frequent c ON c.itemset = [consequent]"""

RULE_HOLDOUT_CHECK = f"""
WITH RECURSIVE {RATINGS_LOG}, {view_ctes("log WHERE rated_on < DATE '2024-01-01'")}, {frequent_itemsets_cte(0.1)}, {RULES},
{matching_baskets_cte('rules', 'antecedent')},
future AS (
    SELECT user_id AS basket_id, list(movie_id) AS later
    FROM log WHERE rated_on >= DATE '2024-01-01' GROUP BY ALL)
SELECT {_ANTECEDENT}, consequent, support_count / antecedent_count AS confidence,
    count(*) FILTER (NOT list_contains(items, consequent)) AS n_open,
    count(*) FILTER (NOT list_contains(items, consequent) AND list_contains(later, consequent)) AS n_followed,
    n_followed / nullif(n_open, 0) AS follow_rate
FROM rules r JOIN held USING (antecedent) JOIN baskets USING (basket_id) LEFT JOIN future USING (basket_id)
GROUP BY 1, 2, 3"""

RECOMMEND_FROM_RULES = f"""
WITH {_MATCHED_RULE_CTES}
SELECT basket_id AS user_id,
    row_number() OVER (PARTITION BY basket_id ORDER BY max(confidence) DESC, consequent)::INT AS place,
    consequent AS movie_id, max(confidence) AS score, count(*) AS n_rules
FROM published JOIN held USING (antecedent) JOIN baskets USING (basket_id) WHERE NOT list_contains(items, consequent)
GROUP BY basket_id, consequent QUALIFY place <= 5"""

RECHECK_PUBLISHED_RULES = f"""
WITH {_MATCHED_RULE_CTES},
counted AS (
    SELECT antecedent, consequent, confidence AS published, count(basket_id) AS n_antecedent,
        count(*) FILTER (list_contains(items, consequent)) AS n_both
    FROM published LEFT JOIN held USING (antecedent) LEFT JOIN baskets USING (basket_id) GROUP BY ALL)
SELECT {_ANTECEDENT}, consequent, published, n_antecedent, n_both, n_both / nullif(n_antecedent, 0) AS confidence,
    n_both / greatest(n_baskets, 1) > 0.1::DOUBLE AS is_frequent
FROM counted r, total"""

CHAIN_RULES = f"""
WITH RECURSIVE {LOG_VIEWS}, {PUBLISHED_RULES},
steps AS (
    SELECT basket_id, items, []::BIGINT[] AS added, 0 AS round_no FROM baskets
    UNION ALL
    SELECT basket_id, items || list(DISTINCT consequent), list(DISTINCT consequent), round_no + 1
    FROM steps JOIN published ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    WHERE confidence >= 0.8::DOUBLE GROUP BY basket_id, items, round_no)
SELECT basket_id AS user_id, unnest(added) AS movie_id, round_no FROM steps"""
