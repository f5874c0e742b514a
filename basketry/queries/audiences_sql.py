"""What the queries of `basketry.queries.audiences` return, in DuckDB SQL."""

from basketry.queries.common_sql import LOG_VIEWS, PAIRS

PAIR_DEPENDENCE = f"""
WITH {LOG_VIEWS}, {PAIRS},
popular AS (SELECT * FROM audiences, total WHERE n / n_baskets > 0.1::DOUBLE),
tables AS (
    SELECT x.item AS movie_a, y.item AS movie_b, x.n AS n_a, y.n AS n_b, coalesce(n_both, 0) AS n_both, x.n_baskets AS n
    FROM popular x JOIN popular y ON x.item < y.item LEFT JOIN pairs ON a = x.item AND b = y.item)
SELECT * EXCLUDE (n), (n * n_both - n_a * n_b) / nullif(sqrt(n_a::DOUBLE * n_b * (n - n_a) * (n - n_b)), 0) AS phi,
    CASE WHEN n * phi * phi > 3.841 THEN CASE WHEN phi > 0 THEN 'attract' ELSE 'avoid' END ELSE 'none' END AS verdict
FROM tables"""

LONG_TAIL_RULES = f"""
WITH {LOG_VIEWS}, {PAIRS}
SELECT a AS antecedent, b AS consequent, n_both, n_both / n_a AS confidence, confidence / (n_b / n_baskets) AS lift
FROM pairs, total WHERE greatest(n_a, n_b) / n_baskets <= 0.1::DOUBLE AND n_both >= 5 AND 2 * n_both >= n_a"""

SIMILAR_MOVIES = f"""
WITH {LOG_VIEWS}, {PAIRS}
SELECT a AS movie_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INT AS place, b AS similar_id,
    n_both, similarity
FROM (SELECT *, n_both / (n_a + n_b - n_both) AS similarity FROM pairs) QUALIFY place <= 10"""

MOVIE_FAMILIES = f"""
WITH RECURSIVE {LOG_VIEWS}, {PAIRS},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE n_both >= 3 AND 10 * n_both >= 3 * (n_a + n_b - n_both)),
reached AS (SELECT item, item AS other FROM audiences UNION SELECT item, b FROM reached JOIN links ON a = other)
SELECT item AS movie_id, min(other) AS family_id, count(*) AS family_size FROM reached GROUP BY item"""

# All true pairs. The query may miss a few, so it is tested for recall rather than for equality.
SIMILAR_LONG_BASKETS = f"""
WITH {LOG_VIEWS}, long AS (SELECT * FROM baskets WHERE len(items) >= 40)
SELECT a.basket_id AS user_a, b.basket_id AS user_b,
    len(list_intersect(a.items, b.items)) / len(list_distinct(a.items || b.items)) AS similarity
FROM long a JOIN long b ON a.basket_id < b.basket_id WHERE similarity >= 0.8::DOUBLE"""

COVERING_MOVIES = f"""
WITH RECURSIVE {LOG_VIEWS},
shelf AS (
    SELECT []::BIGINT[] AS picked, 0::BIGINT AS n_new, 0::BIGINT AS n_covered
    UNION ALL (
        SELECT list_append(picked, item), count(*), n_covered + count(*)
        FROM (SELECT picked, n_covered, unnest(items) AS item FROM shelf, baskets WHERE NOT list_has_any(items, picked))
        WHERE len(picked) < 20 GROUP BY picked, n_covered, item ORDER BY count(*) DESC, item LIMIT 1))
SELECT len(picked)::INT AS place, picked[-1] AS movie_id, n_new, n_covered, n_covered / n_baskets AS coverage
FROM shelf, total WHERE len(picked) > 0"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE {LOG_VIEWS},
trimmed AS (
    SELECT basket_id, item, false AS is_final FROM views
    UNION ALL
    SELECT basket_id, item, is_stable FROM (
        SELECT *, bool_and(stays) OVER () AS is_stable FROM (
            SELECT *, count(*) OVER (PARTITION BY basket_id) >= 10 AND count(*) OVER (PARTITION BY item) >= 10 AS stays
            FROM trimmed WHERE NOT is_final))
    WHERE stays)
SELECT basket_id AS user_id, string_agg(item, ',' ORDER BY item) AS movies, count(*)::INT AS n_movies
FROM trimmed WHERE is_final GROUP BY basket_id"""
