"""Building blocks of the DuckDB statements that the queries are tested against.

Each is a list of common table expressions. They favour plainness over speed and share no logic with the jobs.
"""

from __future__ import annotations

ID_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = r"[0-9]+\.[0-9]+(E-?[0-9]+)?"
TRIMMED_LINE = "trim(line_text, ' ' || chr(9) || chr(13))"

RATINGS_LOG = (
    "log AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"
)


def label(items: str) -> str:
    """A list as comma-joined text."""
    return f"array_to_string({items}, ',')"


def id_set_sql(text: str, separator: str = ",") -> str:
    """A well-formed list of ids as a sorted list without repeats."""
    return f"list_sort(list_distinct(TRY_CAST(string_split({text}, '{separator}') AS BIGINT[])))"


def view_ctes(source: str, basket: str = "user_id", item: str = "movie_id") -> str:
    """``views`` (distinct), ``baskets``, ``audiences`` and ``total`` from the rows of a FROM clause."""
    return f"""
views AS (SELECT DISTINCT {basket} AS basket_id, {item} AS item FROM {source}),
baskets AS (SELECT basket_id, list(item ORDER BY item) AS items FROM views GROUP BY basket_id),
audiences AS (SELECT item, count(*) AS n FROM views GROUP BY item),
total AS (SELECT count(DISTINCT basket_id) AS n_baskets FROM views)"""


def frequent_itemsets_cte(
    min_support: float,
    max_size: int = 1000,
    views: str = "views",
    name: str = "frequent",
    by: str = "0",
) -> str:
    """``name(population, itemset, k, support_count, n_baskets, support, holders)``, from lists of baskets."""
    return f"""
{name}_items AS MATERIALIZED (
    SELECT * FROM (SELECT {by} AS population, item, list(basket_id) AS holders FROM {views} GROUP BY ALL)
    JOIN (SELECT {by} AS population, count(DISTINCT basket_id) AS n_baskets FROM {views} GROUP BY ALL)
        USING (population)
    WHERE len(holders) / n_baskets > {min_support}::DOUBLE),
{name}_grown AS (
    SELECT population, [item] AS itemset, holders, n_baskets FROM {name}_items
    UNION ALL
    SELECT * FROM (
        SELECT s.population, list_append(s.itemset, i.item), list_intersect(s.holders, i.holders) AS shared, s.n_baskets
        FROM {name}_grown s JOIN {name}_items i ON i.population = s.population AND i.item > s.itemset[-1]
        WHERE len(s.itemset) < {max_size})
    WHERE len(shared) / n_baskets > {min_support}::DOUBLE),
{name} AS MATERIALIZED (
    SELECT *, len(itemset)::INT AS k, len(holders) AS support_count, len(holders) / n_baskets AS support
    FROM {name}_grown)"""


def _rating_line_ctes(name: str, lines: str, scope: str) -> str:
    """``name_lines`` with every nonblank line and its fields, and ``name`` with the kept ones."""
    return f"""
{name}_headed AS (
    SELECT *, line LIKE '%:' AS is_header, string_split(line, ',') AS fields,
        last_value(CASE WHEN line LIKE '%:' THEN line END IGNORE NULLS)
            OVER (PARTITION BY {scope} ORDER BY line_no) AS header
    FROM (SELECT *, {TRIMMED_LINE} AS line FROM {lines}) WHERE line <> ''),
{name}_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(header, '{ID_PATTERN}:') THEN TRY_CAST(header[:-2] AS BIGINT) END AS movie_id,
        CASE WHEN regexp_full_match(fields[1], '{ID_PATTERN}') THEN TRY_CAST(fields[1] AS BIGINT) END AS user_id,
        CASE WHEN len(fields) > 2 THEN fields[2] END AS rating_field,
        CASE WHEN len(fields) > 2 THEN fields[3] ELSE fields[2] END AS date_field,
        CASE WHEN regexp_full_match(rating_field, '[1-5]') THEN TRY_CAST(rating_field AS INT) END AS rating,
        CASE WHEN regexp_full_match(date_field, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_field >= '0001'
            THEN TRY_CAST(date_field AS DATE) END AS rated_on
    FROM {name}_headed),
{name} AS (SELECT * FROM {name}_lines WHERE NOT is_header AND movie_id IS NOT NULL AND user_id IS NOT NULL)"""


def _tab_split_subquery(table: str, form: str) -> str:
    """A subquery for the lines that have a form, cut at the tab into ``head`` and ``tail``."""
    return f"""(
        SELECT *, split_part(line, chr(9), 1) AS head, split_part(line, chr(9), 2) AS tail
        FROM (SELECT *, {TRIMMED_LINE} AS line FROM {table}) WHERE regexp_full_match(line, '{form}'))"""


LOG_VIEWS = f"{RATINGS_LOG}, {view_ctes('log')}"

BLOCK_LINES = """(
    SELECT file_name, block_no, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(block_text, chr(10)) AS lines FROM rating_blocks))"""
BLOCK_RATINGS = _rating_line_ctes("block_ratings", BLOCK_LINES, "file_name, block_no")
RAW_RATINGS = _rating_line_ctes("raw_ratings", "raw_lines", "file_name")

_ID_LIST_PATTERN = f"{ID_PATTERN}(,{ID_PATTERN})*"
_BASKET_LINES = _tab_split_subquery(
    "basket_lines", rf"{ID_PATTERN}\t{_ID_LIST_PATTERN}"
)
_ITEMSET_LINES = _tab_split_subquery(
    "itemset_lines", rf"{_ID_LIST_PATTERN}\t{DECIMAL_PATTERN}"
)
_RULE_LINES = _tab_split_subquery(
    "rule_lines",
    rf"\[{ID_PATTERN}(, {ID_PATTERN})*\] -> {ID_PATTERN}\t{DECIMAL_PATTERN}",
)
_IN_RANGE = "TRY_CAST(tail AS DOUBLE) > 0 AND TRY_CAST(tail AS DOUBLE) <= 1"

BASKET_FILE_VIEWS = f"""
filed AS (
    SELECT file_name, line_no, TRY_CAST(head AS BIGINT) AS user_id, unnest({id_set_sql('tail')}) AS movie_id
    FROM {_BASKET_LINES})"""

CANDIDATES = f"""
candidates AS (
    SELECT itemset, len(itemset)::INT AS k, count(*) AS n_lines
    FROM (SELECT {id_set_sql('line')} AS itemset FROM {_tab_split_subquery('candidate_lines', _ID_LIST_PATTERN)}) GROUP BY itemset)"""

STORED_ITEMSETS = f"""
stored AS MATERIALIZED (
    SELECT run_id, itemset, len(itemset)::INT AS k, max(TRY_CAST(tail AS DOUBLE)) AS support, count(*) AS n_lines
    FROM (SELECT *, {id_set_sql('head')} AS itemset FROM {_ITEMSET_LINES} WHERE {_IN_RANGE}) GROUP BY run_id, itemset)"""

PUBLISHED_RULES = f"""
published AS MATERIALIZED (
    SELECT antecedent, consequent, max(TRY_CAST(tail AS DOUBLE)) AS confidence
    FROM (
        SELECT tail, {id_set_sql("split_part(head[2:], ']', 1)", ', ')} AS antecedent,
            TRY_CAST(split_part(head, '> ', 2) AS BIGINT) AS consequent
        FROM {_RULE_LINES} WHERE {_IN_RANGE})
    WHERE NOT list_contains(antecedent, consequent) GROUP BY ALL)"""

# Needs `frequent`.
RULES = """
rules AS MATERIALIZED (
    SELECT s.*, a.support AS antecedent_support, a.support_count AS antecedent_count
    FROM (
        SELECT *, list_filter(itemset, lambda member: member <> consequent) AS antecedent
        FROM (SELECT itemset, k, support, support_count, n_baskets, unnest(itemset) AS consequent FROM frequent)) s
    JOIN frequent a ON a.itemset = s.antecedent)"""

# Needs `views` and `audiences`. Has each pair in both directions.
PAIRS = """
pairs AS MATERIALIZED (
    SELECT a, b, n_both, x.n AS n_a, y.n AS n_b
    FROM (SELECT v.item AS a, w.item AS b, count(*) AS n_both FROM views v JOIN views w USING (basket_id) GROUP BY ALL)
    JOIN audiences x ON x.item = a JOIN audiences y ON y.item = b WHERE a <> b)"""

# Needs `log`, and numbers each user's sittings in it.
SESSIONS = """
sittings AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY loaded_at) AS sitting
    FROM (
        SELECT *, loaded_at > lag(loaded_at) OVER in_order + INTERVAL 30 MINUTE AS starts
        FROM log WINDOW in_order AS (PARTITION BY user_id ORDER BY loaded_at)))"""

SELECT_FREQUENT = (
    f"SELECT {label('itemset')} AS itemset, k, support_count, support FROM frequent"
)


def matching_baskets_cte(sets: str, column: str = "itemset") -> str:
    """``held(basket_id, <column>)``: a basket holds a set if it has as many of its members as the set has."""
    return f"""
held AS (
    SELECT basket_id, {column}
    FROM (SELECT {column}, unnest({column}) AS item FROM (SELECT DISTINCT {column} FROM {sets})) JOIN views USING (item)
    GROUP BY basket_id, {column} HAVING count(*) = len({column}))"""
