"""DuckDB reference SQL for the queries in `basketry.queries.commerce`."""

from basketry.queries.common_sql import (
    PAIRS,
    RULES,
    SELECT_FREQUENT,
    frequent_itemsets_cte,
    label,
    view_ctes,
)

_BRANDED_LINES = "lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL"
_COMPLETE_EVENTS = (
    "events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"
)
_PURCHASES = "lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_partkey IS NOT NULL AND o_custkey IS NOT NULL"

BRAND_RULES = f"""
WITH RECURSIVE {view_ctes(_BRANDED_LINES, 'l_orderkey', 'p_brand')}, {frequent_itemsets_cte(0.003)}, {RULES}
SELECT {label('r.antecedent')} AS antecedent, consequent, k, support, support / antecedent_support AS confidence
FROM rules r"""

DAILY_EVENT_ITEMSETS = f"""
WITH RECURSIVE {view_ctes(_COMPLETE_EVENTS, "concat(user_id, ' ', ts::DATE)", 'event_type')}, {frequent_itemsets_cte(0.005)}
{SELECT_FREQUENT}"""

CUSTOMER_PART_PAIRS = f"""
WITH {view_ctes(_PURCHASES, 'o_custkey', 'l_partkey')}, {PAIRS}
SELECT a AS part_a, b AS part_b, n_both AS support_count, n_both / n_baskets AS support
FROM pairs, total WHERE a < b AND n_both >= 3"""
