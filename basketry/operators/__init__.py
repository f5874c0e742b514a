"""DataFrame transformations.

The operators share these schemas, in which ids and items may have any orderable atomic type:

- *views*: ``basket_id, item``. Each row records that a basket contains an item; duplicates are allowed.
- *baskets*: ``basket_id, items``. One row per basket, where ``items`` is a canonical set.
- *itemsets*: ``itemset, k, support_count, n_baskets, support``, where ``itemset`` is a canonical set of ``k`` items.
- *rules*: ``antecedent, consequent, k, support, confidence``, with exactly one consequent.

Operators that accept ``by`` group by those columns and process each group independently.
"""
