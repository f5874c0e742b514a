"""Set operations on array columns. A *canonical* set is sorted and deduplicated, so it can be used as a key."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNROLLED_SET_SIZE = 16


def canonical_set(items: Column | str) -> Column:
    """Deduplicate and sort an array. Numbers sort by value and strings by code point."""
    return F.sort_array(F.array_distinct(items))


def collect_canonical_set(item: Column | str) -> Column:
    """Aggregate the values of a group into a canonical set, ignoring nulls."""
    return F.sort_array(F.collect_set(item))


def with_item(itemset: Column | str, item: Column | str) -> Column:
    """Add ``item`` to ``itemset`` and return the result as a canonical set."""
    return F.sort_array(F.array_union(itemset, F.array(item)))


def without_item(itemset: Column | str, item: Column) -> Column:
    """Remove ``item`` from ``itemset``. A canonical set stays canonical."""
    return F.array_remove(itemset, item)


def contains_all(
    items: Column | str, itemset: Column | str, max_size: int | None = None
) -> Column:
    """Check whether ``items`` contains every element of ``itemset``.

    If ``max_size`` gives a small upper bound on the size of ``itemset``, the check is unrolled per element.
    This keeps it in whole-stage codegen, which does not support higher-order functions.
    """
    if not max_size or max_size > _MAX_UNROLLED_SET_SIZE:
        return F.forall(itemset, lambda item: F.array_contains(items, item))
    size = F.size(itemset)
    conditions = (
        (size <= index) | F.array_contains(items, F.get(itemset, index))
        for index in range(max_size)
    )
    return reduce(operator.and_, conditions)


def format_itemset(itemset: Column | str, separator: str = ",") -> Column:
    """Format an itemset as ``a,b,c``."""
    itemset_col = F.col(itemset) if isinstance(itemset, str) else itemset
    return F.array_join(itemset_col.cast("array<string>"), separator)


def format_rule(antecedent: Column | str, consequent: Column) -> Column:
    """Format a rule as ``[a, b] -> c``."""
    return F.concat(
        F.lit("["),
        format_itemset(antecedent, ", "),
        F.lit("] -> "),
        consequent.cast("string"),
    )
