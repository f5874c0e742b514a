"""Stored tables that are updated incrementally, one load at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.measures import DEFAULT_MIN_SUPPORT, check_min_support
from basketry.functions.sets import collect_canonical_set
from basketry.operators.baskets import (
    build_baskets,
    union_views,
    distinct_views,
    filter_frequent,
    filter_views_by_items,
    members,
    with_support,
)
from basketry.operators.candidates import generate_candidates
from basketry.operators.contrast import border_counts
from basketry.operators.counting import ItemsetCounter
from basketry.operators.joins import lookup_join
from basketry.operators.mining import frequent_itemsets
from basketry.operators.ratings import HAS_IDS_CONDITION, latest_ratings
from basketry.session import first_value
from basketry.sinks.results import write_baskets
from basketry.sources.tables import ITEMSET_SCHEMA, RATING_LOG_SCHEMA, VIEW_SCHEMA
from basketry.storage.commits import CommitLog, MergeOnReadTable, make_sum_merge
from basketry.storage.scratch import stash


class LatestRatings:
    """Table of the latest rating per user and movie. Handles re-ratings, duplicates and late-arriving rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = CommitLog(spark, root)
        self._table = MergeOnReadTable(
            self._store, "ratings", RATING_LOG_SCHEMA, latest_ratings
        )

    def upsert(self, load_id: str, ratings: DataFrame) -> bool:
        """Atomically upsert a load of ratings. If ``load_id`` was already applied, skip it and return False."""
        if self._store.holds_label(load_id):
            return False
        with self._store.commit(self._store.next_number(), load_id) as commit:
            self._table.upsert(
                commit, latest_ratings(ratings.filter(HAS_IDS_CONDITION))
            )
            commit.write("rejected", ratings.filter(f"NOT ({HAS_IDS_CONDITION})"))
        return True

    def read(self) -> DataFrame:
        """Return the latest rating for each user and movie."""
        return self._table.read()

    def rejected(self) -> DataFrame:
        """Return the rows from all loads that were rejected for a missing user or movie ID."""
        return self._store.read("rejected", RATING_LOG_SCHEMA)


class StoredItemsets:
    """Frequent movie itemsets, maintained incrementally without rereading the ratings log.

    The distinct views are stored alongside the itemsets, because a new view can complete an itemset with movies
    from earlier loads. Counts are also stored for the *negative border*: single movies, and infrequent itemsets
    whose subsets are all frequent. Each load updates these counts from the affected baskets. A full recompute
    is only needed if the update yields a candidate that has never been counted (Thomas et al., KDD 1997).
    """

    _COUNTS_SCHEMA = "itemset ARRAY<BIGINT>, k INT, support_count BIGINT"

    def __init__(
        self, spark: SparkSession, root: str, min_support: float = DEFAULT_MIN_SUPPORT
    ):
        check_min_support(min_support)
        self._min_support = min_support
        self._store = CommitLog(spark, root)
        self._views = MergeOnReadTable(self._store, "views", VIEW_SCHEMA)

    def refresh(self, load_id: str, views: DataFrame) -> bool:
        """Atomically add a load of views and replace the frequent itemsets.

        If ``load_id`` was already applied, skip it and return False.
        """
        if self._store.holds_label(load_id):
            return False
        with self._store.commit(self._store.next_number(), load_id) as commit:
            new_views, counts = stash(distinct_views(views)), None
            if commit.number:
                affected_ids = new_views.select("basket_id").distinct()
                existing_views = stash(
                    lookup_join(
                        self._views.read(), affected_ids, "basket_id", "left_semi"
                    )
                )
                new_views = stash(
                    new_views.join(existing_views, ["basket_id", "item"], "left_anti")
                )
                counts = self._updated_counts(existing_views, new_views)
            if counts is None:
                counts = self._mined_counts(self._views.preview(new_views))
            commit.replace("itemsets", self._frequent(commit.replace("counts", counts)))
            self._views.upsert(commit, new_views)
        return True

    def read(self) -> DataFrame:
        """Return the current frequent itemsets."""
        return self._store.read_latest("itemsets", ITEMSET_SCHEMA)

    def last_changes(self) -> DataFrame:
        """Return ``itemset, k, old_count, new_count, status`` for itemsets frequent before or after the last load.

        The status is ``entered``, ``left`` or ``stayed``. Both counts are exact; only itemsets that
        entered or left need to be recounted.
        """
        version = self._store.latest()
        if version is None:
            raise ValueError("no load has been applied yet")
        prev_itemsets = self._store.read(
            "itemsets", ITEMSET_SCHEMA, range(version)[-1:]
        )
        diff = prev_itemsets.selectExpr(
            "itemset", "k", "support_count AS old_count"
        ).join(
            self.read().selectExpr("itemset", "k", "support_count AS new_count"),
            ["itemset", "k"],
            "full",
        )
        counter = ItemsetCounter(diff.filter("old_count IS NULL OR new_count IS NULL"))
        # Fill in the missing counts: itemsets that entered need the previous snapshot, those that left the current one.
        snapshots = self._views.read(as_of=version - 1).selectExpr(
            "*", "'entered' AS status"
        )
        snapshots = snapshots.union(self._views.read().selectExpr("*", "'left'"))
        recounts = counter.count(
            build_baskets(
                filter_views_by_items(snapshots, members(counter.sets)), ["status"]
            ),
            per="status",
        )
        status_expr = "CASE WHEN old_count IS NULL THEN 'entered' WHEN new_count IS NULL THEN 'left' ELSE 'stayed' END"
        joined = diff.withColumn("status", F.expr(status_expr)).join(
            recounts, ["itemset", "k", "status"], "left"
        )
        count_exprs = [
            f"coalesce({name}, support_count, 0) AS {name}"
            for name in ("old_count", "new_count")
        ]
        return joined.selectExpr("itemset", "k", *count_exprs, "status")

    def _updated_counts(
        self, existing_views: DataFrame, new_views: DataFrame
    ) -> DataFrame | None:
        """Return the stored counts updated with ``new_views``, or None if a full recompute is needed."""
        stored_counts = self._store.read_latest("counts", self._COUNTS_SCHEMA)
        counter = ItemsetCounter(stored_counts.filter("k > 1"))
        signed_views = existing_views.selectExpr(
            "*", "explode(array(1, -1)) AS sign"
        ).unionByName(new_views.selectExpr("*", "1 AS sign"))
        counts_by_sign = counter.count(
            build_baskets(
                filter_views_by_items(signed_views, members(counter.sets)), ["sign"]
            ),
            per="sign",
        )
        deltas = counts_by_sign.selectExpr("itemset", "k", "sign * support_count")
        base_deltas = _compute_base_count_deltas(
            new_views, new_views.join(existing_views, "basket_id", "left_anti")
        )
        counts = stash(
            make_sum_merge("support_count")(
                stored_counts.union(deltas).union(base_deltas)
            )
        )
        uncounted = generate_candidates(self._frequent(counts), prune=True).join(
            counts, "itemset", "left_anti"
        )
        return counts if uncounted.isEmpty() else None

    def _mined_counts(self, views: DataFrame) -> DataFrame:
        itemsets = frequent_itemsets(views, self._min_support).select(
            "itemset", "k", "support_count"
        )
        return (
            itemsets.filter("k > 1")
            .union(border_counts(views, itemsets))
            .union(_compute_base_count_deltas(views, views))
        )

    def _frequent(self, counts: DataFrame) -> DataFrame:
        n_baskets = first_value(counts.filter("k = 0"), "support_count")
        return filter_frequent(
            with_support(counts.filter("k > 0"), n_baskets), self._min_support
        )


def merge_into_baskets(
    existing_views: DataFrame, incoming_views: DataFrame, output_root: str
) -> DataFrame:
    """Merge incoming views into existing ones and write the baskets as text to ``users`` under a new root.

    The merge never removes items and is idempotent. Returns
    ``basket_id, items, n_added, status``, where the status is ``inserted``, ``updated`` or ``unchanged``.
    """
    all_views = union_views(
        existing_views.withColumn("stored", F.col("item")), incoming_views
    )
    merged = all_views.groupBy("basket_id").agg(
        collect_canonical_set("item").alias("items"),
        F.size(F.collect_set("stored")).alias("n_stored"),
    )
    status = "CASE WHEN n_stored = 0 THEN 'inserted' WHEN size(items) > n_stored THEN 'updated' ELSE 'unchanged' END"
    baskets = stash(
        merged.selectExpr(
            "basket_id",
            "items",
            "size(items) - n_stored AS n_added",
            f"{status} AS status",
        )
    )
    write_baskets(baskets, output_root)
    return baskets


def _compute_base_count_deltas(
    views: DataFrame, new_basket_views: DataFrame
) -> DataFrame:
    """Return count deltas for 1-itemsets (from distinct ``views``) and the empty itemset (the number of new baskets)."""
    item_counts = views.groupBy("item").count().selectExpr("array(item)", "1", "count")
    return item_counts.union(
        new_basket_views.selectExpr("array()", "0", "count(DISTINCT basket_id)")
    )
