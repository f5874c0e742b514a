"""Detect benchmark contamination in training documents using a positional inverted index.

The index stores one ``term, key, position`` posting per word. As in a search engine, it is partitioned by document,
so building it needs no shuffle and postings for frequent words are spread across all files. Only built-in Spark SQL
functions are used.

A *word* is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Its *term* is its 64-bit
hash. A *window* is a word n-gram from a benchmark item; an item shorter than the window size forms a single window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.rows import document_key, lower_ascii, store, store_with_size, wrapped
from basketry.operators.joins import SizedTable, lookup_join
from basketry.sinks.tables import write_table

MAX_SLOP = 9

# List each character: Java regex checks single characters with one table lookup, but checks ranges sequentially.
_WORD_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# End-of-text sentinel: the hash of the empty string, indexed after the last word of each text.
_END_TERM_SQL = "xxhash64('')"
# Join postings within blocks of 2 ** 5 positions to limit fan-out when a word repeats throughout a long text.
_BLOCK_BITS = 5


@dataclass(frozen=True)
class BenchmarkWindows:
    """The distinct windows of a benchmark.

    ``slots`` has one ``window, length, offset, term`` row per word, and ``items`` maps windows to their source items.
    """

    slots: SizedTable
    items: DataFrame

    @classmethod
    def of(cls, benchmark: DataFrame, size: int = 13) -> BenchmarkWindows:
        """Split the ``text`` of each ``item_id`` into sliding windows, skipping texts that are null or have no words."""
        if size < 1:
            raise ValueError(f"size must be at least 1, not {size}")
        items = benchmark.select(
            "item_id", F.transform(_words("text"), _hash_term).alias("terms")
        ).filter("size(terms) > 0")
        starts = items.selectExpr(
            "*", f"explode(sequence(1, greatest(size(terms) - {size} + 1, 1))) AS start"
        )
        windows = starts.select(
            "item_id", F.slice("terms", F.col("start"), size).alias("terms")
        )
        windows = store(windows.withColumn("window", F.xxhash64("terms")))
        slots = windows.select("window", "terms").distinct()
        slots = slots.selectExpr(
            "window", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        return cls(
            store_with_size(slots), windows.select("window", "item_id").distinct()
        )


@dataclass(frozen=True)
class PositionalIndex:
    """Positional inverted index over documents. Null texts have no postings, and duplicate rows count once."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Write a full index, reusable across benchmarks, as a Parquet table with each file sorted by term."""
        return cls(
            write_table(_build_postings(docs).sortWithinPartitions("term"), path)
        )

    @classmethod
    def build_for(cls, docs: DataFrame, windows: BenchmarkWindows) -> PositionalIndex:
        """Build an index in scratch storage for one benchmark, with the full posting list of each of its terms."""
        postings = _build_postings(docs)
        if windows.slots.fits_broadcast:
            terms = windows.slots.rows.select("term").union(
                docs.sparkSession.sql(f"SELECT {_END_TERM_SQL}")
            )
            postings = lookup_join(
                postings,
                SizedTable(terms.distinct(), windows.slots.n_bytes),
                "term",
                "left_semi",
            )
        return cls(store(postings))

    def lengths(self) -> DataFrame:
        """Return ``key, n_words`` for each document with non-null text."""
        return (
            self.postings.filter(f"term = {_END_TERM_SQL}")
            .selectExpr("key", "bigint(position) AS n_words")
            .distinct()
        )

    def search(self, windows: BenchmarkWindows, slop: int = 0) -> DataFrame:
        """Return ``key, window, start, length, distance`` for each occurrence of a window.

        Each matched word lies 0 to ``distance`` positions after ``start`` plus its offset in the window.
        Distance 0 is an exact phrase match. Distances up to ``slop`` allow for inserted or transposed words, and the
        closest match is reported for each occurrence of the window's rarest term.

        The rarest term's posting list generates candidate start positions, and the second rarest prunes nearly all
        false positives. Only then are the long posting lists of common terms joined.
        """
        if not 0 <= slop <= MAX_SLOP:
            raise ValueError(f"slop must be from 0 to {MAX_SLOP}, not {slop}")

        def with_size_estimate(df: DataFrame) -> SizedTable:
            """Attach a size estimate, assuming no more rows than the slots table and at most twice its width."""
            return SizedTable(df, 2 * windows.slots.n_bytes)

        def get_postings(slots: DataFrame) -> DataFrame:
            return lookup_join(
                self.postings,
                with_size_estimate(slots.select("term").distinct()),
                "term",
                "left_semi",
            )

        term_counts = get_postings(windows.slots.rows).groupBy("term").count()
        by_rarity = Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        slots = lookup_join(
            windows.slots.rows, with_size_estimate(term_counts), "term", "left"
        )
        slots = slots.withColumns(
            {
                "rank": F.row_number().over(by_rarity),
                "least": F.first("count").over(by_rarity),
            }
        )
        slots = store(slots.filter("least IS NOT NULL").drop("count", "least"))

        rare_postings = store(get_postings(slots.filter("rank <= 2")))
        candidates = lookup_join(
            rare_postings, with_size_estimate(slots.filter("rank = 1")), "term"
        )
        candidates = candidates.selectExpr(
            "key", "window", "position - offset AS start"
        )
        pruned = _join_postings(
            candidates,
            with_size_estimate(slots.filter("rank = least(2, length)")),
            rare_postings,
            slop,
            "left_semi",
        )
        pruned = store(pruned.select("key", "window", "start").distinct())

        postings = get_postings(slots)
        candidate_keys = SizedTable.of(pruned.select("key").distinct())
        if candidate_keys.fits_broadcast:
            postings = lookup_join(postings, candidate_keys, "key", "left_semi")
        return store(
            _filter_within_slop(
                _join_postings(
                    pruned, with_size_estimate(slots), postings, slop, "inner"
                ),
                slop,
            )
        )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 2,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated, near_item_ids`` for each row.

    A word is a *hit* if it is part of an exact window match. A document is ``contaminated`` if it has at least one
    hit and at least ``min_percent`` percent of its words are hits. ``item_ids`` lists the items with an exact match,
    and ``near_item_ids`` the remaining items that match within ``slop``; both are sorted. Items with a null id count
    toward hits but are not listed. Null text has zero words, and an empty benchmark produces no hits.
    """
    windows = BenchmarkWindows.of(benchmark, window_words)
    index = PositionalIndex.build_for(docs, windows)
    matches = index.search(windows, slop)
    items = lookup_join(
        matches.groupBy("key", "window").agg(F.min("distance").alias("distance")),
        windows.items,
        "window",
    )
    exact_item_ids = F.collect_set(F.when(F.col("distance") == 0, F.col("item_id")))
    items = items.groupBy("key").agg(
        F.sort_array(exact_item_ids).alias("item_ids"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_item_ids)).alias(
            "near_item_ids"
        ),
    )
    doc_stats = store_with_size(
        index.lengths().join(_hits(matches), "key", "left").join(items, "key", "left")
    )
    report = lookup_join(
        docs.select("doc_id", document_key()), doc_stats, "key", "left"
    ).fillna(0, ["n_words", "n_hit"])
    item_id_columns = {
        name: F.coalesce(name, F.array()) for name in ("item_ids", "near_item_ids")
    }
    report = report.withColumns(
        {**item_id_columns, "contaminated": _is_contaminated(min_percent)}
    )
    return report.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "near_item_ids"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag as contaminated."""
    windows = BenchmarkWindows.of(benchmark, window_words)
    index = PositionalIndex.build_for(docs, windows)
    hits = _hits(index.search(windows)).join(index.lengths(), "key")
    contaminated_keys = hits.filter(_is_contaminated(min_percent)).select("key")
    return lookup_join(
        wrapped(docs, document_key()),
        store_with_size(contaminated_keys),
        "key",
        "left_anti",
    ).select("row.*")


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(text_col, _WORD_SEPARATOR_PATTERN), "")


def _hash_term(word: Column) -> Column:
    return F.xxhash64(lower_ascii(word))


def _build_postings(docs: DataFrame) -> DataFrame:
    words = F.posexplode(F.array_append(_words("text"), "")).alias("position", "word")
    word_positions = docs.select(document_key(), "text").select("key", words)
    return word_positions.select(
        _hash_term(F.col("word")).alias("term"), "key", "position"
    )


def _join_postings(
    candidates: DataFrame, slots: SizedTable, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each candidate start to the postings of its window's terms within ``slop`` of ``start + offset``."""
    first_block, last_block = (
        f"shiftright(start + offset + {shift}, {_BLOCK_BITS})"
        for shift in (-slop, slop)
    )
    probes = lookup_join(candidates, slots, "window").selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    aliased_postings = postings.selectExpr(
        "key AS found_key", "term AS found_term", "position"
    )
    join_condition = f"""key = found_key AND term = found_term AND block = shiftright(position, {_BLOCK_BITS})
        AND abs(position - start - offset) <= {slop}"""
    return probes.join(aliased_postings, F.expr(join_condition), how)


def _filter_within_slop(term_matches: DataFrame, slop: int) -> DataFrame:
    """Keep candidates where every slot has a posting within the same shift range, using one mask bit per range."""
    shift_ranges = [
        (low, width) for width in range(slop + 1) for low in range(-width, 1)
    ]
    masks = [
        F.lit(
            sum(
                1 << bit
                for bit, (low, width) in enumerate(shift_ranges)
                if low <= shift <= low + width
            )
        )
        for shift in range(-slop, slop + 1)
    ]
    group_cols = "key", "window", "start", "length"
    mask = F.array(masks)[F.expr(f"position - start - offset + {slop}")]
    posting_masks = term_matches.select(
        *group_cols, "offset", mask.alias("mask")
    ).repartition(*group_cols)
    slot_masks = posting_masks.groupBy(*group_cols, "offset").agg(
        F.bit_or("mask").alias("mask")
    )
    candidates = slot_masks.groupBy(*group_cols).agg(
        F.count("*").alias("n_slots"), F.bit_and("mask").alias("mask")
    )
    best_range = F.lit([list(pair) for pair in shift_ranges])[
        F.expr("bit_count((mask & -mask) - 1)")
    ]
    matches = candidates.filter("n_slots = length AND mask > 0").withColumn(
        "start", F.col("start") + best_range[0]
    )
    return matches.select(*group_cols, best_range[1].alias("distance"))


def _hits(matches: DataFrame) -> DataFrame:
    """Return ``key, n_hit``, the number of words covered by exact matches, counting overlaps once."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stop = F.col("start") + F.col("length")
    n_new_words = F.greatest(
        stop - F.greatest(F.max(stop).over(preceding_rows), F.col("start")), F.lit(0)
    )
    exact_matches = matches.filter("distance = 0").select(
        "key", n_new_words.alias("added")
    )
    return exact_matches.groupBy("key").agg(F.sum("added").alias("n_hit"))


def _is_contaminated(min_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
