"""Remove boilerplate lines that appear on many different sites, such as cookie notices and footers.

Raw line frequency is a poor signal because one large site repeats its own lines, so lines are judged by their
distinct site count instead. Each task aggregates a line's sites into a fixed-size HyperLogLog sketch, so even a line
present in every document shuffles only one sketch per task. Exact counts are computed only for lines whose estimate
is too close to the threshold to trust. Only built-in Spark SQL functions are used.

Text is split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines are never boilerplate.
Documents with a null site do not contribute to site counts, but are still cleaned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.rows import document_key, store, store_with_size, wrapped
from basketry.operators.joins import SizedTable, lookup_join

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
# Lines whose estimate is within this many standard errors of the threshold are counted exactly.
_STANDARD_ERRORS = 6


def find_boilerplate(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line, first_doc, n_sites, exact`` for lines that appear on at least ``min_sites`` sites.

    ``lines`` must have the columns ``doc_id, site, line``. Unless ``exact`` is true, ``n_sites`` is estimated from a
    sketch with ``2 ** sketch_bits`` registers.
    """
    if min_sites < 2:
        raise ValueError(f"min_sites must be at least 2, not {min_sites}")
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    site_counts = lines.groupBy("line").agg(
        F.min("doc_id").alias("first_doc"), estimate.alias("n_sites")
    )
    site_counts = store(site_counts.filter(F.col("n_sites") >= min_sites - margin))
    is_borderline = F.col("n_sites") < min_sites + margin

    borderline_lines = SizedTable.stored(
        site_counts.filter(is_borderline).drop("n_sites")
    )
    exact_counts = lookup_join(
        lines.select("line", "site"), borderline_lines, "line"
    ).groupBy("line", "first_doc")
    exact_counts = exact_counts.agg(F.count_distinct("site").alias("n_sites")).filter(
        F.col("n_sites") >= min_sites
    )
    approx_counts = site_counts.filter(~is_borderline).withColumn("exact", F.lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("exact", F.lit(True)))


def boilerplate_report(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
) -> DataFrame:
    """Report the effect of `remove_boilerplate` on each row as ``doc_id, n_lines, n_removed_lines, text``.

    Null text stays null and has zero lines. Text that contains only boilerplate becomes empty.
    """
    cleaned = _strip_boilerplate(docs, site, min_sites, keep_first)
    return cleaned.select("row.doc_id", "n_lines", "n_removed_lines", "text")


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and drop documents left blank as a result.

    With ``keep_first``, each such line is retained in the rows with the lowest id that contain it, so a widely
    copied article is not lost entirely. Duplicate rows are treated identically. Null and blank texts are unchanged.
    """
    cleaned = _strip_boilerplate(docs, site, min_sites, keep_first).filter(
        "NOT emptied"
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _strip_boilerplate(
    docs: DataFrame, site: Column | str, min_sites: int, keep_first: bool
) -> DataFrame:
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site")
    lines = docs.select(document_key(), "doc_id", site_hash, "text")
    lines = lines.select(
        "key",
        "doc_id",
        "site",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE_CHARS))).filter(
        "line != ''"
    )
    lines = store(lines.withColumn("line", F.xxhash64("line")))

    boilerplate = store_with_size(
        find_boilerplate(lines, min_sites).select("line", "first_doc")
    )
    lines_to_remove = lookup_join(lines, boilerplate, "line")
    if keep_first:
        lines_to_remove = lines_to_remove.filter("NOT doc_id <=> first_doc")
    removals = store_with_size(
        lines_to_remove.groupBy("key").agg(F.collect_set("position").alias("removed"))
    )

    # The outer transform binds the split text to a variable. Spark could inline a column and re-split for every line.
    cleaned_text_sql = """transform(array(split(row.text, '\\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position]), '\\n'))[0]"""
    cleaned = lookup_join(
        wrapped(docs, document_key()), removals, "key", "left"
    ).selectExpr(
        "row",
        "bigint(coalesce(array_size(split(row.text, '\\n')), 0)) AS n_lines",
        "bigint(coalesce(array_size(removed), 0)) AS n_removed_lines",
        f"if(removed IS NULL, row.text, {cleaned_text_sql}) AS text",
    )
    is_blank = F.btrim("text", F.lit(_WHITESPACE_CHARS + "\n")) == ""
    return cleaned.withColumn("emptied", (F.col("n_removed_lines") > 0) & is_blank)
