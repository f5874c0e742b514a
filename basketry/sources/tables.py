"""Schemas of the tables in a data directory, limited to the columns the jobs use. Each is a ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "movie_id BIGINT, user_id BIGINT, rating INT, rated_on DATE"
RATING_LOG_SCHEMA = f"{RATING_SCHEMA}, loaded_at TIMESTAMP_NTZ"
VIEW_SCHEMA = "basket_id BIGINT, item BIGINT"
ITEMSET_SCHEMA = "itemset ARRAY<BIGINT>, k INT, support_count BIGINT, n_baskets BIGINT, support DOUBLE"
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "ratings": RATING_LOG_SCHEMA,
    "movies": "movie_id BIGINT, title STRING, release_year INT, genres ARRAY<STRING>",
    "rating_blocks": "file_name STRING, block_no BIGINT, block_text STRING",
    "raw_lines": LINE_SCHEMA,
    "basket_lines": LINE_SCHEMA,
    "candidate_lines": LINE_SCHEMA,
    "rule_lines": LINE_SCHEMA,
    "itemset_lines": f"run_id BIGINT, {LINE_SCHEMA}",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
    "part": "p_partkey BIGINT, p_brand STRING",
    "events": "user_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
