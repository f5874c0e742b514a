"""Command-line interface. Exits with 0 on success, 2 on invalid arguments and 1 if a job fails."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from basketry.functions.measures import DEFAULT_MIN_SUPPORT
from basketry.operators.baskets import movie_views
from basketry.operators.lattice import level_stats
from basketry.plans.ingest import convert_to_blocks, load_ratings
from basketry.plans.level_tree import mine_level_tree
from basketry.plans.mining_run import MiningSettings, mine_files, mine_ratings
from basketry.plans.resumable import mine_resumably
from basketry.queries.catalog import all_queries
from basketry.session import build_session
from basketry.sinks.tables import write_table
from basketry.sources.lines import read_numbered_lines
from basketry.sources.ratings import LAYOUTS
from basketry.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"basketry: {error}", file=sys.stderr)
        return 1
    return 0


def _run_mine(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = MiningSettings(
        options.min_support, options.max_size, options.max_movie_id, options.max_user_id
    )
    if options.layout == "parquet":
        result = mine_ratings(
            spark.read.parquet(*options.inputs), options.output, settings
        )
    else:
        read_options = {"layout": options.layout, "strict": options.strict}
        result = mine_files(
            spark, options.inputs, options.output, settings, **read_options
        )
    level_stats(result.itemsets).orderBy("k").show()


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    views = movie_views(spark.read.parquet(*options.inputs))
    itemsets = mine_resumably(
        views, options.output, options.min_support, max_size=options.max_size
    )
    level_stats(itemsets).orderBy("k").show()


def _run_tree(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "max_size": options.max_size,
        "layout": options.layout,
        "strict": options.strict,
    }
    last_level = mine_level_tree(
        spark, options.inputs, options.output, options.min_support, **settings
    )
    print(f"finished {last_level} levels")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    ratings = load_ratings(
        spark, options.inputs, options.output, options.layout, strict=options.strict
    )
    print(f"loaded {ratings.count()} ratings")


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> None:
    convert_to_blocks(read_numbered_lines(spark, options.input), options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    use_output_root = (
        options.output and "output_root" in inspect.signature(query).parameters
    )
    result = query(
        spark,
        options.data_dir,
        **({"output_root": f"{options.output}/stored"} if use_output_root else {}),
    )
    (
        write_table(result, f"{options.output}/result") if options.output else result
    ).show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketry", description="Market-basket analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as 'local[8]'; leave out under spark-submit",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument(
        "inputs", type=_parse_paths, help="files, folders or globs, separated by commas"
    )
    path_args.add_argument("output", help="the output root")
    limit_args = argparse.ArgumentParser(add_help=False)
    limit_args.add_argument(
        "--min-support",
        type=_parse_fraction,
        default=DEFAULT_MIN_SUPPORT,
        help="the share of users to exceed",
    )
    limit_args.add_argument(
        "--max-size", type=_parse_positive_int, help="the most movies in a set"
    )
    strict_args = argparse.ArgumentParser(add_help=False)
    strict_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of setting it aside",
    )

    mine = commands.add_parser(
        "mine",
        parents=[path_args, limit_args, strict_args],
        help="write frequent sets and rules",
    )
    mine.add_argument("--layout", choices=(*LAYOUTS, "parquet"), default="blocks")
    mine.add_argument(
        "--max-movie-id", type=int, help="keep the movies up to and including this id"
    )
    mine.add_argument(
        "--max-user-id", type=int, help="keep the users strictly below this id"
    )
    mine.set_defaults(run=_run_mine)

    resume = commands.add_parser(
        "resume",
        parents=[path_args, limit_args],
        help="mine Parquet ratings level by stored level",
    )
    resume.set_defaults(run=_run_resume)

    tree = commands.add_parser(
        "tree",
        parents=[path_args, limit_args, strict_args],
        help="write all levels' files; restartable",
    )
    tree.add_argument("--layout", choices=LAYOUTS, default="raw")
    tree.set_defaults(run=_run_tree)

    load = commands.add_parser(
        "load",
        parents=[path_args, strict_args],
        help="load exports into a Parquet table",
    )
    load.add_argument("--layout", choices=LAYOUTS, default="blocks")
    load.set_defaults(run=_run_load)

    convert = commands.add_parser("convert", help="rewrite raw exports as block files")
    convert.add_argument("input", help="a file or folder, which stays unchanged")
    convert.add_argument("output", help="the output root")
    convert.set_defaults(run=_run_convert)

    query = commands.add_parser("query", help="run a ready-made job on a data folder")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'basketry list'"
    )
    query.add_argument("data_dir", help="the folder with the Parquet tables")
    query.add_argument(
        "--output", help="keep the result, and what the job stores, below this root"
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made jobs")
    return parser


def _parse_paths(text: str) -> list[str]:
    if not all(text.split(",")):
        raise argparse.ArgumentTypeError("must not hold an empty path")
    return text.split(",")


def _parse_fraction(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("must lie between 0 and 1")
    return float(text)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)
