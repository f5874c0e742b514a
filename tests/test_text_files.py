"""Tests for the text file readers and writers. All malformed lines are synthetic test data."""

import gzip
import random
import shutil
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest

from basketry import (
    MalformedInputError,
    association_rules,
    frequent_itemsets,
    generate_candidates,
)
from basketry.operators.exports import assemble_blocks, export_totals
from basketry.plans import ingest
from basketry.plans.ingest import convert_to_blocks, restore_files
from basketry.queries.exports import export_rating_blocks
from basketry.queries.exports_sql import EXPORTED_RATING_LINES
from basketry.session import create_small_df
from basketry.sinks import files as file_sink
from basketry.sinks.files import write_folders
from basketry.sinks.results import (
    basket_lines,
    candidate_lines,
    itemset_lines,
    rule_lines,
    write_itemsets,
    write_results,
    write_rules,
)
from basketry.sources import lines as line_source
from basketry.sources.lines import read_numbered_lines
from basketry.sources.ratings import explode_blocks, parse_raw_lines, read_rating_files
from basketry.sources.results import (
    parse_candidates,
    parse_itemsets,
    parse_rules,
    read_baskets,
    read_candidates,
    read_itemset_runs,
    read_itemsets,
    read_rules,
)
from basketry.sources.tables import LINE_SCHEMA, RATING_LOG_SCHEMA
from basketry.storage.folders import Folder
from basketry.streaming.audiences import BlockIngest
from basketry.streaming.inbox import line_stream
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    make_baskets_df,
    collect_as_dict,
    make_random_baskets,
    rows,
    run_sql,
    snapshot_files,
    collect_stage_metrics,
    make_views_df,
    read_output_lines,
)


def make_long_export(separator):
    """Return export lines and expected ratings. Blocks span one line to many splits; one has a malformed header."""
    rng = random.Random(1)
    lines, ratings = ["5,1,2024-01-01"], Counter()
    for movie, length in enumerate([1, 900, 3, 0, 700, 40, 1, 350]):
        users = [rng.randrange(500) for _ in range(length)]
        lines += [
            *separator,
            "x:" if movie == 4 else f"{movie}:",
            *(f"{user},4,2024-03-01" for user in users),
        ]
        ratings.update(
            (movie, user, 4, date(2024, 3, 1)) for user in users if movie != 4
        )
    return lines, ratings


def make_numbered_lines_df(spark, files):
    records = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_df(
        spark, random.Random(2).sample(records, len(records)), LINE_SCHEMA
    )


def test_rating_lines_require_only_user_id(spark, tmp_path):
    (tmp_path / "a").write_bytes(
        b"07:\r\n1\r\n 2,2005-05-05 \r\n3,1,2005-05-05,extra\r\n4,9,2005-13-01"
    )
    parsed = read_rating_files(spark, [tmp_path], "raw", strict=True)
    rated_on = date(2005, 5, 5)
    assert set(rows(parsed.ratings)) == {
        (7, 1, None, None),
        (7, 2, None, rated_on),
        (7, 3, 1, rated_on),
        (7, 4, None, None),
    }
    assert set(rows(parsed.faults, "line_no", "reason", "dropped")) == {
        (5, "bad_rating", False)
    }


@pytest.mark.parametrize(
    ("layout", "separator"), [("raw", []), ("blocks", [""]), ("blocks", ["", ""])]
)
def test_headers_propagate_across_splits_but_not_across_files(
    spark, spark_setting, tmp_path, layout, separator
):
    spark_setting("spark.sql.files.maxPartitionBytes", "2999")
    spark_setting("spark.sql.files.openCostInBytes", "0")
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    lines, ratings = make_long_export(separator)
    for name in ("a", "b"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "c.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    files_before = snapshot_files(tmp_path)

    parsed = read_rating_files(spark, str(tmp_path), layout)
    assert rows(parsed.ratings) == ratings + ratings + ratings
    bad_header_line_no = lines.index("x:") + 1
    assert rows(parsed.faults, "line_no", "line_text") == {
        (line_no, lines[line_no - 1]): 3
        for line_no in [1, *range(bad_header_line_no, bad_header_line_no + 701)]
    }
    assert export_totals(parsed.kept).first().n_blocks == (
        18 if layout == "blocks" else 3
    )
    assert snapshot_files(tmp_path) == files_before


def test_headers_propagate_across_table_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_source, "LINES_PER_CHUNK", 64)
    lines, ratings = make_long_export([])
    assert (
        rows(
            parse_raw_lines(
                make_numbered_lines_df(spark, {"a": lines, "b": lines})
            ).ratings
        )
        == ratings + ratings
    )


def test_restored_file_parts_are_read_as_single_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_PIECE", 300)
    lines, ratings = make_long_export([])
    lines_df = make_numbered_lines_df(spark, {"in put/a+b": lines})
    restore_files(lines_df, tmp_path)
    assert len(list(tmp_path.glob("in put/a+b*"))) == 7
    assert rows(read_rating_files(spark, [tmp_path], "raw").ratings) == ratings
    assert rows(read_numbered_lines(spark, str(tmp_path))) == rows(lines_df)


@pytest.mark.parametrize("name", ["_hidden/.a", "plain.gz", "a*[1]:é"])
def test_file_with_special_name_is_read_completely(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(ingest, "LINES_PER_PIECE", 2)
    restore_files(make_numbered_lines_df(spark, {name: ["1:", "10", "11"]}), tmp_path)
    assert set(
        rows(read_rating_files(spark, [tmp_path], "raw").ratings, "movie_id", "user_id")
    ) == {(1, 10), (1, 11)}


def test_empty_line_ends_block_but_not_raw_section(spark, tmp_path):
    (tmp_path / "a").write_text("1:\n10\n \n11\n\n12\n")
    assert set(
        rows(read_rating_files(spark, [tmp_path], "blocks").ratings, "user_id")
    ) == {(10,), (11,)}
    assert set(
        rows(read_rating_files(spark, [tmp_path], "raw").ratings, "user_id")
    ) == {(10,), (11,), (12,)}


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("1:\nx,3\n", "bad_user in line 2"),
        ("one:\n", "bad_header"),
        ("5\n", "no_movie"),
        ("1:\n5\n2:\n5\n", "second_header in line 3"),
    ],
)
def test_strict_mode_reports_error_reason(spark, tmp_path, content, problem):
    (tmp_path / "a").write_text(content)
    with pytest.raises(MalformedInputError, match=problem):
        read_rating_files(spark, [tmp_path], "blocks", strict=True)


def test_strict_mode_allows_extra_blank_lines_and_header_only_blocks(spark, tmp_path):
    (tmp_path / "a").write_text("\n1:\n5\n\n\n2:\n\n3:\n5\n")
    assert (
        read_rating_files(spark, [tmp_path], "blocks", strict=True).ratings.count() == 2
    )


def test_conversion_separates_blocks_with_one_empty_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_source, "LINES_PER_CHUNK", 2)
    raw_df = make_numbered_lines_df(
        spark,
        {
            "x/a": ["", " 1:\r", "5", "", "bad:", "2:", "3:", "5", "5"],
            "b": ["junk", "1:"],
            "c": [" "],
        },
    )
    blocks_df = assemble_blocks(convert_to_blocks(raw_df, tmp_path))
    assert (
        tmp_path / "x/a/part-0000000000"
    ).read_text() == "1:\n5\nbad:\n\n2:\n\n3:\n5\n5\n"
    assert (tmp_path / "b/part-0000000000").read_text() == "junk\n\n1:\n"
    assert set(
        rows(blocks_df.filter("file_name = 'x/a'"), "block_no", "block_text")
    ) == {(1, "1:\n5\nbad:"), (2, "2:"), (3, "3:\n5\n5")}


def test_converted_parts_contain_complete_blocks_and_preserve_all_ratings(
    spark, tmp_path
):
    lengths = {1: 2, 2: 2, 3: 300, 4: 2}
    ratings = Counter(
        (movie, user) for movie, length in lengths.items() for user in range(length)
    )
    lines = [
        str(line)
        for movie, length in lengths.items()
        for line in (f"{movie}:", *range(length))
    ]
    convert_to_blocks(
        make_numbered_lines_df(spark, {"a.txt": lines}), tmp_path / "out", part_bytes=50
    )
    parts = sorted((tmp_path / "out/a.txt").iterdir())
    assert [part.read_text().count(":") for part in parts] == [2, 1, 1]
    assert [part.stat().st_size <= 50 for part in parts] == [True, False, True]
    assert [line for part in parts for line in part.read_text().split()] == lines

    def read_ratings(path):
        return rows(
            read_rating_files(spark, [path], "blocks", strict=True).ratings,
            "movie_id",
            "user_id",
        )

    assert (
        read_ratings(tmp_path / "out/a.txt")
        == sum(map(read_ratings, parts), Counter())
        == ratings
    )
    (tmp_path / "inbox").mkdir()
    job = BlockIngest(
        line_stream(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
    )
    for part in parts:
        shutil.copy(part, tmp_path / "inbox")
        job.catch_up()
    assert (
        rows(job.ratings(), "movie_id", "user_id") == ratings and job.faults().isEmpty()
    )


def test_restored_blocks_are_split_into_parts_by_byte_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sink, "PART_BYTES", 40)
    block_texts = ["1:\n5", "2:\n5", "3:" + "\n5" * 100, "4:\n5"]
    blocks = [("a", block_no, text) for block_no, text in enumerate(block_texts, 1)]
    restore_files(
        create_small_df(
            spark, blocks, "file_name STRING, block_no BIGINT, block_text STRING"
        ),
        tmp_path,
    )
    assert [path.read_text().count(":") for path in sorted(tmp_path.iterdir())] == [
        2,
        1,
        1,
    ]
    assert (
        read_rating_files(spark, [tmp_path], "blocks", strict=True).ratings.count()
        == 103
    )


def test_export_writes_one_block_per_movie_in_self_contained_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sink, "PART_BYTES", 300)
    write_edge_case_tables(tmp_path)
    exported_df = export_rating_blocks(spark, str(tmp_path), str(tmp_path / "out"))
    expected = run_sql(tmp_path, EXPORTED_RATING_LINES)[1]
    assert rows(exported_df, "movie_id", "user_id", "line_text") == Counter(expected)
    locations = set(rows(exported_df, "movie_id", "file_name", "block_no"))
    assert (
        len(locations)
        == len({location[0] for location in locations})
        == len({location[1:] for location in locations})
    )
    blocks_per_file = Counter(name for _, name, _ in locations)
    assert all(
        1 <= block_no <= blocks_per_file[name] for _, name, block_no in locations
    )
    assert read_rating_files(
        spark, [tmp_path / "out"], "blocks", strict=True
    ).ratings.count() == len(expected)


def test_export_batches_lines_into_fewer_rows_before_sorting(spark, tmp_path):
    id_exprs = "if(id % 5 = 0, 0, id % 7) AS movie_id", "id * 1000000007 AS user_id"
    log_df = spark.range(6_000).selectExpr(
        *id_exprs, "3 AS rating", "date'2024-05-05' AS rated_on", "0 AS loaded_at"
    )
    with mock.patch.object(
        file_sink, "write_files", wraps=file_sink.write_files
    ) as write_spy:
        ingest.export_blocks(log_df, str(tmp_path))
    line_counts = [
        len(text.split())
        for (text,) in rows(write_spy.call_args.args[0], "text").elements()
    ]
    assert len(line_counts) < 450 and max(line_counts) <= 16
    written_df = read_rating_files(spark, [tmp_path], "blocks", strict=True).ratings
    assert rows(written_df) == rows(log_df.drop("loaded_at"))


def test_export_task_count_scales_with_output_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sink, "_BYTES_PER_TASK", 500, raising=False)
    log_df = create_small_df(
        spark,
        [(user % 9, user, None, None, None) for user in range(1_000, 2_200)],
        RATING_LOG_SCHEMA,
    )
    assert (
        collect_stage_metrics(
            spark, lambda: ingest.export_blocks(log_df, str(tmp_path))
        )[-1].numTasks()
        == 12
    )


@pytest.mark.parametrize("is_writable", [True, False])
def test_export_drops_invalid_ids_and_duplicates(spark, tmp_path, is_writable):
    rated_on = date(2024, 5, 5)
    loaded_at = datetime(2024, 5, 6)
    log_rows = [
        (None, 1, 3, rated_on, loaded_at),
        (1, None, 3, rated_on, loaded_at),
        (1, -1, 3, rated_on, loaded_at),
        (10**18, 1, 3, rated_on, loaded_at),
    ]
    if is_writable:
        log_rows += [
            (0, 0, 2, rated_on, loaded_at),
            (0, 0, 5, rated_on, None),
            (0, 7, 4, None, loaded_at),
            (0, 8, 9, rated_on, loaded_at),
        ] * 2
    create_small_df(spark, log_rows, RATING_LOG_SCHEMA).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    exported_df = export_rating_blocks(spark, str(tmp_path))
    expected_lines = ["0,2,2024-05-05", "7", "8,2024-05-05"] if is_writable else []
    assert rows(exported_df, "movie_id", "line_text", "block_no") == {
        (0, line, 1): 1 for line in expected_lines
    }


def test_explode_blocks_forward_fills_headers_within_each_block(spark):
    block_texts = [
        "9\n07:\n1,4,2024-03-01\n 2,2024-03-02\r\nx\n8: \n3\nbad:\n4",
        "5",
        "6:",
        "",
        None,
        "7:\n1,6\n1,6",
    ]
    blocks_df = create_small_df(
        spark, list(enumerate(block_texts)), "block_no INT, block_text STRING"
    )
    assert rows(explode_blocks(blocks_df)) == {
        (0, 7, 1, 4, date(2024, 3, 1)): 1,
        (0, 7, 2, None, date(2024, 3, 2)): 1,
        (0, 8, 3, None, None): 1,
        (5, 7, 1, None, None): 2,
    }


def test_driver_side_path_calls_do_not_grow_with_run_count(spark, tmp_path):
    def count_path_calls(n_runs):
        itemsets_df = spark.range(n_runs).selectExpr(
            "id AS run_id", "array(id) AS itemset", "1 AS k", "0.5D AS support"
        )
        with mock.patch.object(
            Folder, "__truediv__", autospec=True, side_effect=Folder.__truediv__
        ) as path_join_spy:
            write_itemsets(itemsets_df, tmp_path / str(n_runs))
        assert rows(
            read_itemset_runs(spark, [tmp_path / str(n_runs)]).rows,
            *itemsets_df.columns,
        ) == rows(itemsets_df)
        return path_join_spy.call_count

    assert count_path_calls(1) == count_path_calls(25)


def test_support_must_be_well_formed_positive_and_at_most_one(spark):
    valid_supports = ["0.25", "1.0", "9.5E-4", "0.05E1"]
    invalid_supports = ["0.0", "1.01", "1", ".5", "NaN", "5.0e-1", "0.5d", "1.0E-400"]
    lines = [
        f"{item}\t{support}"
        for item, support in enumerate([*valid_supports, *invalid_supports])
    ]
    parsed = parse_itemsets(make_numbered_lines_df(spark, {"a": lines}))
    assert collect_as_dict(parsed.rows, value="support") == {
        (0,): 0.25,
        (1,): 1.0,
        (2,): 0.00095,
        (3,): 0.5,
    }
    assert set(rows(parsed.rejects, "line_text")) == {
        (line,) for line in lines[len(valid_supports) :]
    }


def test_item_list_with_any_invalid_id_is_rejected(spark):
    parsed = parse_candidates(
        make_numbered_lines_df(spark, {"a": ["10,2,02", "2,", ",2", "2, 3", ""]})
    )
    assert set(rows(parsed.rows, "itemset")) == {((2, 10),)}
    assert set(rows(parsed.rejects, "line_no")) == {(2,), (3,), (4,)}


def test_long_item_list_is_parsed_without_truncation(spark):
    ids = list(range(200_000))
    assert (
        parse_candidates(
            make_numbered_lines_df(spark, {"a": [",".join(map(str, ids))]})
        )
        .rows.first()
        .itemset
        == ids
    )


def test_every_rule_line_is_either_parsed_or_rejected(spark):
    lines = [
        "[2, 1] -> 3\t0.5",
        "[1, 3] -> 3\t0.5",
        "[] -> 3\t0.5",
        "[1,2] -> 3\t0.5",
        "[1] -> x\t0.5",
        "[1] -> 3",
        "x",
    ]
    parsed = parse_rules(make_numbered_lines_df(spark, {"a": lines}))
    assert set(rows(parsed.rows)) == {((1, 2), 3, 3, 0.5)}
    assert set(rows(parsed.rejects, "line_text")) == {(line,) for line in lines[1:]}


def test_all_formats_round_trip_losslessly(spark, tmp_path):
    baskets = make_random_baskets(3, n_baskets=1_300)
    itemsets_df = frequent_itemsets(make_views_df(spark, baskets), 0)
    rules_df = association_rules(itemsets_df)
    candidates_df = generate_candidates(itemsets_df)
    line_dfs = (
        itemset_lines(itemsets_df),
        rule_lines(rules_df),
        candidate_lines(candidates_df),
        basket_lines(make_baskets_df(spark, baskets)),
    )
    write_results(tmp_path, *line_dfs)
    for reader, pattern, expected_df in [
        (
            read_itemsets,
            "iteration_*/itemsets",
            itemsets_df.select("itemset", "k", "support"),
        ),
        (
            read_rules,
            "iteration_*/probabilities",
            rules_df.select("antecedent", "consequent", "k", "confidence"),
        ),
        (read_candidates, "join_iteration_*", candidates_df),
        (read_baskets, "users", make_baskets_df(spark, baskets)),
    ]:
        assert rows(
            reader(spark, f"{tmp_path}/{pattern}").rows, *expected_df.columns
        ) == rows(expected_df)


def test_string_items_round_trip(spark, tmp_path):
    itemsets_df = frequent_itemsets(
        make_views_df(spark, {1: ["Brand#1", "tea bag", "é"]}, "STRING")
    )
    rules_df = association_rules(itemsets_df)
    write_itemsets(itemsets_df, tmp_path)
    assert rows(read_itemsets(spark, [tmp_path], "string").rows, "itemset") == rows(
        itemsets_df, "itemset"
    )
    write_rules(rules_df, tmp_path)
    assert rows(read_rules(spark, [tmp_path], "string").rows) == rows(
        rules_df, "antecedent", "consequent", "k", "confidence"
    )


@pytest.mark.parametrize("name", ["a,b", "a\tb", "a\nb"])
def test_item_containing_delimiter_is_rejected(spark, tmp_path, name):
    with pytest.raises(Exception, match="separator of the text format"):
        write_results(
            tmp_path,
            candidate_lines(
                create_small_df(spark, [([name], 1)], "itemset ARRAY<STRING>, k INT")
            ),
        )
    assert not list(tmp_path.rglob("join_iteration_1"))


def test_read_itemset_runs_separates_runs_and_rejects_malformed_lines(spark, tmp_path):
    files = {
        "run_000007/iteration_1/itemsets/a": ["1\t0.5", "01\t0.75", "", "1\tNaN"],
        "run_12/iteration_9/itemsets/a": ["1\t0.25"],
    }
    restore_files(make_numbered_lines_df(spark, files), tmp_path)
    parsed = read_itemset_runs(spark, [tmp_path])
    assert set(rows(parsed.rows)) == {(7, (1,), 1, 0.75, 2), (12, (1,), 1, 0.25, 1)}
    assert set(rows(parsed.rejects, "run_id", "line_text")) == {(7, "1\tNaN")}


@pytest.mark.parametrize("folder", ["../outside", "/absolute", "a/./b"])
def test_writers_reject_path_traversal(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="below the output root"):
        write_folders(
            create_small_df(spark, [(folder, "x")], "folder STRING, line STRING"),
            tmp_path / "root",
        )
    with pytest.raises(Exception, match="below the output root"):
        restore_files(make_numbered_lines_df(spark, {folder: ["x"]}), tmp_path / "root")
    assert not snapshot_files(tmp_path)


def test_existing_output_is_not_overwritten(spark, tmp_path):
    lines_df = create_small_df(spark, [("a/b", "x")], "folder STRING, line STRING")
    write_folders(lines_df, tmp_path)
    files_before = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError):
        write_folders(lines_df, tmp_path)
    assert snapshot_files(tmp_path) == files_before


def test_part_file_count_scales_with_run_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sink, "PART_BYTES", 100)
    lines_by_run = {1: [f"1,{item}" for item in range(100, 200)], 2: ["5,6"]}
    records = [
        (run_id, "join_iteration_2", line)
        for run_id in lines_by_run
        for line in lines_by_run[run_id]
    ]
    write_folders(
        create_small_df(spark, records, "run_id BIGINT, folder STRING, line STRING"),
        tmp_path,
    )
    output_dir = tmp_path / "join_iteration_2"
    assert {
        run_id: read_output_lines(output_dir / f"run_id={run_id}")
        for run_id in lines_by_run
    } == lines_by_run
    assert [
        len(list(output_dir.glob(f"run_id={run_id}/part-*"))) for run_id in lines_by_run
    ] == [6, 1]
    assert (output_dir / "_SUCCESS").exists()
