import shutil
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest

from basketry import (
    MalformedInputError,
    MiningSettings,
    RunStopped,
    mine_files,
    mine_level_tree,
    mine_resumably,
)
from basketry.cli import main
from basketry.operators.baskets import explode_baskets
from basketry.plans import maintenance, mining_run, resumable
from basketry.plans.maintenance import LatestRatings, StoredItemsets, merge_into_baskets
from basketry.plans.stages import (
    write_counted_candidates,
    write_first_level,
    write_next_candidates,
)
from basketry.session import create_small_df
from basketry.sinks import files
from basketry.sources import lines
from basketry.sources.results import read_baskets, read_candidates, read_itemsets
from basketry.sources.tables import RATING_LOG_SCHEMA
from basketry.storage.folders import REJECTED_ROWS_PATH
from basketry.storage.scratch import stash
from tests.support import (
    TINY_BASKETS,
    format_rating_export,
    count_frequent_itemsets,
    collect_as_dict,
    rows,
    snapshot_files,
    make_views_df,
    read_output_lines,
)


@pytest.fixture
def tiny_blocks(tmp_path):
    path = tmp_path / "blocks.txt"
    path.write_text(format_rating_export(TINY_BASKETS))
    return str(path)


def count_lines_per_level(root, output_type):
    return [
        len(read_output_lines(folder))
        for folder in sorted(root.glob(f"iteration_*/{output_type}"))
    ]


def test_mine_files_writes_each_level_as_text(spark, tiny_blocks, tmp_path):
    root = tmp_path / "out"
    mine_files(spark, [tiny_blocks], root)
    assert read_output_lines(root / "iteration_1/itemsets") == [
        "1\t0.8",
        "2\t0.8",
        "3\t0.8",
        "4\t0.8",
    ]
    assert read_output_lines(root / "iteration_4/itemsets") == ["1,2,3,4\t0.6"]
    assert read_output_lines(root / "iteration_4/probabilities")[-2:] == [
        "[1, 3, 4] -> 2\t1.0",
        "[2, 3, 4] -> 1\t0.7499999999999999",
    ]
    assert count_lines_per_level(root, "probabilities") == [12, 12, 4]
    assert {path.name for path in root.glob("_*")} == {"_SUCCESS", "_rejected"}
    assert {path.name for path in tmp_path.iterdir()} == {"blocks.txt", "out"}


@pytest.mark.parametrize(
    ("settings", "n_users", "per_level"),
    [
        (MiningSettings(max_size=2), 5, [4, 6]),
        (MiningSettings(max_movie_id=1), 4, [1]),
        (MiningSettings(0.75, max_user_id=5), 4, [1]),
    ],
)
def test_limits_apply_before_counting_users(
    spark, tiny_blocks, tmp_path, settings, n_users, per_level
):
    result = mine_files(spark, [tiny_blocks], tmp_path / "out", settings)
    assert result.itemsets.first().n_baskets == n_users
    assert count_lines_per_level(tmp_path / "out", "itemsets") == per_level


def test_id_limits_materialize_fewer_rows_and_preserve_rejected_line_numbers(
    spark, spark_setting, tmp_path, monkeypatch
):
    spark_setting("spark.sql.files.maxPartitionBytes", "5000")
    spark_setting("spark.sql.files.openCostInBytes", "0")
    # The last line is intentionally malformed.
    (tmp_path / "a").write_text(
        format_rating_export({user: range(30) for user in range(40)}) + "nobody\n"
    )
    materialized_dfs = []
    monkeypatch.setattr(
        lines,
        "stash",
        lambda df: materialized_dfs.append(stash(df)) or materialized_dfs[-1],
    )
    result = mine_files(
        spark,
        [tmp_path / "a"],
        tmp_path / "out",
        MiningSettings(max_movie_id=1, max_user_id=5),
    )
    assert collect_as_dict(result.itemsets) == {(0,): 5, (1,): 5, (0, 1): 5}
    assert materialized_dfs[0].count() < 30 * 40 / 4
    assert set(
        rows(spark.read.parquet(f"{tmp_path}/out/{REJECTED_ROWS_PATH}"), "line_no")
    ) == {(30 * 42,)}


def test_mine_level_tree_resumes_and_writes_all_levels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PART_BYTES", 40)
    root = tmp_path / "tree"
    export_path = tmp_path / "raw.txt"
    # The last line is intentionally malformed.
    export_path.write_text(format_rating_export(TINY_BASKETS, "\n") + "nobody\n")
    with pytest.raises(RunStopped):
        mine_level_tree(
            spark, [export_path], root, should_stop=lambda level: level == 3
        )
    # Simulate a crash while writing the third level.
    next((root / "iteration_3/probabilities").iterdir()).unlink()
    interrupted_snapshot = snapshot_files(root)

    assert mine_level_tree(spark, [tmp_path / "gone"], root) == 4
    per_level = {
        output_type: count_lines_per_level(root, output_type)
        for output_type in ("itemsets", "probabilities", "users")
    }
    assert per_level == {
        "itemsets": [4, 6, 4, 1],
        "probabilities": [12, 12, 4],
        "users": [5, 4, 4, 3],
    }
    assert [
        len(read_output_lines(root / f"join_iteration_{k}")) for k in (2, 3, 4)
    ] == [6, 4, 1]
    assert "[2, 3, 4] -> 1\t0.7499999999999999" in read_output_lines(
        root / "iteration_4/probabilities"
    )
    assert rows(spark.read.json(str(root / "rejected")), "line_text") == {
        ("nobody",): 1
    }
    final_snapshot = snapshot_files(root)
    assert interrupted_snapshot.items() < final_snapshot.items()

    assert (
        mine_level_tree(spark, [export_path], root) == 4
        and snapshot_files(root) == final_snapshot
    )
    with pytest.raises(ValueError, match="holds a run with"):
        mine_level_tree(spark, [export_path], root, 0.5)


def test_mine_level_tree_rejects_resume_with_different_input(
    spark, tiny_blocks, tmp_path
):
    with pytest.raises(RunStopped):
        mine_level_tree(
            spark, [tiny_blocks], tmp_path / "tree", should_stop=lambda level: True
        )
    (tmp_path / "other.txt").write_text(format_rating_export({**TINY_BASKETS, 3: [2]}))
    with pytest.raises(ValueError, match="holds a run with"):
        mine_level_tree(spark, [tmp_path / "other.txt"], tmp_path / "tree")


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(
    spark, tiny_blocks, tmp_path
):
    # This export is intentionally malformed.
    (tmp_path / "more.txt").write_text("1:\n5\nnobody,3\n")
    paths = [tiny_blocks, tmp_path / "more.txt"]
    assert collect_as_dict(
        mine_files(spark, paths, tmp_path / "out", MiningSettings(0.9)).itemsets
    ) == {(1,): 5}
    assert set(
        rows(
            spark.read.parquet(f"{tmp_path}/out/{REJECTED_ROWS_PATH}"),
            "line_no",
            "line_text",
        )
    ) == {(3, "nobody,3")}
    with pytest.raises(MalformedInputError):
        mine_files(spark, paths, tmp_path / "strict", strict=True)
    assert not (tmp_path / "strict").exists()


def test_mining_failure_leaves_no_output_to_block_retry(spark, tiny_blocks, tmp_path):
    with mock.patch.object(
        mining_run, "frequent_itemsets", side_effect=OSError
    ), pytest.raises(OSError):
        mine_files(spark, [tiny_blocks], tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_chained_stages_match_single_run(spark, tiny_blocks, tmp_path):
    root = tmp_path / "stages"
    write_first_level(make_views_df(spark, TINY_BASKETS), root)
    for k in (2, 3, 4):
        write_next_candidates(
            read_itemsets(spark, [root / f"iteration_{k - 1}/itemsets"]).rows, root
        )
        baskets_df = read_baskets(spark, [root / f"iteration_{k - 1}/users"]).rows
        write_counted_candidates(
            baskets_df,
            read_candidates(spark, [root / f"join_iteration_{k}"]).rows,
            root,
            n_baskets=len(TINY_BASKETS),
        )
    assert count_lines_per_level(root, "users") == [5, 4, 4, 3]

    mine_files(spark, [tiny_blocks], tmp_path / "whole")
    for folder in (tmp_path / "whole").glob("iteration_*/*"):
        assert read_output_lines(
            root / folder.relative_to(tmp_path / "whole")
        ) == read_output_lines(folder)


def test_restart_reuses_committed_levels_and_ignores_uncommitted_levels(
    spark, tmp_path
):
    views_df = make_views_df(spark, {**TINY_BASKETS, 6: [9]})
    with pytest.raises(RunStopped):
        mine_resumably(views_df, tmp_path, 0.2, should_stop=lambda level: level == 3)
    # Simulate a crash that leaves a level written but without its _FINISHED marker.
    ignore_marker = shutil.ignore_patterns("_FINISHED")
    shutil.copytree(
        tmp_path / "commit_00000002",
        tmp_path / "commit_00000003",
        ignore=ignore_marker,
        dirs_exist_ok=True,
    )
    interrupted_snapshot = snapshot_files(tmp_path)

    with mock.patch.object(
        resumable, "count_next_level", wraps=resumable.count_next_level
    ) as count_spy:
        resumed_df = mine_resumably(views_df.limit(0), tmp_path, 0.2)
    assert [call.args[2] for call in count_spy.call_args_list] == [3, 4]
    assert collect_as_dict(resumed_df, value="support") == {
        itemset: n / 6
        for itemset, n in count_frequent_itemsets(TINY_BASKETS, 0.2).items()
    }
    final_snapshot = snapshot_files(tmp_path)
    assert interrupted_snapshot.items() < final_snapshot.items()

    assert rows(mine_resumably(views_df, tmp_path, 0.2)) == rows(resumed_df)
    assert snapshot_files(tmp_path) == final_snapshot
    with pytest.raises(ValueError, match="holds a run at support 0.2"):
        mine_resumably(views_df, tmp_path, 0.5)


def test_upsert_ignores_stale_rows_and_is_order_independent_and_idempotent(
    spark, tmp_path
):
    latest_row = (1, 1, 2, date(2024, 5, 1), datetime(2024, 5, 1))
    late_row = (1, 1, 5, date(2024, 4, 1), datetime(2024, 7, 1))
    null_date_row = (1, 1, 5, None, datetime(2024, 8, 1))
    null_key_row = (1, None, 5, None, datetime(2024, 8, 1))
    batches = {
        "may": create_small_df(spark, [latest_row, latest_row], RATING_LOG_SCHEMA),
        "july": create_small_df(
            spark, [late_row, null_date_row, null_key_row], RATING_LOG_SCHEMA
        ),
    }
    for name, order in {
        "forward": ["may", "july"],
        "backward": ["july", "may"],
    }.items():
        table = LatestRatings(spark, tmp_path / name)
        assert all([table.upsert(label, batches[label]) for label in order])
        assert (rows(table.read()), rows(table.rejected())) == (
            {latest_row: 1},
            {null_key_row: 1},
        )
    snapshot = snapshot_files(tmp_path)
    assert not LatestRatings(spark, tmp_path / "forward").upsert(
        "july", batches["july"]
    )
    assert snapshot_files(tmp_path) == snapshot


def test_refresh_counts_itemsets_spanning_batches(spark, tmp_path):
    StoredItemsets(spark, tmp_path, 0.4).refresh(
        "old", make_views_df(spark, {1: [1, 3], 2: [1]})
    )
    table = StoredItemsets(spark, tmp_path, 0.4)
    table.refresh("new", make_views_df(spark, {1: [2], 2: [2, 1], 3: [4]}))
    assert collect_as_dict(table.read()) == {(1,): 2, (2,): 2, (1, 2): 2}
    assert rows(
        table.last_changes(), "itemset", "old_count", "new_count", "status"
    ) == Counter(
        [
            ((1,), 2, 2, "stayed"),
            ((2,), 0, 2, "entered"),
            ((1, 2), 0, 2, "entered"),
            ((3,), 1, 1, "left"),
            ((1, 3), 1, 1, "left"),
        ]
    )


def test_refresh_recomputes_only_when_negative_border_is_crossed_and_stores_only_new_views(
    spark, tmp_path
):
    batches = [
        {1: [1, 2], 2: [1, 2], 3: [1, 3], 4: [3]},
        {4: [1, 3], 5: [2, 9]},
        {3: [2], 4: [2], 5: [9], 6: [9]},
    ]
    table, baskets, mining_called = StoredItemsets(spark, tmp_path, 0.3), {}, []
    for batch_id, batch in enumerate(batches):
        with mock.patch.object(
            maintenance, "frequent_itemsets", wraps=maintenance.frequent_itemsets
        ) as mining_spy:
            assert table.refresh(str(batch_id), make_views_df(spark, batch))
        mining_called.append(mining_spy.called)
        baskets |= {
            basket: {*baskets.get(basket, ()), *items}
            for basket, items in batch.items()
        }
        assert collect_as_dict(table.read()) == count_frequent_itemsets(baskets, 0.3)
    assert mining_called == [True, False, True]
    assert not table.refresh("1", make_views_df(spark, batches[1]))
    assert spark.read.parquet(f"{tmp_path}/commit_*/*/views").count() == sum(
        map(len, baskets.values())
    )


def test_merge_into_baskets_is_idempotent(spark, tmp_path):
    incoming_df = make_views_df(spark, {1: [2, 9], 3: [4]})
    first_merge_df = merge_into_baskets(
        make_views_df(spark, {1: [10, 2], 2: [5]}), incoming_df, tmp_path / "first"
    )
    assert collect_as_dict(first_merge_df, "basket_id", "status") == {
        1: "updated",
        2: "unchanged",
        3: "inserted",
    }
    second_merge_df = merge_into_baskets(
        explode_baskets(read_baskets(spark, [tmp_path / "first"]).rows),
        incoming_df,
        tmp_path / "again",
    )
    assert set(rows(second_merge_df, "status")) == {("unchanged",)}
    assert (
        read_output_lines(tmp_path / "again/users")
        == read_output_lines(tmp_path / "first/users")
        == [
            "1\t2,9,10",
            "2\t5",
            "3\t4",
        ]
    )


def test_cli_converts_loads_and_mines(spark, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    blocks_dir = tmp_path / "blocks"
    loaded_dir = tmp_path / "loaded"
    raw_dir.mkdir()
    (raw_dir / "a.txt").write_text(format_rating_export(TINY_BASKETS, "\n"))
    assert main(["convert", str(raw_dir), str(blocks_dir)]) == 0
    assert main(["convert", str(raw_dir / "a.txt"), str(tmp_path / "single")]) == 0
    for folder in (blocks_dir, tmp_path / "single"):
        assert [part.read_text() for part in (folder / "a.txt").iterdir()] == [
            format_rating_export(TINY_BASKETS)
        ]
    assert main(["tree", str(raw_dir), str(tmp_path / "tree"), "--max-size", "1"]) == 0
    assert count_lines_per_level(tmp_path / "tree", "users") == [5]
    assert (
        main(["load", f"{blocks_dir},{blocks_dir}/a.txt", str(loaded_dir), "--strict"])
        == 0
    )
    assert (
        main(
            [
                "mine",
                f"{loaded_dir}/ratings",
                str(tmp_path / "out"),
                "--layout",
                "parquet",
                "--min-support",
                "0.6",
            ]
        )
        == 0
    )
    assert count_lines_per_level(tmp_path / "out", "itemsets") == [4, 3, 1]
    assert (
        main(
            [
                "resume",
                f"{loaded_dir}/ratings",
                str(tmp_path / "levels"),
                "--max-size",
                "1",
            ]
        )
        == 0
    )
    assert main(["list"]) == 0 and "frequent_itemsets: " in capsys.readouterr().out


def test_cli_writes_query_result(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "read_rule_files",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        > spark.read.parquet(f"{tmp_path}/stored/{REJECTED_ROWS_PATH}").count()
        > 0
    )


def test_cli_returns_nonzero_exit_code_on_failure(spark, tiny_blocks, tmp_path):
    assert main(["mine", str(tmp_path / "missing"), str(tmp_path / "out")]) == 1
    assert main(["mine", tiny_blocks, str(tmp_path)]) == 1
    for argv in (
        ["mine", "in"],
        ["mine", "in,", "out"],
        ["mine", "in", "out", "--min-support", "2"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(argv)
