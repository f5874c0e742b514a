"""Text writers with data-dependent output paths. Driver-side work does not grow with the number of files."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.kernels.files import write_if_absent
from basketry.operators.partitioning import HotKeys, repartition_across_tasks
from basketry.sources.lines import CumulativeColumns
from basketry.storage.folders import Folder
from basketry.storage.scratch import scratch_path

PART_BYTES = 128 << 20

_WRITES_AT_ONCE = 8
# Files are hash-partitioned across tasks. With several tasks per full-size part, few tasks get more than one part.
_BYTES_PER_TASK = PART_BYTES // 8
_NOT_BELOW_ROOT = r"(^|/)\.{0,2}(/|$)"
# Matches prefixes and extensions that would make Spark skip a file as hidden or read plain text as compressed.
_MISLEADING = (
    r"(?i)(?:^|/)(?=[._])|\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)(?=$|\.piece-)"
)


def write_folders(lines: DataFrame, root: str) -> None:
    """Write ``folder, line`` rows as part files in new ``root/folder`` directories, each with a ``_SUCCESS`` marker.

    ``folder`` should have low cardinality. Rows with a ``run_id`` go to partition directories such as ``run_id=17``,
    which may have any cardinality; in that case the input is scanned more than once.
    """
    write = _write_per_run if "run_id" in lines.columns else _write_per_folder
    write(lines, Folder(lines.sparkSession, root))


def write_files(records: DataFrame, root: str, n_bytes: int = 0) -> None:
    """Write ``file_name, position, text`` rows as lines of ``root/file_name``, ordered by position.

    Each file is streamed to its destination by a single task and committed atomically. Existing files are skipped,
    so retrying a failed write completes it. File names that Spark could not read back are escaped.
    Pass the total output size as ``n_bytes`` to scale the number of tasks with the data and keep task size steady.
    """
    folder = Folder(records.sparkSession, root)
    folder.create()
    root_uri = folder.address()

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            name_runs = pc.run_end_encode(batch["file_name"])
            lines = pa.ListArray.from_arrays(
                [0, *name_runs.run_ends.to_pylist()], batch["text"]
            )
            chunks = pc.binary_join(lines, pa.scalar("", batch["text"].type))
            yield from zip(
                name_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            if re.search(_NOT_BELOW_ROOT, name):
                raise ValueError(f"{name!r} is not a plain path below the output root")
            escaped_name = re.sub(
                _MISLEADING, r"\g<0>~", quote(name, safe="/ =+").replace("~", "%7E")
            )
            write_if_absent(
                f"{root_uri}/{escaped_name}", map(itemgetter(1), file_chunks)
            )
            yield pa.record_batch({"file_name": [name]})

    n_tasks = n_bytes // _BYTES_PER_TASK
    shuffle_partitions = int(
        records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = (
        records.repartition(n_tasks, "file_name")
        if n_tasks > shuffle_partitions
        else repartition_across_tasks(records, "file_name")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "position")
    lines = sorted_df.selectExpr("file_name", r"concat(text, '\n') AS text")
    lines.mapInArrow(write_partition, "file_name STRING").write.format("noop").mode(
        "append"
    ).save()


def assign_block_parts(blocks: DataFrame, part_bytes: int | None = None) -> DataFrame:
    """Assign a part number to each ``file_name, block_no, n_bytes`` row and return ``file_name, block_no, part``.

    Part numbers increase from 0 and may have gaps. A part is either a single block or several blocks totaling at
    most ``part_bytes``.
    """
    part_bytes = part_bytes or PART_BYTES
    block_sizes = blocks.selectExpr(
        "file_name", "block_no AS line_no", "n_bytes", "bigint(n_bytes) AS stop"
    )
    part_expr = (
        f"(stop - n_bytes) DIV {part_bytes} + (stop - 1) DIV {part_bytes} AS part"
    )
    return (
        CumulativeColumns(counted=("stop",))
        .down_table(block_sizes)
        .selectExpr("file_name", "line_no AS block_no", part_expr)
    )


def _write_per_folder(lines: DataFrame, root: Folder) -> None:
    """Run one Spark write per folder, without a shuffle."""
    spark = lines.sparkSession
    schema = lines.drop("folder").schema
    staging_dir = Folder(spark, scratch_path(spark, "lines"))
    lines.write.partitionBy("folder").parquet(staging_dir.path)
    partition_dirs = {
        unquote(name.removeprefix("folder=")): name for name in staging_dir.names()
    }
    _validate_new_folders(root, partition_dirs)
    root.create()

    def write_folder(folder: str) -> None:
        spark.read.schema(schema).parquet(
            staging_dir / partition_dirs[folder]
        ).write.text(root / folder, lineSep="\n")

    with ThreadPoolExecutor(_WRITES_AT_ONCE) as pool:
        list(pool.map(write_folder, partition_dirs))


def _write_per_run(lines: DataFrame, root: Folder) -> None:
    """Write all runs' part files directly from the tasks, since Spark's committer would move their folders serially.

    Each run gets one part file per ``PART_BYTES`` in a folder, so large runs are written by many tasks in parallel.
    """
    keys = ["folder", "run_id"]
    line_bytes = F.octet_length("line") + 1
    run_sizes = lines.groupBy(*keys).agg(F.sum(line_bytes).alias("n_bytes"))
    max_run_bytes_by_folder = dict(run_sizes.groupBy("folder").max("n_bytes").collect())
    _validate_new_folders(root, max_run_bytes_by_folder)

    hot_keys = HotKeys(
        run_sizes,
        keys,
        PART_BYTES,
        load=F.col("n_bytes"),
        max_load=max(max_run_bytes_by_folder.values(), default=0),
    )
    file_name = F.format_string(
        "%s/run_id=%s/part-%06d", *keys, hot_keys.part_of("line")
    )
    records = hot_keys.attach(lines).withColumn("file_name", file_name)
    write_files(
        records.selectExpr("file_name", "line AS position", "line AS text"), root.path
    )
    for folder in max_run_bytes_by_folder:
        root.touch(f"{folder}/_SUCCESS")


def _validate_new_folders(root: Folder, folders: Iterable[str]) -> None:
    for folder in folders:
        if re.search(_NOT_BELOW_ROOT, folder):
            raise ValueError(f"{folder!r} is not a plain path below the output root")
        if root.holds(folder):
            raise FileExistsError(f"{root / folder} already exists")
