"""Forward fills and cumulative sums over the lines of each file split, in scan order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def scan_splits(
    batches: Iterator[tuple[pa.Array, ...]],
    fill_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> Iterator[pa.Array]:
    """Forward-fill ``fill_cols`` and compute cumulative sums of ``sum_cols``, resetting at each split.

    Each batch is a tuple of arrays: the split ID of each line, then ``fill_cols``, then ``sum_cols``.
    The result also includes ``is_last``, which flags the last line of each split within a batch.
    """
    names = [*fill_cols, *sum_cols]
    current_split, state = None, {}
    for split_ids, *columns in batches:
        split_ids, parts = split_ids.to_numpy(), []
        for start, end in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            if split_ids[start] != current_split:
                current_split, state = split_ids[start], {
                    **dict.fromkeys(fill_cols),
                    **dict.fromkeys(sum_cols, 0),
                }
            segment = {name: column[start:end] for name, column in zip(names, columns)}
            filled = [
                pc.fill_null_forward(segment[name]).fill_null(state[name])
                for name in fill_cols
            ]
            summed = [
                pc.cumulative_sum(segment[name], start=state[name]) for name in sum_cols
            ]
            is_last = pa.array(np.arange(start, end) == end - 1)
            parts.append(
                pa.StructArray.from_arrays(
                    [*filled, *summed, is_last], [*names, "is_last"]
                )
            )
            state = parts[-1][-1].as_py()
        yield pa.concat_arrays(parts)
