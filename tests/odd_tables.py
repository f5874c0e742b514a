"""Write test data directories of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_LINE_COLUMNS = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
_TABLE_COLUMNS = {
    "ratings": {
        "movie_id": pa.int64(),
        "user_id": pa.int64(),
        "rating": pa.int32(),
        "rated_on": pa.date32(),
        "loaded_at": pa.timestamp("us"),
    },
    "movies": {
        "movie_id": pa.int64(),
        "title": pa.string(),
        "release_year": pa.int32(),
        "genres": pa.list_(pa.string()),
    },
    "rating_blocks": {
        "file_name": pa.string(),
        "block_no": pa.int64(),
        "block_text": pa.string(),
    },
    "raw_lines": _LINE_COLUMNS,
    "basket_lines": _LINE_COLUMNS,
    "candidate_lines": _LINE_COLUMNS,
    "rule_lines": _LINE_COLUMNS,
    "itemset_lines": {"run_id": pa.int64(), **_LINE_COLUMNS},
    "orders": {"o_orderkey": pa.int64(), "o_custkey": pa.int64()},
    "lineitem": {"l_orderkey": pa.int64(), "l_partkey": pa.int64()},
    "part": {"p_partkey": pa.int64(), "p_brand": pa.string()},
    "events": {
        "user_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "event_type": pa.string(),
    },
}

_MAX_INT64 = 2**63 - 1
_INVALID_USER_IDS = ["", "-4", "+4", "4 ", "4\r", "4\u2028", "４", "1" * 19, "user"]
_LINE_SUFFIXES = [
    "",
    ",",
    ",,",
    ",2024-02-29",
    ",2023-02-29",
    ",4",
    ",4,2024-01-05",
    ",04,2024-1-5",
    ",6,0000-01-01",
    ",5,1582-10-10,tv",
    ", 5,2024-01-05 10:00",
]
_HEADERS = [
    "2:",
    "02:",
    " 10:\r",
    "10:",
    "7:",
    "9:",
    "10001:",
    "9" * 18 + ":",
    "9" * 19 + ":",
    ":",
    "m3:",
    "3::",
    "3,4:",
    "3 :",
]


def write_empty_tables(folder):
    """Write every table with its schema and no rows."""
    _write_tables(folder, {})


def write_edge_case_tables(folder):
    """Write every table with nulls, duplicates, ties, extreme IDs, unusual file names and each kind of malformed line."""
    rng = random.Random(7)
    tables = {
        "ratings": _make_ratings(rng),
        "movies": [
            (2, ' "Two", too ', None, ["Drama", " drama ", None, "", " ", "Éclat"]),
            (10, None, 1999, None),
            (-3, "Minus", 2001, []),
            (7, "Seven", 1995, ["war", "DRAMA", "\twar"]),
            (_MAX_INT64, "Last", 2020, ["war"]),
        ],
        "raw_lines": _files(
            {
                name: _make_export_lines(rng, 90)
                for name in ("a b/_rated%20*.txt", "a b/.x=1.gz", "é:+[1]")
            }
        ),
        "rating_blocks": _files(
            {
                name: _make_export_blocks(rng)
                for name in ("one/rated.txt", "one/_unrated", "two#{a,b}")
            }
        ),
        "basket_lines": _files(
            {"users/a": _make_basket_lines(rng), "users/b": _make_basket_lines(rng)}
        ),
        "candidate_lines": _files(
            {
                "join_iteration_2/a": [
                    "10,2",
                    "2,10",
                    " 02,10,2\r",
                    "7,7",
                    "2,7,10",
                    "2,99",
                    "9,10",
                    "",
                    "2,,7",
                    ",2",
                    "2, 7",
                    "2\t7",
                    "２",
                ]
            }
        ),
        "rule_lines": _files({"iteration_2/probabilities/a": _make_rule_lines()}),
        "itemset_lines": [
            (run_id, *row)
            for run_id in (-70_000, 1, 4, 65_536, _MAX_INT64)
            for row in _files({f"run_9/of {run_id}": _make_itemset_lines(rng)})
        ],
        "orders": [
            (order_key, rng.choice([None, *range(7)])) for order_key in range(30)
        ],
        "lineitem": [
            (rng.randrange(33), rng.choice([None, *range(8)])) for _ in range(90)
        ],
        "part": list(enumerate(["b", "B", "b ", None, "é", "b"])),
        "events": [
            (
                rng.choice([None, 1, 2, _MAX_INT64]),
                rng.choice([None, *_make_boundary_timestamps()]),
                rng.choice([None, "view", "View", "\uffee", "😀"]),
            )
            for _ in range(80)
        ],
    }
    _write_tables(folder, tables)


def _make_boundary_timestamps():
    """Return timestamps on and around the boundaries of years, sessions and the 365-day window."""
    latest_ts = datetime(2024, 12, 31, 2, 30)
    boundaries = [
        datetime(2024, 1, 1),
        latest_ts - timedelta(days=365),
        latest_ts - timedelta(minutes=30),
        latest_ts - timedelta(minutes=60),
    ]
    return [
        datetime(1969, 12, 31, 23, 50),
        latest_ts,
        *(
            boundary + timedelta(microseconds=offset)
            for boundary in boundaries
            for offset in (-1, 0, 1)
        ),
    ]


def _make_ratings(rng):
    dates = [
        None,
        date(1969, 12, 28),
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
    ]
    user_ids = [None, -_MAX_INT64, -5, _MAX_INT64, *range(22)]
    movie_ids = [None, -3, 0, 9, _MAX_INT64, *[2, 7, 10] * 3]
    ratings = [
        (
            rng.choice(movie_ids) if index % 12 else 100 + index,
            rng.choice(user_ids),
            rng.choice([None, -1, 0, 6, 1, 2, 3, 4, 5, 5]),
            rng.choice(dates),
            rng.choice(_make_boundary_timestamps()),
        )
        for index in range(190)
    ]
    return [
        *ratings,
        *[ratings[1]] * 90,
        (None, 777, 3, dates[1], _make_boundary_timestamps()[0]),
    ]


def _make_export_lines(rng, n_lines):
    def make_line():
        draw = rng.random()
        if draw < 0.18:
            return rng.choice(_HEADERS)
        if draw < 0.24:
            return rng.choice(["", " ", "\r"])
        user_id = rng.choice(
            _INVALID_USER_IDS
            if draw < 0.36
            else [*map(str, range(9)), "007", "39999", "40000"]
        )
        return (
            rng.choice(["", "", "\t"])
            + user_id
            + rng.choice(_LINE_SUFFIXES)
            + rng.choice(["", "", "\r"])
        )

    return [make_line() for _ in range(n_lines)]


def _make_export_blocks(rng):
    random_blocks = [
        "\n".join([rng.choice(_HEADERS[:7]), *filter(None, _make_export_lines(rng, 9))])
        for _ in range(7)
    ]
    return [
        "",
        *random_blocks,
        "\n2:\n5",
        "",
        "",
        "6,2024-01-01",
        "7:",
        "7:\n\r\n8\n",
        "\n",
        " ",
        "x:\n3\n9:\n3",
    ]


def _make_basket_lines(rng):
    valid_lines = [
        f"{rng.randrange(12):02d}\t{','.join(rng.choices(['2', '02', '7', '9', '10', '11'], k=3))}"
        for _ in range(9)
    ]
    return [
        *valid_lines,
        valid_lines[0],
        " 40\t10,2 \r",
        "",
        "5",
        "5\t",
        "\t5",
        "5\t2,",
        "5\t2\t7",
        "5 2",
        "x\t2",
        "5\t2," + "1" * 19,
    ]


def _make_itemset_lines(rng):
    itemsets = [
        "2",
        "7",
        "9",
        "10",
        "2,7",
        "7,02",
        "2,10",
        "7,10",
        "9,10",
        "10,7,2",
        "2,2",
        "7,9,10,11",
    ]
    supports = ["0.5", "0.25", "1.0", "9.5E-4", "0.05E1", "00.30"]
    valid_lines = [
        f"{itemset}\t{rng.choice(supports)}" for itemset in rng.sample(itemsets, 9)
    ]
    return [
        *valid_lines,
        "",
        *(
            f"3\t{invalid_support}"
            for invalid_support in (
                "",
                "NaN",
                "0.0",
                "1.5",
                "1",
                ".5",
                "5e-1",
                "1.0E400",
                "1.0E-400",
                "0.5\t0.5",
                "0.5d",
            )
        ),
    ]


def _make_rule_lines():
    valid_lines = [
        "[2] -> 7\t0.8",
        "[02] -> 7\t0.7",
        "[7] -> 2\t0.9",
        "[10, 7, 7] -> 9\t0.9\r",
        "[9] -> 55\t1.0",
        "[55, 2] -> 56\t8.5E-1",
    ]
    tied_lines = ["[2] -> 9\t0.9", "[10] -> 0\t0.79", "[404] -> 2\t0.9"]
    malformed_lines = [
        "[2, 7] -> 7\t0.9",
        "[] -> 7\t0.9",
        "[2,10] -> 8\t0.9",
        "[2] → 8\t0.9",
        "[2] -> 8",
        "[2] -> 8\t1.1",
        "[2] -> 3] -> 8\t0.9",
        "",
    ]
    return [*valid_lines, *tied_lines, *malformed_lines]


def _files(records_by_file):
    return [
        (name, number, text)
        for name, records in records_by_file.items()
        for number, text in enumerate(records, 1)
    ][::-1]


def _write_tables(folder, tables):
    for name, columns in _TABLE_COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{folder}/{name}.parquet",
        )
