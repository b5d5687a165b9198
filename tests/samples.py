"""Small synthetic datasets with edge cases and skew. The malformed lines are synthetic too."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_RATING_FIELDS = [
    ("user_id", pa.string()),
    ("business_id", pa.string()),
    ("stars", pa.float64()),
]
_RATINGS_SCHEMA = pa.schema([("seq", pa.int64()), *_RATING_FIELDS])
_LINES_SCHEMA = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
_TIMESTAMP_FIELDS = [
    ("rated_at", pa.timestamp("us")),
    ("received_at", pa.timestamp("us")),
]
SCHEMAS = {
    "train_ratings": _RATINGS_SCHEMA,
    "validation_ratings": _RATINGS_SCHEMA,
    "train_lines": _LINES_SCHEMA,
    "validation_lines": _LINES_SCHEMA,
    "pair_lines": _LINES_SCHEMA,
    "rating_feed": pa.schema(
        [("event_id", pa.int64()), *_RATING_FIELDS, *_TIMESTAMP_FIELDS]
    ),
}

# IDs that differ only in case, padding or Unicode normalization, or that sort wrongly in UTF-16.
_EDGE_CASE_SUFFIXES = ["x", "X", "x ", "é", "é", "Ａ", "\U0001f35c", '"q"', "y" * 900]
USERS = (
    [f"u{n}" for n in range(45)]
    + [f"u{suffix}" for suffix in _EDGE_CASE_SUFFIXES]
    + ["", "b1"]
)
BUSINESSES = (
    [f"b{n}" for n in range(30)]
    + [f"b{suffix}" for suffix in _EDGE_CASE_SUFFIXES]
    + [" b1"]
)

_STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 6 + [
    2.5,
    4.5,
    -1.0,
    0.0,
    10.0,
    None,
    math.nan,
    math.inf,
]

MALFORMED_LINES = [
    "",
    "u1",
    "u1,b1",
    "u1;b1;4.0",
    ",b1,4.0",
    "u1,,4.0",
    "u1,b2,",
    "u1,b3,N/A",
    "u1,b3,NaN",
    "u1,b3,inf",
    "u1,b3,1e999",
    "u1,b3,4d",
    "u1,b3,0x4",
    "u1,b3,4.0 stars",
    "u1,b3,\t4",
    "u1,b3,4 ",
    "u1,b3,٤",
]


def make_random_ratings(seed, count):
    """Generate ratings with duplicate pairs, null IDs and invalid stars."""
    choose = random.Random(seed).choice
    return [
        (choose([*USERS, None]), choose([*BUSINESSES, None]), choose(_STARS))
        for _ in range(count)
    ]


def make_train_ratings():
    """Generate ratings with two hot businesses, two hot users, clones and a neighbour chain."""
    choose = random.Random(1).choice
    rows = make_random_ratings(2, 260)
    rows += [(user, "hot", choose(_STARS)) for user in USERS[5:]]
    rows += [(user, "warm", choose(_STARS)) for user in USERS[::2]]
    rows += [(f"tourist{n}", "hot", 4.0) for n in range(70)]
    rows += [(f"tourist{n}", BUSINESSES[n % 40], 2.0) for n in range(55)]
    rows += [("bot", business, choose(_STARS)) for business in ["hot", *BUSINESSES[8:]]]
    rows += [("bot", f"stall{n}", choose(_STARS)) for n in range(130)]
    rows += [(USERS[n % 50], f"stall{n}", choose(_STARS)) for n in range(60)]
    rows += [("critic", f"stall{n}", choose(_STARS)) for n in range(45, 75)]
    rows += [(f"clone{n}", f"b{k}", k + 1.0) for n in range(15) for k in range(3)]
    rows += [(f"u{k}", f"twin{n}", 3.0) for n in range(14) for k in range(2)]
    rows += [
        (f"walker{n + k}", f"row{n * 7 % 12}", 4.0) for n in range(12) for k in range(4)
    ]
    random.Random(3).shuffle(rows)
    return rows


def make_hub_ratings(num_users, num_hubs=12):
    """Generate per-user ratings of up to four adjacent hubs (two patterns) and local businesses."""
    rng, rows = random.Random(8), []
    for user in range(num_users):
        first_hub, pattern = rng.randrange(num_hubs), rng.choice(
            [(1, 3, 5, 4), (5, 4, 1, 1)]
        )
        user_ratings = [
            (f"hub{(first_hub + n) % num_hubs}", pattern[n])
            for n in range(rng.randint(1, 4))
        ]
        user_ratings += [
            (f"b{user // 6 + n}", rng.randint(1, 5)) for n in range(user % 3)
        ]
        rows += [
            (f"u{user}", business, float(stars)) for business, stars in user_ratings
        ]
    return rows


def make_validation_ratings():
    """Generate warm, already rated, cold-start and duplicate pairs, many with hot keys."""
    rows = make_random_ratings(4, 90)
    rows += [
        (user, target, 4.0)
        for user in USERS[:20]
        for target in ("hot", "warm", "twin3")
    ]
    rows += [
        ("bot", business, 2.0) for business in [*BUSINESSES, "hot", "warm", "row3"]
    ]
    rows += [
        (user, f"stall{n}", 3.0) for user in ("bot", "critic") for n in range(0, 130, 9)
    ]
    rows += [(f"stranger{n}", "nowhere", 1.0) for n in range(15)]
    return rows + [("u7", "b9", 5.0)] * 15


def make_feed_events():
    """Generate late, undated, tied and duplicate events, with new users and relisted businesses."""
    rng = random.Random(5)
    rows = make_random_ratings(6, 120) + [
        ("u1", "b1", float(n % 5 + 1)) for n in range(8)
    ]
    rows += [(f"newcomer{n % 4}", BUSINESSES[n], float(n % 5 + 1)) for n in range(10)]
    rows += [(f"u{k}", f"relisted{n}", 3.0) for n in range(4) for k in range(2)]
    rows += [("u9", "twin0", 1.0), ("bot", "b0", 1.0), ("hermit", "cave", 5.0)]
    rows += [(user, "twin1", 2.0) for user in USERS[10:15]]
    events = []
    for index, row in enumerate(rows):
        received_at = datetime(2024, 2, 27) + timedelta(hours=rng.randrange(100))
        delay = rng.choice([0, 0, 1, 24, 25, 300, -5, None])
        rated_at = None if delay is None else received_at - timedelta(hours=delay)
        events.append((2**33 + index * 7 % 1009, *row, rated_at, received_at))
    events += [
        (n, "u2", "b2", float(n), *[datetime(2024, 3, 9)] * 2) for n in (3, 1, 2)
    ]
    return events + rng.sample(events, 20)


def add_sequence_numbers(rows):
    """Prefix rows with increasing, non-consecutive sequence numbers and reverse their order."""
    return [(2**32 + 3 * n, *row) for n, row in enumerate(rows)][::-1]


def make_rating_lines(rows):
    header = "user_id,business_id,stars"
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    edge_cases = [
        "u3,b4, 4.5 ",
        "u3,b5,+.4e1",
        "u3,b6,3.",
        'u3,b7,2,a remark, with "quotes"',
    ]
    return [header, *lines[:20], header, *MALFORMED_LINES, *edge_cases, *lines[20:]]


def make_pair_lines():
    header = "business_id_1,business_id_2,reported_by"
    edge_cases = [
        "",
        "b1",
        "b1,",
        ",b2",
        "b1,b1",
        "hot,hot",
        "b1,nowhere",
        " b1,b1",
        "twin2,twin1",
    ]
    lines = [f"twin1,twin{n},owner" for n in range(2, 6)] + [
        f"hot,{b}" for b in BUSINESSES
    ]
    return [
        header,
        *lines,
        header,
        *edge_cases,
        "row0,row7",
        "stall100,stall101",
        *lines[:2],
    ]


def make_edge_case_tables():
    files = {
        "train_lines": make_rating_lines(make_train_ratings()[::2]),
        "validation_lines": make_rating_lines(make_validation_ratings()),
        "pair_lines": make_pair_lines(),
    }
    return {
        "train_ratings": add_sequence_numbers(make_train_ratings()),
        "validation_ratings": add_sequence_numbers(make_validation_ratings()),
        "rating_feed": make_feed_events(),
        **{name: add_sequence_numbers(zip(lines)) for name, lines in files.items()},
    }


def write_table(path, name, rows):
    records = [dict(zip(SCHEMAS[name].names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[name]), path)


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
