"""Small synthetic test tables with known structure and edge-case rows."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyway.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at

# WIDE sorts before ASTRAL in UTF-8 byte order, but after it in UTF-16 order.
WIDE = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
ASTRAL = "\N{MATHEMATICAL FRAKTUR SMALL Z}"

EDGE_CASE_TEXT = [
    None,
    "",
    "   ",
    " a  b ",
    " a  b ",
    "a\tb a\N{NO-BREAK SPACE}b A, a. a",
    f"{WIDE} {ASTRAL} caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}",
    "x" * 3000,
]

EDGE_CASE_RATING_LINES = [
    "",
    "U1::M1",
    "U1::M1::::",
    "U1::M1::::17",
    "U1,M1,4",
    "user::movie::rating::time",
    "U1::M2::3.5::1719792000",
    "U1::M2::3,5",
    "U1::M2:: 4",
    "U1::M2::2147483648",
    "U1::M2::\N{ARABIC-INDIC DIGIT FOUR}",
    "U1::M2::4\N{LINE SEPARATOR}",
    "U1::M2::+4::1719792000",
    "U1::M2::04::1719792000",
    "U1:::M3::-1::unknown::extra",
    "U1::M50::1::5",
    "U2::M50::2::9999999999",
    "U3::M50::2::99999999999",
    " U1::M1::5",
    " U1::(M2)::5",
    "::::3",
    "::::3",
    f"::M{ASTRAL}::2",
    f"::M{WIDE}::1",
]

EDGE_CASE_STAGED_LINES = [
    "M1,M2::\t(U1, 3, 4)",
    "M1,M2::\t(U1, 3, 4)",
    "M1,M2::  U2 ,\t 4.5 , n/a , 0::more",
    "M1,M2::\t(, , )",
    " M1,M2::\t((U3), 1, 2)",
    "a\t[(b::\t(U4, 1, 2)",
    "M1,M2::\t(U5, 1,,)",
    "M1,M2::\t(U5, 1, ",
    "M1,M2::",
    "M1,M2:\t(U6, 1, 2)",
    "",
]

EDGE_CASE_GRAPH_EDGES = [
    (None, "N1", 1),
    ("N1", None, 1),
    ("N1", "only-with-null", None),
    ("N0", "N0", -5),
    ("loop", "loop", 1),
    ("N0", "N10", 2),
    ("N0", "N10", 2),
    ("N0", "N10", 9),
    ("N10", "behind-N10", 1),
    ("N0", WIDE, 1),
    ("N0", ASTRAL, 1),
    (WIDE, "X-Y", 1),
    (ASTRAL, "X-Y", 1),
    ("X-Y", "Y", 0),
    ("Y", "X-Y", 0),
    ("Y", "", -3),
    ("N0", "far", 2_000_000_000),
    ("far", "farther", 2_000_000_000),
    ("entry", "N0", 4),
    ("bad1", "bad2", 1),
    ("bad2", "bad1", -2),
    ("bad2", "bad3", 50),
    ("bad3", "bad1", 50),
    ("bad3", "even1", 1),
    ("even1", "even2", -7),
    ("even2", "even1", 7),
]

EDGE_CASE_GRAPH_LINES = [
    "",
    "a,b",
    "a,b,,",
    "a,b,,x",
    "a,b,7.5",
    "a,b,7 ",
    '"N0",b,+7',
    "N0,,007,more",
]

APPROVED_OUTPUTS = {
    "same": ["A,1,S-A", "B,2,S-A-B", "C,-1,"],
    "shuffled": ["A,1,S-A", "B,1,S-B"],
    "grown": ["A,1,S-A"],
    "gone": ["A,1,S-A", "A,1,S-A", ""],
    "a b+c%/d": ["A,1,S-A", "B,02,S-B", "C,3,S-C", "D,4,S-D", "E,-1,", "F,5,S-F"],
}
RERUN_OUTPUTS = {
    "same": APPROVED_OUTPUTS["same"],
    "shuffled": ["B,1,S-B", "A,1,S-A"],
    "grown": ["A,1,S-A", "A,1,S-A", "B,2,S-B"],
    "new": ["A,1", "A,+1,S-A", "A,1,S-A,", "", "B,3,", "C,4,S-X", "D,-1,S-D"],
    "a b+c%/d": ["A,9,S-A", "B,2,S-B", "C,3,S-A-C", "D,-1,", "E,7,S-E", "A,1,S-A"],
}


def _make_text_lines(rng: Random) -> list[tuple]:
    """Generate lines for 120 files across 8 topics, each with 12 topic-specific words."""
    lines = [("odd.txt", line) for line in EDGE_CASE_TEXT] + [("blank.txt", " ")]
    for file_index in range(120):
        words = [f"t{file_index % 8}w{n}" for n in range(12)] + ["the", "the", "of"]
        lines += [
            (f"f{file_index}.txt", " ".join(rng.choices(words, k=12))) for _ in range(2)
        ]
    timestamps = [None, at(1), at(1, 23, 59, 59), at(2), at(9, 12)]
    return [
        (3 * n, name, rng.choice(timestamps), line)
        for n, (name, line) in enumerate(lines)
    ]


def _make_movie_ratings(rng: Random) -> list[tuple]:
    """Generate ratings for 90 users with varying bias in 3 clusters; half of them also rate M50."""
    ratings = []
    for user in range(90):
        movies = [
            f"M{12 * (user % 3) + n}" for n in rng.sample(range(12), rng.randint(3, 8))
        ]
        movies += ["M50"] * (user % 2)
        rng.shuffle(movies)
        ratings += [
            (f"U{user}", movie, 1 + user % 4 + rng.randint(0, 1)) for movie in movies
        ]
    ratings += [
        (user_id, f"M{n}", 3)
        for user_id, n_movies in (("twin", 11), ("", 14))
        for n in range(n_movies)
    ]
    ratings += [
        ("U1", "M50", 5),
        ("U1", "M50", None),
        ("U1", f"M{WIDE}", -1),
        ("U1", f"M{ASTRAL}", 10),
        ("U1", "", 0),
        ("U3", "", 0),
        ("loner", "unshared", 4),
        ("silent", "unscored", None),
        (None, "M1", 3),
        ("U2", None, 3),
    ]
    rows = []
    for rating_id, rating in enumerate(ratings):
        rated_at = at(1) + timedelta(minutes=30 * rng.randint(-6, 6))
        received_at = rated_at + timedelta(hours=rng.choice([-1, 0, 0, 0, 1, 24, 25]))
        rows.append(
            (rating_id, *rating, rated_at if rating_id % 40 else None, received_at)
        )
    return rows + rows[::50] + rows[:1]


def _make_region_edges(rng: Random) -> list[tuple]:
    """Generate edges for four dense regions of six vertices each, connected in a ring."""
    edges = []
    for offset in (0, 10, 20, 30):
        edges.append((f"N{offset + 1}", f"N{(offset + 12) % 40}", rng.randint(5, 9)))
        for src in range(6):
            for dst in (src + 1, src + 2, src + 4):
                edges.append(
                    (f"N{offset + src}", f"N{offset + dst % 6}", rng.randint(1, 3))
                )
    return edges


def _make_edge_changes() -> list[tuple]:
    changes = [
        ("N0", "N10", "remove", None, at(3)),
        ("N0", "N10", "set", 1, at(2)),
        ("N0", "N1", "set", 40, at(2)),
        ("N0", "N1", "set", 30, at(2)),
        ("N0", "far", "remove", 5, at(2)),
        ("N10", "behind-N10", "remove", None, at(2)),
        ("N2", "N33", "set", -1, at(2)),
        ("N33", "new", "set", 0, at(2)),
        ("self", "self", "set", -1, at(2)),
        ("no", "link", "remove", None, at(2)),
        ("N0", "N2", "SET", 1, at(2)),
        ("N0", "N2", None, 1, at(2)),
        ("N0", "N2", "set", None, at(2)),
        ("N0", "N2", "remove", None, None),
        (None, "N2", "set", 1, at(2)),
    ]
    rows = [(change_id, *change) for change_id, change in enumerate(changes)]
    return rows + rows[:2]


def _make_route_requests(rng: Random) -> list[tuple]:
    nodes = [f"N{offset + n}" for offset in (0, 10, 20, 30) for n in range(6)]
    requests = [(*rng.sample(nodes, 2), rng.randint(1, 25)) for _ in range(40)]
    requests += [("N0", "N10", budget) for budget in (2, 2, 1, 0, -1, None)]
    requests += [
        ("N0", "Y", 2),
        ("X-Y", "Y", 0),
        ("N0", "farther", 2**63 - 1),
        ("N0", "bad1", 99),
    ]
    requests += [
        ("loop", "loop", 0),
        ("N1", "N1", 5),
        ("?", "?", 5),
        (None, "N1", 5),
        ("N1", None, 5),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_line_records(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (name, line) for name, content in lines_by_file.items() for line in content
    ]
    return [(7 * index - 20, *line) for index, line in enumerate(lines)]


def write_edge_case_tables(output_dir: Path) -> Path:
    """Write all tables as Parquet, with their rows in random order."""
    rng = Random(7)
    edges = _make_region_edges(rng) + EDGE_CASE_GRAPH_EDGES
    edge_lines = [",".join(map(str, edge)) for edge in edges] + EDGE_CASE_GRAPH_LINES
    texts = [
        "a b\r\n\r\n a\rb \n",
        "a b\r\n\r\n a\rb \n",
        "\n",
        "\n\r",
        *EDGE_CASE_TEXT,
    ]
    tables = {
        "text_lines": _make_text_lines(rng),
        "documents": [
            (n, text, ["en", None, ""][n % 3]) for n, text in enumerate(texts)
        ],
        "rating_lines": _make_line_records({"feed.txt": EDGE_CASE_RATING_LINES}),
        "staged_pair_lines": _make_line_records({"pairs.txt": EDGE_CASE_STAGED_LINES}),
        "edge_lines": _make_line_records({"edges.txt": edge_lines}),
        "baseline_lines": _make_line_records(APPROVED_OUTPUTS),
        "rerun_lines": _make_line_records(RERUN_OUTPUTS),
        "movie_ratings": _make_movie_ratings(rng),
        "graph_edges": edges,
        "edge_changes": _make_edge_changes(),
        "route_requests": _make_route_requests(rng),
        "route_sources": list(
            enumerate(["N0", "N20", "N20", "Y", "X-Y", "loop", "unknown", None])
        ),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(shuffled, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return output_dir


def write_skewed_ratings(output_dir: Path, n_crawlers: int) -> Path:
    """Write ratings skewed by crawlers: the first two rate all 300 movies, any others a subset."""
    rng = Random(7)
    crawler_ratings = [
        (
            10_000 * (crawler + 1) + n,
            f"crawler{crawler}",
            f"M{n}",
            (n + crawler) % 5,
            at(1),
            at(1),
        )
        for crawler in range(n_crawlers)
        for n in range(0, 300, max(crawler, 1))
    ]
    table = make_arrow_table(
        _make_movie_ratings(rng) + crawler_ratings, SCHEMAS["movie_ratings"]
    )
    pq.write_table(table, output_dir / "movie_ratings.parquet")
    return output_dir


def write_empty_tables(output_dir: Path) -> Path:
    """Write an empty Parquet file for each table schema."""
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), output_dir / f"{name}.parquet")
    return output_dir
