"""Small input tables of edge-case values. All rows, including the malformed ones, are synthetic."""

import json
import random

from starloom import schemas
from tests.helpers import (
    SECONDS_PER_DAY,
    NEW_YEAR_2018,
    delivery,
    make_df,
    make_response,
)

PRODUCTS = (
    ["HOT0000001"] * 8
    + ["0000000012"] * 3
    + ["B000000001", "b000000001", " B000000001", "", "null", None]
)
PRODUCTS += ['a,"b"', "two\r\nlines", "#hash", "ñ😀", "ｚ", "back\\slash"]
REVIEWERS = (
    ["busy"] * 8 + [f"u{i}" for i in range(14)] + ["", " u1", "U1", "null", None, None]
)
RATINGS = [5.0] * 8 + [
    4.0,
    4.0,
    3.0,
    2.0,
    1.0,
    1.0,
    1.0,
    4.5,
    2.5,
    0.0,
    -1.0,
    10.0,
    None,
]
TIMES = [
    None,
    0,
    -1,
    951_782_400,
    1_538_352_000 - 7 * SECONDS_PER_DAY,
    1_538_352_000,
    NEW_YEAR_2018 - 1,
    NEW_YEAR_2018,
]
TIMES += [
    NEW_YEAR_2018 - days * SECONDS_PER_DAY for days in (30, 31, 89, 90, 400, 400, 400)
]
VOTES = [
    None,
    None,
    "4",
    "5",
    "12",
    "1,234",
    " 7 ",
    "+6",
    "5.7",
    "5.",
    "1e2",
    "n/a",
    "-3",
    "3000000000",
    "",
    "8\n",
]
HELPFUL = [None, [], [1], [0, 0], [2, 3], [3, 2], [None, 2], [1, 2, 3], [-1, 4]]
TEXT_TOKENS = [
    "Great",
    "GAME",
    "not",
    "good",
    "well-made",
    "dañado",
    "null",
    "awful!",
    "a",
    "PS4",
    "限定版",
    "😀",
    "x" * 60,
]
SEPARATORS = [" "] * 6 + [
    "  ",
    "\t",
    "\n",
    "\x0b",
    "\x0c",
    "\r\n",
    "\xa0",
    "\u3000",
    ".",
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "17",
    '"done"',
    '[{"asin": "LISTED", "overall": 5}]',
    '{"asin": "CUT", "overall": 5',
    '{"asin": "TRAILED", "overall": 5} x',
    '{"asin": "TWO", "overall": 5}{"asin": "TWO", "overall": 5}',
    "{'asin': 'QUOTES', 'overall': 5}",
    "{}",
    '{"ASIN": "CASE", "overall": 5}',
    '{"asin": "QUOTED", "overall": "5"}',
    '  {"asin": 12, "overall": 4, "vote": 12, "unixReviewTime": "2018-01-01", "verified": "yes", "unset": null}  ',
    '{"asin": "MIXED", "helpful": [1, "2"], "overall": 3, "unixReviewTime": 1.5, "style": {"overall": 1}}',
]
RESPONSE_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"result": {"detail": {"title": "Cut',
    '{"result": {"detail": {"title": "Trailed"}}} x',
    "null",
    "[1]",
    "{}",
    '{"result": null}',
    '{"result": []}',
    '{"result": {}}',
    *(
        json.dumps({"result": {"detail": detail}})
        for detail in (None, {}, [], "", 0, False, "{}", [1], {"brand": "X"})
    ),
    *(
        json.dumps(
            {
                "result": {
                    "detail": {"title": title, "title_excluding_variant_name": fallback}
                }
            }
        )
        for title in (' Añejo "Uncut"\n', "null", "0", "", None, 0, 7, [], ["x"])
        for fallback in ("Plain", "", 3)
    ),
]


def make_edge_case_review(rng):
    text = "".join(
        rng.choice(TEXT_TOKENS) + rng.choice(SEPARATORS)
        for _ in range(rng.choice([0, 1, 4, 20, 70]))
    )
    return {
        "asin": rng.choice(PRODUCTS),
        "reviewerID": rng.choice(REVIEWERS),
        "overall": rng.choice(RATINGS),
        "reviewText": rng.choice([text] * 6 + [None]),
        "summary": rng.choice([None, "", "Fine", "fine "]),
        "unixReviewTime": rng.choice(TIMES),
        "verified": rng.choice([True, True, False, None]),
        "vote": rng.choice(VOTES),
        "helpful": rng.choice(HELPFUL),
    }


def make_edge_case_records(seed=5):
    rng = random.Random(seed)
    reviews = [make_edge_case_review(rng) for _ in range(500)]
    lines = [
        json.dumps(make_edge_case_review(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(300)
    ] + MALFORMED_LINES * 2
    feed = [
        delivery(i, hours=rng.choice([0, 1, 6, 24, 800, 1600]))
        | make_edge_case_review(rng)
        for i in range(300)
    ]
    feed += [delivery(1_000 + i, "SURGING", 1, hours=5 + i) for i in range(7)]
    asins = sorted({asin for asin in PRODUCTS if asin is not None})
    responses = [
        make_response(i, rng.choice(asins[1:]), body, hours=rng.randrange(3))
        for i, body in enumerate(RESPONSE_BODIES)
    ]
    responses += [
        make_response(100 + i, rng.choice(asins), RESPONSE_BODIES[-1], status, error)
        for i, (status, error) in enumerate(
            [(404, None), (None, "connection"), (200, "other"), (None, None)]
        )
    ]
    cache_entries = [
        (' Pádded,\n"Name" ', "success"),
        ("N/A - Título no encontrado", "success"),
        ("N/A - Error 500", "http_error_500"),
    ]
    return {
        "reviews": reviews + rng.sample(reviews, 60),
        "review_lines": [
            {"line_id": line_id, "file_name": f"export-{line_id % 3}", "raw_line": line}
            for line_id, line in enumerate(lines)
        ],
        "review_feed": feed + rng.sample(feed, 80),
        "product_responses": responses,
        "product_names": [
            {
                "asin": asin,
                "product_name": name,
                "url": f"https://old.example/{asin}",
                "status": status,
            }
            for asin, (name, status) in zip(asins[::2], cache_entries * 3)
        ],
        "product_catalog": [
            {
                "asin": asin,
                "title": rng.choice([None, "Title"]),
                "platform": rng.choice(["PC", "PC", "pc ", "", None]),
            }
            for asin in asins[:-2]
        ],
    }


def write_tables(spark, directory, records):
    for table, schema in schemas.TABLES.items():
        make_df(spark, schema, records.get(table, [])).coalesce(2).write.parquet(
            f"{directory}/{table}.parquet"
        )
    return str(directory)
