"""Small input tables with many edge cases. All data is synthetic, including the deliberately malformed records."""

import json
import random
from datetime import datetime, timedelta

from tests.building import listing, post, quote, make_quote_body, make_response, thread

ROW_COUNTS_BY_SYMBOL = {
    "ZQVA": 330,
    "KWOJ": 150,
    "VXUQ/W": 90,
    "0093107": 70,
    "JYQO": 60,
    "FLAT": 50,
    "A=B %": 30,
    "": 15,
    "TINY": 8,
}
TICKERS = ["ZQVA", "KWOJ", "JYQO", "FLAT", "NEWA", "NEWB", "NEWC", "YOLO", "SKIP"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>$ZQVA</html>",
    "[]",
    "{}",
    '{"error": 429}',
    '{"data": {"children": [{"data"',
    "7",
]

_START = datetime(2025, 3, 7)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    listings, threads = _generate_forum_pages(rng)
    return {
        "stock_quotes": _generate_quotes(rng),
        "legacy_quotes": [
            {
                "quote_id": index,
                "symbol": "ZQVA",
                "quoted_ns": nanos,
                "volume": 0,
                "processed_ns": nanos or None,
            }
            for index, nanos in enumerate(
                [0, 999, 1999, -1, -1000, -1001, 1739577599999999962, 2**63 - 1]
            )
        ],
        "quote_responses": _generate_responses(rng),
        "forum_listings": listings,
        "forum_threads": threads,
        "watchlist": [
            (9, "ZQVA"),
            (2, "0093107"),
            (3, "ZQVA"),
            (4, "NEVER"),
            (7, "TINY"),
            (8, "FLAT"),
            (11, "kwoj"),
        ],
        "ignore_list": [(1, "SKIP"), (2, "newa"), (5, "SKIP")],
        "list_edits": _generate_list_edits(rng),
        "stop_words": [("YOLO",), ("A",)],
        "signal_settings": _build_profiles(),
    }


def _generate_quotes(rng: random.Random) -> list[dict]:
    rows = []
    for symbol, row_count in ROW_COUNTS_BY_SYMBOL.items():
        # Half-hour steps produce duplicate timestamps and cover the evening check and the daylight saving time gap.
        timestamps = sorted(
            _START + timedelta(minutes=30 * rng.randrange(22 * 48))
            for _ in range(row_count)
        )
        if symbol == "ZQVA":
            timestamps += [datetime(2025, 3, 9, 2, 30)] * 60
        price = rng.uniform(5, 60)
        for index, quoted_at in enumerate(timestamps):
            price = (
                10.1 if symbol == "FLAT" else round(price * rng.uniform(0.97, 1.033), 2)
            )
            is_missing = rng.random() < 0.06 or (symbol == "KWOJ" and 50 <= index < 95)
            fields = {
                "volume": rng.choice([0, 5_000_000_000, rng.randrange(10**6)]),
                "high": rng.choice([None, 0.0, price + 1, price + 2]),
                "low": rng.choice([None, 0.0, price - 1, price + 0.5]),
                "previous_close": rng.choice(
                    [None, 0.0, price, round(price * rng.uniform(0.7, 1.4), 2)]
                ),
                "writer_version": rng.choice([None, "1.0.0"]),
                "processed_at": quoted_at
                + timedelta(days=rng.choice([0, 0, 0, 0, 3, 15])),
            }
            rows.append(
                quote(0, symbol, quoted_at, None if is_missing else price, **fields)
            )
    rng.shuffle(rows)
    return [{**row, "quote_id": index - 100} for index, row in enumerate(rows)]


def _generate_responses(rng: random.Random) -> list[dict]:
    edge_case_bodies = [
        *MALFORMED_BODIES,
        make_quote_body() + " trailing",
        '{"Note": "wait", "Error Message": null}',
        '{"Note": null, "Global Quote": {"05. price": "1"}}',
        '{"Global Quote": []}',
        '{"Global Quote": {"other": 1}}',
        *(
            make_quote_body(price=text)
            for text in [
                None,
                "",
                "NaN",
                "1e999",
                "1,204.5",
                " 12.5 ",
                "+.5e1",
                "1f",
                "-3",
                ...,
            ]
        ),
        *(
            make_quote_body(volume=text)
            for text in ["1.5", "1e3", "-1", "+7", str(2**63), ...]
        ),
        make_quote_body(previous_close="0"),
    ]
    valid_bodies = [
        make_quote_body(price=f"{rng.uniform(90, 220):.4f}") for _ in range(40)
    ]
    rows = []
    for index, body in enumerate(edge_case_bodies + valid_bodies):
        fetched_at = rng.choice(
            [
                datetime(2025, 3, 9, 2, 30),
                datetime(2025, 3, 31, 23, rng.randrange(60), 0, 123456),
            ]
        )
        timestamps = {
            "fetched_at": fetched_at,
            "landed_at": fetched_at + timedelta(hours=rng.choice([0, 0, 30])),
        }
        symbol = rng.choice(["ZQVA", "KWOJ", "NEWA", "TINY", "KWOJ B"])
        rows.append(
            make_response(index, body, symbol, run_id=f"run-{index // 7}", **timestamps)
        )
    return rows + rng.sample(rows, 15)


def _text(rng: random.Random) -> str:
    templates = [
        "{}",
        "{}",
        "${}",
        "${}",
        "(${})",
        "{}.B",
        "x${}",
        "{}2",
        "_{}_",
        "{}\n",
    ]
    templates += ["é{}", "買{}", "𝐀{}", "🚀{}", "${}é"]
    words = [
        rng.choice(templates).format(rng.choice(TICKERS))
        for _ in range(rng.randrange(4))
    ]
    return " ".join(
        words
        + rng.sample(
            ["$A", "$F", "F", "TOOLONG", "$kwoj", "WOW", "the", "a", "ok", "up"], 1
        )
    )


def _random_clock_skew(rng: random.Random) -> timedelta:
    return timedelta(
        days=rng.choice([0] * 6 + [1]), microseconds=rng.choice([0, 250_000])
    )


def _generate_forum_pages(rng: random.Random) -> tuple[list[dict], list[dict]]:
    scan_times = [
        datetime(2025, 3, day, hour)
        for day in (8, 9, 12, 13, 14, 18)
        for hour in (4, 22)
    ]
    created_at_by_id = {
        f"p{i}": rng.choice(scan_times) - timedelta(hours=rng.choice([-1, 1.5, 4, 24]))
        for i in range(50)
    }
    listings, threads = [], []
    for scan_at in scan_times:
        for community in ("quillpit", "marrowfund", "elsewhere"):
            recent_ids = [
                post_id
                for post_id, ts in created_at_by_id.items()
                if -1 <= (scan_at - ts) / timedelta(hours=1) <= 36
            ]
            for _ in range(2):
                fetch_metadata = {
                    "community": community,
                    "fetched_at": scan_at + timedelta(minutes=rng.randrange(2)),
                }
                post_ids = rng.choices(recent_ids, k=4) if recent_ids else []
                posts = [
                    post(
                        post_id,
                        _text(rng),
                        _text(rng),
                        created_at_by_id[post_id] - _random_clock_skew(rng),
                    )
                    for post_id in post_ids
                ]
                posts += [
                    {"id": None, "created_utc": 1},
                    {"id": "timeless", "title": "$ZQVA"},
                ]
                listings.append(
                    listing(len(listings), posts, scan_at, **fetch_metadata)
                )
                if rng.random() < 0.1 or scan_at == datetime(2025, 3, 13, 22):
                    listings[-1]["body"] = rng.choice(MALFORMED_BODIES)
                for post_id in [*post_ids[:3], "unlisted"]:
                    comments = [
                        _text(rng) if rng.random() < 0.9 else None
                        for _ in range(rng.choice([0, 1, 2, 24]))
                    ]
                    threads.append(
                        thread(
                            len(threads), post_id, comments, scan_at, **fetch_metadata
                        )
                    )
                    if rng.random() < 0.15:
                        threads[-1]["body"] = rng.choice(MALFORMED_BODIES)
    return listings + rng.sample(listings, 10), threads + rng.sample(threads, 10)


def _generate_list_edits(rng: random.Random) -> list[tuple]:
    raw_symbols = ["ZQVA"] * 6 + [
        " zqva\t",
        "\u00a0kwoj\u2003",
        "KWOJ",
        "é",
        "SKIP",
        "newa",
        "JYQO",
        "",
        " ",
        None,
    ]
    rows = [
        (
            edit_id,
            rng.choice(["watchlist"] * 6 + ["ignore", "other"]),
            _START + timedelta(hours=6 * rng.randrange(80)),
            rng.choice(raw_symbols),
            rng.choice(["add"] * 5 + ["remove"] * 4 + ["rename"]),
        )
        for edit_id in range(220)
    ]
    return rows + rng.sample(rows, 20)


def _build_profiles() -> list[tuple]:
    def make_settings(enabled, **rules) -> str:
        return json.dumps({"buy_signals": {"enabled": enabled, "rules": rules}})

    on = {"enabled": True}
    return [
        (
            "all",
            make_settings(
                True,
                golden_cross=on,
                momentum_surge=on,
                oversold_bounce=on,
                low_vol_uptrend=on,
                other=on,
            ),
        ),
        (
            "loose",
            make_settings(
                True,
                momentum_surge={**on, "min_momentum_pct": -50},
                golden_cross={"enabled": "true"},
            ),
        ),
        (
            "zero",
            make_settings(
                True,
                low_vol_uptrend={
                    **on,
                    "min_momentum_pct": 0,
                    "max_volatility_7d_pct": None,
                },
            ),
        ),
        (
            "quoted",
            make_settings("true", momentum_surge={**on, "min_momentum_pct": -50}),
        ),
        (
            "cut",
            make_settings(True, momentum_surge={**on, "min_momentum_pct": -50})[:-1],
        ),
        ("lost", None),
    ]
