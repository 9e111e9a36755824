"""Small edge-case datasets for tests. All text is synthetic and deliberately malformed."""

from __future__ import annotations

import json
import random
import re
from datetime import date, timedelta

from tests.support import order, make_order_text, utc

EDGE_CASE_RECORDS = [
    make_order_text(),
    make_order_text(ordered="Jan 5, 2024"),
    make_order_text(ordered="2024-01-05", shipped="9 January 2024"),
    make_order_text(ordered="2024-02-30"),
    make_order_text().replace("On ", "Dated "),
    make_order_text(ordered="february 29, 2024", shipped="MARCH 01, 2024"),
    make_order_text(ordered="February 30, 2024"),
    make_order_text(ordered="October 10, 1582", shipped="December 31, 9999"),
    make_order_text(shipped="Januray 9, 2024"),
    make_order_text(shipped="January 1, 2024"),
    make_order_text(place="São Vento, Norland"),
    make_order_text(place="St. Aldwick, Norland"),
    make_order_text(place="Aldwick , Upper Province, Norland"),
    make_order_text(vehicle="an orange Vexa T3"),
    make_order_text(vehicle="a dark blue Škora CX-5"),
    make_order_text(checks="Inventory Verification"),
    make_order_text(transport="dispatch via Sea-Freight"),
    make_order_text(transport="transfer by air cargo"),
    make_order_text(transport="dispatch via rail on Monday. Then dispatch via truck"),
    make_order_text(delay="1 day"),
    make_order_text(delay="007 days"),
    make_order_text(delay="0 days, or a delay of 00 days"),
    make_order_text(delay="2147483647 days"),
    make_order_text(delay="2147483648 days"),
    make_order_text(delay="٣ days"),
    make_order_text(rating="a rating of 3.5 out of 5"),
    make_order_text(rating="6 out of 9 checks and a rating of 4 out of 5"),
    make_order_text(closing="Final Release. 8. ")
    + make_order_text(ordered="May 3, 2023"),
    "header "
    + make_order_text(closing="final\u00a0release. ")
    + make_order_text(closing="final release.")
    + make_order_text(),
    "3.5 litres at the semifinal release.",
    "an order form for ÉCOLE 12b, with a delay of",
]

EDGE_CASE_REPLIES = [
    None,
    "",
    "Sorry, no.",
    "```sql\nSELECT city, COUNT(*) FROM silver.car_orders_clean\nGROUP BY 1;\n```\u00a0\x1f\u2028\n",
    "```SQL\nselect  CITY, count(*) from silver.car_orders_clean group by 2 ; ;\n```",
    "A selection of silver.car_orders_clean",
    "ſelect 1 from silver.car_orders_clean",
    "sel```ect max_rating, éRating FROM silver.car_orders_clean WHERE city = 'L''Île 7' AND x1 = 1.50",
    "``````sqlSELECT\u200b",
    "WITH x AS (SELECT rating FROM silver.car_orders_clean) SELECT * FROM x",
    "SELECT * FROM finance.invoices -- not silver.car_orders_clean",
    "SELECT 'silver.car_orders_clean; --' FROM B.b JOIN a.a.a /* from c.c\n */ éjoin\va.z",
    "SELECT 1 FROM silver.car_orders_clean; DROP TABLE x",
    "SELECT 1 FROM/**/SILVER.car_orders_clean; -- silver.car_orders_clean",
    "SELECT ' FROM silver.car_orders_clean /* ; x",
    "SELECT city FROM silver.car_orders_clean_backup",
    "SELECT * FROM gold.brand_performance",
]


def chat_body(content) -> str:
    return json.dumps({"choices": [{"message": {"content": content}}]})


EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "<html>502</html>",
    '{"error": {"message": "busy"}}',
    '{"choices": []}',
    '{"choices": [null, {"message": {"content": "second"}}]}',
    '{"choices": [{"message": {"content": "first"}}, 5]}',
    '{"choices": {"message": {"content": "no list"}}}',
    '{"id": 1, "id": 2, "choices": [{"message": {"content": "repeated name"}}]}',
    *map(
        chat_body, ["", ' a\n"b" \\ é 😀 ', "null", None, 5, True, ["a"], {"text": "a"}]
    ),
    chat_body("upper").replace("choices", "Choices"),
    chat_body("quotes").replace('"', "'"),
    chat_body("cut")[:-1],
    *[
        chat_body("trailing") + suffix
        for suffix in (" x", "}", "]", ', "more": 1', ", {}", "]}", chat_body("twice"))
    ],
    f"[{chat_body('listed')}]",
    f"\n {chat_body('padded')} \n",
]


def wrap_randomly(text: str, rng: random.Random) -> list[str | None]:
    """Split text into lines at random spaces, often within "final release", inserting blank and null lines."""
    separators = [" "] * 9 + [
        "  ",
        "\t",
        " \f\v",
        "\n",
        "\n",
        "\n\n",
        "\n \t\n",
        "\nNULL\n",
    ]

    def choose_separator(match: re.Match) -> str:
        return rng.choice(
            separators[8:] if text[: match.start()].endswith("final") else separators
        )

    wrapped = re.sub(" ", choose_separator, text)
    return [None if line == "NULL" else line for line in wrapped.split("\n")]


def _generate_feed(rng: random.Random) -> dict[str, list]:
    prefixes = ["1. ", "2. ", "2.", "7. ", "", "1. ", "0000000002. ", "999999999. "]
    long_text = " ".join(
        rng.choice(prefixes) + rng.choice(EDGE_CASE_RECORDS) for _ in range(150)
    )
    sample_lines = wrap_randomly(
        "1. " + make_order_text() + " 2. " + make_order_text(place="Brume, Norland"),
        rng,
    )
    files = {
        0: wrap_randomly(long_text, rng),
        -(2**63): ["release.", *sample_lines, "half final"],
        2**63 - 1: [" ".join(EDGE_CASE_RECORDS), "12."],
        5: sample_lines,
        6: ["", *sample_lines, None],
        7: [*sample_lines, " "],
        8: list(reversed(sample_lines)),
        9: [None, "", "  "],
        10: [
            "final",
            "",
            "release.",
            "final release.glued final",
            "release. final",
            "release.",
        ],
        11: [make_order_text(place="Unlisted, Norland"), "12."],
        12: [None],
    }
    line_number_steps = {0: 97, 6: 10**15, 10: 1024}
    lines = [
        (file_id, (index - 3) * line_number_steps.get(file_id, 1), value)
        for file_id, values in files.items()
        for index, value in enumerate(values)
    ]
    rng.shuffle(lines)
    uploads = [
        (0, "a b/all.txt", utc(2023, 6, 30, 23, 59, 59, 999999)),
        (-(2**63), "tied.txt", utc(2024, 7, 1)),
        (2**63 - 1, "tied.txt", utc(2024, 7, 1)),
        (5, "emptied.txt", utc(2022, 1, 1)),
        (9, "emptied.txt", utc(2025, 1, 1)),
        (6, "thrice.txt", utc(2023, 6, 3)),
        (7, "thrice.txt", utc(2023, 6, 1)),
        (8, "thrice.txt", utc(2023, 6, 2)),
        (10, "words.txt", utc(2022, 5, 5)),
        (99, "no lines.txt", utc(2023, 7, 1)),
    ]
    return {"feed_lines": lines, "feed_files": uploads}


def _generate_orders(rng: random.Random) -> list[dict]:
    def make_random_order(key: int) -> dict:
        order_date = date(2023, 11, 20) + timedelta(rng.randrange(420))
        return order(
            key,
            order_date=order_date,
            shipment_date=order_date
            + timedelta(rng.choice([-3, 0, 1, 2, 5, 27, 28, 100])),
            city=rng.choice(
                ["Aldwick"] * 4
                + [
                    "Aldwik",
                    "Aldwic",
                    "aldwick",
                    "Ald Wick",
                    "Adlwick",
                    "Brume",
                    "A",
                    "",
                ]
            ),
            country=rng.choice(["NORLAND", "NORLAND", "SUDLAND", ""]),
            vehicle_brand=rng.choice(["Vexa", "Vexa", "Orla", "Škora", ""]),
            vehicle_model=rng.choice(["T3", "t3", "é1", "É1", "Z", ""]),
            transport_mode=rng.choice(["Rail", "Rail", "Truck", "Rail ", ""]),
            delay_days=rng.choice(
                [None, -1, 0, 0, 1, 1, 2, 2, 3, 3, 4, 7, 8, 14, 15, 90]
            ),
            rating=rng.choice([None, 0, 1, 2, 3, 4, 5, 6]),
            max_rating=rng.choice([5, 5, 5, 10, None]),
            inventory_verified=rng.random() < 0.7,
            payment_confirmed=rng.random() < 0.7,
            record_created_at=rng.choice(
                [utc(2023, 6, 30, 23, 59, 59, 999999), utc(2023, 7, 1), utc(2024, 7, 1)]
            ),
        )

    boundary_values = {
        "delay_days": 2**31 - 1,
        "order_date": date(1969, 12, 31),
        "shipment_date": date(1970, 1, 2),
    }
    unknown_values = {
        "delay_days": None,
        "rating": None,
        "max_rating": None,
        "transport_mode": "Barge",
    }
    return [
        *map(make_random_order, range(300)),
        *[
            order(
                key,
                vehicle_brand="Nulla",
                shipment_date=date(2023, 1, 1),
                **unknown_values,
            )
            for key in (-5, 400, 2**62)
        ],
        *[order(key, **boundary_values) for key in (500, 501)],
    ]


def generate_datasets() -> dict[str, list]:
    """Return edge-case rows for every dataset, keyed by dataset name."""
    rng = random.Random(7)
    timestamps = [
        None,
        utc(2024, 1, 31, 23, 59, 59, 999999),
        utc(2024, 2, 1),
        utc(1969, 12, 31, 23, 59, 59, 500000),
    ]
    texts = [
        None,
        "",
        " \n",
        *EDGE_CASE_RECORDS,
        *[
            "\r\n".join(filter(None, wrap_randomly(text, rng)))
            for text in EDGE_CASE_RECORDS
        ],
    ]
    notes = [
        (index - 2, timestamps[index % 4], text) for index, text in enumerate(texts)
    ]
    questions = [
        "Orders per  CITY?",
        " orders per city?\n",
        "Île?",
        "île?",
        None,
        " ",
        "\u00a0",
    ]
    replies = [
        (index, timestamps[index % 4], questions[index % 7], reply)
        for index, reply in enumerate(EDGE_CASE_REPLIES * 3)
    ]
    responses = [
        (index, timestamps[index % 4], body)
        for index, body in enumerate(EDGE_CASE_BODIES)
    ]
    return {
        **_generate_feed(rng),
        "order_notes": notes + notes[::3] * 2,
        "car_orders": _generate_orders(rng),
        "known_locations": [
            ("Aldwick", "NORLAND", 0),
            ("Aldwick", "NORLAND", 4),
            ("Brume", "", -7),
            ("Gone", "X", 2**63 - 1),
        ],
        "known_vehicles": [
            ("Vexa", "T3", "Red", 3),
            ("", "", "Red", 0),
            ("Vexa", "T3", "red", 9),
        ],
        "known_transports": [("Rail", -2), ("", -1)],
        "model_replies": replies + replies[::4],
        "model_responses": responses + responses[::2],
        "saved_questions": [
            (index, "Anything?", reply) for index, reply in enumerate(EDGE_CASE_REPLIES)
        ],
    }
