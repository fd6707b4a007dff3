"""Generate random tables dense in edge cases. All data, including malformed text, is synthetic.

Values are sampled from small pools so that duplicate, conflicting and orphaned keys occur frequently.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from itertools import product
from random import Random

from tests.builders import make_raw_line, rule

FIRST_FILE_DATE = date(2024, 2, 26)
NUM_FILES = 6

BAD_DATES = [
    None,
    "",
    "        ",
    "00000000",
    "20240230",
    " 20240301",
    "20240302 ",
    "2024-03-01",
    "20240301\n",
]
ITEMS = [7, 7, 7, 8, 9, 10, 11, 12, 0, 999999, 1234567, -5, None]
PRINCIPALS = [
    "AB1",
    "AB",
    "C",
    "_1",
    "%9X",
    "A%2",
    "D\\",
    "D\\%",
    "%",
    "LONG_CODE-0042",
    "%CODE-0043",
    "zz",
    "",
    None,
]
CODES = [
    "AB1",
    "AB2",
    "C1",
    "Q9X9X",
    "D\\1",
    "D%",
    "LONG-CODE-0042",
    "LONG-CODE-0043",
    "TWIN",
    "TWIN",
    "",
    None,
]
LOTS = [
    "L001",
    "L001",
    "l001",
    "L002",
    "L003",
    " L00",
    "ÅÄÖ",
    "L5",
    "😀😀",
    "-",
    "",
    None,
]
LOTS += [f"M{number:03d}" for number in range(25)]
NAMES = [
    "Oak",
    "OAK",
    "Oaks",
    "Öak",
    "Elm",
    "Elms",
    "Birch",
    "Brich",
    "Lönn",
    " ",
    "",
    None,
]
DOCUMENT_TYPES = ["SO"] * 8 + [
    "CR",
    "CR",
    "OP",
    "OP",
    "T1",
    "T8",
    "T9",
    "I1",
    "SF",
    "TA",
    "ZZ",
    "so",
    "SO ",
    "",
    None,
]
REASONS = [None] * 6 + ["", " ", "R02", "R09", "W01", "I21"]
MULTIPLIERS = [1, 1, 1, -1, -1, "0.333", 0, None]


def generate_messy_tables(
    seed: int = 4, num_lines: int = 1500
) -> dict[str, list[dict]]:
    """Generate rows for all input tables. With the default seed, every query returns a non-empty result."""
    rng = Random(seed)
    choice = rng.choice
    days = [
        FIRST_FILE_DATE + timedelta(days=offset) for offset in range(-4, NUM_FILES + 2)
    ]
    date_strings = [f"{day:%Y%m%d}" for day in days] * 5 + [
        "20420301",
        "10000101",
        *BAD_DATES,
    ]
    customers = [*range(1, 31), 3384, 3388, 3390, 123456789, -1, None]
    postcodes = ["11122", "111 22", "22233", "", None]

    def random_amount() -> object:
        return choice(
            [10, 10, 10, 10, "10.0001", "0.0005", 25, "123456789.1234", 0, -3, None]
        )

    feed = [
        {
            "start_tag": choice(["TMR"] * 20 + ["HDR", "END", "tmr", "", None]),
            "transaction_date": choice(date_strings),
            "nordic_item_number": choice(ITEMS),
            "principal_item_number": choice(PRINCIPALS),
            "customer_number_1": choice(customers),
            "subgeoreg_1": choice(["1", "01", "2", "3", "99", "0019", "77", "", None]),
            "document_type": choice(DOCUMENT_TYPES),
            "owner": choice(["P"] * 6 + ["T", "p", None]),
            "reason_code": choice(REASONS),
            "return_reason": choice([None, None, "", 'a;b,"c"\n\\d %0A\t']),
            "order_number": choice([*map(str, range(60)), "", None]),
            "currency": choice(["SEK"] * 5 + ["EUR", "sek", "XXX", "", None]),
            "lot": choice(LOTS),
            "expiry_date": choice(
                ["20261231"] * 12
                + ["20240301", "20240601", "20240901", "20250101", *BAD_DATES[:6]]
            ),
            "qty": choice([1, 1, 2, 2, 5, -5, -1, "0.001", "1.5", 400, 0, None]),
            "gross_value": random_amount(),
            "discount": choice([0, 0, 1, None]),
            "net_value": random_amount(),
            "vat_value": random_amount(),
            "list_price_purchase": random_amount(),
            "list_price_sales": random_amount(),
            "product_class": choice(["RX", "OTC", None]),
        }
        for _ in range(num_lines)
    ]
    feed += rng.choices(feed[:20], k=60)
    # Sequence numbers are non-contiguous, start below zero, and are independent of the file date.
    sequence_numbers = rng.sample(range(-50, 10 * len(feed)), len(feed))
    feed = [
        row
        | {
            "src_seq": src_seq,
            "file_date": FIRST_FILE_DATE
            + timedelta(days=choice([0, 1, 2, 4, NUM_FILES - 1])),
        }
        for row, src_seq in zip(feed, sequence_numbers, strict=True)
    ]

    def generate_xref_rows(
        system: str, target: str, keys: list, ids: list, num_rows: int
    ) -> list[dict]:
        return [
            {
                "source_system": choice([system] * 9 + ["CRM", "", None]),
                "source_table": choice(["FEED", "FEED", "feed", "DIRECTORY", None]),
                "source_key": choice([*keys, "", None]),
                "target_table": choice([target] * 15 + [target.lower(), None]),
                "target_id": choice([*ids, None]),
                "hold_flag": choice(["V", "V", "V", "L", "H", "H", "", None]),
                "log_table": choice(
                    [None, None, None, "", "SALES_FACT_REJECT", "LOT_REJECT"]
                ),
                "created_at": choice(
                    [
                        datetime(2023, 12, 31, 23, 30, tzinfo=UTC),
                        datetime(2024, 3, 1, tzinfo=UTC),
                        None,
                    ]
                ),
            }
            for _ in range(num_rows)
        ]

    item_keys = [
        "000007",
        "000008",
        "000009",
        "000010",
        "000000",
        "1234567",
        "123456",
        "-5",
        "11",
    ]
    product_ids = list(range(1, len(CODES) + 3))
    xref = [
        *generate_xref_rows(
            "FEED", "ORG", [*map(str, customers[:-1])], list(range(1, 24)), 70
        ),
        *generate_xref_rows("ERP", "PRODUCT", item_keys, product_ids, 22),
        *generate_xref_rows(
            "FEED", "PRODUCT", [*item_keys, "000011", "000012"], product_ids, 12
        ),
        *generate_xref_rows("ERP", "PRODUCT_GROUP", item_keys, [1, 2, 3], 34),
        *generate_xref_rows(
            "FEED", "LOT", LOTS[:7] + LOTS[-6:], list(range(1, 30)), 16
        ),
        *generate_xref_rows("PLANT", "LOT", ["P1", "P2"], list(range(1, 30)), 40),
    ]
    rng.shuffle(xref)
    source_systems = ["FEED", "ERP", "", None]
    return {
        "feed": feed,
        "xref": xref,
        "product": [{"product_code": code} for code in CODES],
        "org": [
            {
                "business_name": "Distributor" if index in (3, 9) else choice(NAMES),
                "short_name": choice(NAMES),
                "org_type": choice(["CP", "HOSP", "", None]),
                "brick_area_id": choice([1, 1, 1, 2, 50, None]),
            }
            for index in range(20)
        ],
        "org_address": [
            {
                "org_id": org_id,
                "address_type": choice(["MAIN", "VISIT", "BILL", None]),
                "postcode": choice(postcodes[:3] + postcodes),
            }
            for org_id in [*range(1, 23), *range(1, 21, 2), None]
        ],
        "customer_directory": [
            {
                "customer_key": choice(
                    [
                        *(f"{number:08d}" for number in range(1, 31)),
                        "12345678",
                        "5",
                        None,
                    ]
                ),
                "name": choice(
                    ["APOTEKET {}", "{}", "{} APOTEKET", "Apoteket {}"]
                ).format(choice(NAMES) or ""),
                "city": choice(["Town", "", None]),
                "postcode": choice(postcodes[:3] + postcodes),
                "region": choice(["1", "1", "001", "2", "", None]),
            }
            for _ in range(150)
        ],
        "item_price": [
            {
                "product_id": product_id,
                "effective_date": day,
                "unit_price": random_amount(),
                "status": choice(["A", "I", "I", "", None]),
                "price_type": choice(["CIF", "CIF", "LIST", None]),
                "currency_id": choice([1, 1, 1, 2, 77, None]),
                "area_id": choice([7, 88, None]),
                "source_system": choice(source_systems),
                "batch_id": choice([5, None]),
            }
            for product_id, day in rng.sample(
                list(product([*product_ids, None], [*days, None])), 50
            )
        ],
        "product_stock": [
            {
                "facility_id": facility_id,
                "product_id": product_id,
                "as_at_date": day,
                "qty": choice([100, 3, 0, -4, "0.5"]),
                "status": choice(["A", "Q", None]),
                "location": choice(["Shelf", "", None]),
                "source_system": choice(source_systems),
            }
            for facility_id, product_id, day in rng.sample(
                list(product([9999, 1], product_ids[3:], days)), 45
            )
        ],
        "code_translation": [rule("SO", 1, stock_mult=-1)]
        + [
            {
                "doc_type": doc_type,
                "owner": choice(["P"] * 7 + ["T", None]),
                "reason_code": choice(REASONS),
                "event_code": choice(["E1", "E2", ""]),
                "reason_code2": choice(["X", "Y", "", None]),
                **{
                    name: choice(MULTIPLIERS)
                    for name in ("stock_mult", "street_mult", "consign_mult")
                },
            }
            for doc_type in DOCUMENT_TYPES * 2
        ],
        "geo_area": [
            *(
                {"area_type": "BRICK", "brick_number": number}
                for number in ("001", "002", "002", "099", "")
            ),
            {"area_type": "COUNTY", "brick_number": "003"},
            {"area_type": "COUNTRY", "iso_code": "SE"},
        ],
        "currency": [
            {"currency_code": code} for code in ("SEK", "EUR", "EUR", "", None)
        ],
        "calendar_period": [
            {"period_type": period_type, "start_date": day}
            for period_type, dates in (
                ("WEEKS", days),
                ("CALENDAR_DAYS", days[1:]),
                ("CALENDAR_DAYS", [days[5], None]),
            )
            for day in dates
        ],
        "delivery_line": _generate_delivery_lines(rng),
    }


def _generate_delivery_lines(rng: Random) -> list[dict]:
    """Generate several days of interleaved deliveries, some resent or truncated, with many malformed lines."""
    choice = rng.choice
    texts = [
        "",
        '""',
        " ",
        "AB%25",
        "007",
        "NULL",
        "\\",
        '"a,""b"""',
        "Å😀",
        "\r",
        "\u2028",
    ] * 6
    texts += ['a"b', '"a" ', '"', ","]
    numbers = ["", '""', "0", "-0", "007", '"12"'] * 8 + [
        "1.5",
        "1.2340",
        "1.2345",
        "1.",
        ".5",
        "+1",
        " 1",
        "1e2",
    ]
    numbers += [
        "١",
        "1\n",
        "9" * 14,
        "9" * 15,
        "9" * 16,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 50 + "1",
    ]

    def random_line() -> str | None:
        fields = {
            "start_tag": choice(["TMR"] * 8 + ["", '"TMR"', "tmr", '"HDR"']),
            "lot": choice(texts),
        }
        fields |= {
            "product_class": choice(texts),
            "qty": choice(numbers),
            "nordic_item_number": choice(numbers),
        }
        text = make_raw_line(**fields, discount=choice(numbers))
        return choice(
            [text] * 20 + [None, "", text[:30], text + text, "HDR,again", "END", "END,"]
        )

    deliveries = [
        [
            {
                "file_date": FIRST_FILE_DATE + timedelta(days=offset),
                "delivery_no": delivery_no,
                "text": text,
            }
            for text in (
                choice(["HDR,"] * 3 + [None]),
                *(random_line() for _ in range(size)),
                choice(["END,9", "END,", random_line()]),
            )
        ]
        for offset in range(4, 12)
        for delivery_no, size in zip(
            (1, 3, 10), rng.sample([0, 60, 60, 60], rng.randint(1, 3)), strict=False
        )
    ]
    arrival_order = [delivery for delivery in deliveries for _ in delivery]
    rng.shuffle(arrival_order)
    return [
        delivery.pop(0) | {"line_id": 3 * index - 20}
        for index, delivery in enumerate(arrival_order)
    ]
