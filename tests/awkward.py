"""A small synthetic dataset of deliberately corrupted feeds for edge-case tests."""

import random
from datetime import datetime, timedelta

from salesmill.functions.missing import MISSING_MARKERS

TIMESTAMPS = (
    "2025-03-09 02:30:00",
    "2024-02-29 23:59:59",
    "2025-02-29 10:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-3-1 10:00:00",
    " 2025-03-01 10:00:00",
    "2025-03-01 10:00:00\n",
    "2025-03-01 10:00:00Z",
    "2025-03-01T10:00:00",
    "2025/03/02 10:00:00",
    "13/03/2025 10:00",
    "03/13/2025 10:00",
    "2025-03-04",
    "2025",
    "0000-01-01 00:00:00",
    "２０２５-03-01 10:00:00",
    " ",
)
AMOUNTS = (
    "$1,234.50",
    "€12,50",
    "12,50 €",
    "1.234,50",
    "1.25E+01",
    "1e-7",
    "1e999",
    " 7 ",
    "\t7",
    "7\n",
    "-0",
    "0",
    "-$4.00",
    "+.5",
    "5.",
    ".",
    "12d",
    "0x1p3",
    "Infinity",
    "١٢",
    "1 000",
    "1_000",
    "(5.00)",
    "$",
    " ",
    "12345678.9",
)
LABELS = (
    "Books",
    " books ",
    'a "b", c',
    "back\\slash\\",
    "it's",
    "dot.ted `name`",
    "café",
    "😀",
    "￮",
    "#hash",
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    '"',
    "region",
    "Country",
    "x" * 3000,
    "Unknown",
    "%s {0} ${a}",
)
HEADER = "txn_id,customer_id,product_id,ts,amount,currency,status"
RECORD = "c1,p1,2025-03-01 10:00:00,5,USD,paid"
FILES = {
    "a plain+1.csv": [
        HEADER,
        f"f1,{RECORD}",
        "",
        f"f2,{RECORD},surplus",
        "f3,c1",
        f'"f4,{RECORD}',
        ",,,,,,",
        " ",
    ],
    "B marked.csv": [
        "\N{BYTE ORDER MARK}" + HEADER,
        f"f1,{RECORD}",
        f'"f""5",{RECORD}',
        f'f"6,{RECORD}',
        f'"f7"x,{RECORD}',
    ],
    "quoted.csv": [
        '"status","amount","ts","n,o","txn_id","amount","product_id","customer_id","currency","",n',
        '"NA","1,5","2025-03-01 10:00:00","a\\","f8",9,p2,c2,EUR,,12',
        'paid, 7 ,2025-03-02 10:00:00,"",f9,x,p2,"c2","",, +3 ',
    ],
    "extras.csv": [
        f"{HEADER},Amount,date,defect,n,big",
        f"f12,{RECORD},007,x,,1.5,123456789012345678",
    ],
    "numbers.csv": ["txn_id,big,gap,real", "f9,1234567890123456789,1,1e3", "f10,1,,2"],
    "header only.csv": [HEADER],
    "broken header.csv": ['txn_id,"customer', f"f11,{RECORD}", ""],
    "blank header.csv": ["", "x", "x,y"],
}


def build_edge_case_feeds() -> dict[str, list[tuple]]:
    """Generate all feeds, mixing edge cases with enough clean rows to populate every report."""
    rng = random.Random(7)

    def maybe_corrupt(clean_value, edge_cases=()):
        return (
            clean_value
            if rng.random() < 0.85
            else rng.choice((*edge_cases, *edge_cases, None, *MISSING_MARKERS))
        )

    def generate_timestamp(start: datetime, days: int) -> str:
        return str(start + timedelta(seconds=rng.randrange(days * 86400)))

    def generate_transactions(
        n: int, first_id: int, first_seq: int, step: int
    ) -> list[tuple]:
        return [
            (
                first_seq + i * step,
                (
                    "hot"
                    if rng.random() < 0.2
                    else maybe_corrupt(
                        f"t{first_id + rng.randrange(3 * n)}", ("T1", "t1 ")
                    )
                ),
                (
                    "c1"
                    if rng.random() < 0.3
                    else maybe_corrupt(f"c{rng.randrange(90)}", ("C1", "c1 "))
                ),
                maybe_corrupt(f"p{rng.randrange(50)}", ("P1", " p1")),
                maybe_corrupt(
                    generate_timestamp(datetime(2024, 12, 1), 110), TIMESTAMPS
                ),
                maybe_corrupt(f"{rng.lognormvariate(3, 1):.2f}", AMOUNTS),
                maybe_corrupt(rng.choice(("USD", "EUR", "PEN")), ("eur", "CHF", "XXX")),
                maybe_corrupt(
                    rng.choice(("paid", "PAID", "Refunded", "cancelled")),
                    ("REFUNDED", " paid"),
                ),
                maybe_corrupt(None, LABELS),
            )
            for i in range(n)
        ]

    def generate_customer(n_ids: int, source: str | None = None) -> tuple:
        return (
            maybe_corrupt(f"c{rng.randrange(n_ids)}"),
            maybe_corrupt(
                rng.choice(("US", "ES", "XY", "XU", "XV", "QP")), ("us", "N/A ")
            ),
            maybe_corrupt(generate_timestamp(datetime(2024, 6, 1), 270), TIMESTAMPS),
            source or maybe_corrupt(rng.choice(("ads", "Ads", "email"))),
        )

    def generate_product(category: str | None = None) -> tuple:
        return (
            maybe_corrupt(f"p{rng.randrange(48)}"),
            category or maybe_corrupt(rng.choice(("books", "toys", "home"))),
            maybe_corrupt(f"{rng.uniform(5, 90):.2f}", AMOUNTS),
        )

    return {
        "raw_transactions": generate_transactions(900, 0, -(2**62), 2**53),
        "new_transactions": generate_transactions(200, 2500, 1, 1),
        "raw_customers": [generate_customer(80) for _ in range(90)]
        + [generate_customer(80, label) for label in LABELS],
        "customer_updates": [(seq, *generate_customer(100)) for seq in range(40)],
        "raw_products": [generate_product() for _ in range(50)]
        + [generate_product(label) for label in LABELS],
        "exchange_rates": [
            ("USD", "1"),
            ("EUR", " 1.1237 "),
            ("PEN", None),
            ("XXX", "soon"),
            ("NA", "3"),
        ],
        "country_region": [
            ("US", "NA"),
            ("ES", "EU"),
            ("ES", "EU"),
            ("XY", "EU"),
            ("XY", "MEA"),
            ("XU", "null"),
            ("XV", ""),
            ("QP", "na"),
            ("NA", "MEA"),
            ("N/A", "UNASSIGNED"),
            (None, None),
            ("Unknown", "else, where"),
        ],
        "csv_lines": [
            (name, 10 * i - 5, text)
            for name, lines in FILES.items()
            for i, text in enumerate(lines)
        ],
    }
