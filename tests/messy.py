"""Generate a small synthetic portfolio with a high rate of edge-case rows.

Low-cardinality ids and dates make ties, duplicates, revisions and restructuring cycles frequent.
"""

import random

from duecast.sources.schemas import FEED_TABLES, column_types

NAN, INF = float("nan"), float("inf")

MONTHS = [202310, 202311, 202312, 202313, 202314, 202401, 202402, 202403]
PROBABILITIES = [0.0, 0.25, 0.4, 0.41, 0.7, 0.71, 1.0, 1.5, -0.5, NAN, INF]
VALUE_CHOICES = {
    "bigint": [0, 1, 2, 10, -3],
    "int": [0, 1],
    "double": [
        0.0,
        0.0,
        -0.0,
        50.0,
        100.0,
        100.0,
        100.00390625,
        250.5,
        -100.0,
        NAN,
        INF,
    ],
    "string": [
        "a",
        "A",
        " a",
        "",
        "ñ",
        "n\u0303",
        "～",
        "🙂",
        'x,"y"\\\n',
        "IGUAL",
        "null",
    ],
    "product": [
        "Tarjetas de Credito",
        "tarjeta de crédito",
        "TARJETA DE CREDITO",
        "casa ",
        "",
    ],
    "label": [0, 0, 0, 1, 1, 1, 2],
    "age": [-1, 17, 18, 40, 41, 300],
    "period": MONTHS,
    "score_cutoff": MONTHS,
    "cutoff": [month * 100 + day for month in MONTHS for day in (15, 31)]
    + [0, -20231131],
    "ingestion_year": [2023, 2023, 2024, 2_000_000_000],
    "ingestion_month": [1, 10, 12],
    "ingestion_day": [1, 31],
    "p_pay": PROBABILITIES,
    "p_arrears": PROBABILITIES,
    "p_cure": PROBABILITIES,
}

# Synthetic CSV fields that are deliberately malformed or unusual.
EDGE_CASE_FIELDS = [
    *(
        "",
        "NA",
        '"#N/A N/A"',
        '""',
        "nan",
        "NAN",
        "inf",
        "-inf",
        "+inf",
        "Infinity",
        " 3",
        "3 ",
    ),
    *(
        "3.0",
        "3.",
        ".5",
        ".",
        "-0.0",
        "+7",
        "007",
        "1.2E+06",
        "1e-1",
        "10e-1",
        "1e999",
        "0e999",
    ),
    *(
        "1e-999999999",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "0x10",
        "1d",
    ),
    *(
        "-9223372036854775808.0",
        "9007199254740993.0",
        "3.00000000000000000000000000000000000001",
    ),
    *(
        '"4"',
        '"a,b"',
        '"say ""hi"""',
        'in"side',
        '"open',
        '"closed" late',
        "back\\",
        "٣",
        "1_0",
    ),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    loans = [
        (rng.choice([1, 1, *range(2, 14)]), rng.randrange(100, 190)) for _ in range(120)
    ]

    def make_row(table: str, loan: tuple[int, int], **overrides) -> dict:
        row = {
            name: rng.choice(VALUE_CHOICES.get(name, VALUE_CHOICES[dtype]))
            for name, dtype in column_types(table).items()
        }
        original_id = rng.choice(
            [loan[1], loan[1] - 1, loan[1] - 1, rng.randrange(90, 190)]
        )
        row |= {
            "customer_id": loan[0],
            "obligation_id": loan[1],
            "original_id": original_id,
        }
        return {
            name: None if rng.random() < 0.04 else v
            for name, v in (row | overrides).items()
        }

    def make_table(
        table: str, n_random: int, rows: list[dict] | None = None
    ) -> list[dict]:
        rows = (rows or []) + [
            make_row(table, rng.choice(loans)) for _ in range(n_random)
        ]
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        seq_numbers = rng.sample(range(-500, 5000), len(rows))
        return [row | {"seq": seq} for row, seq in zip(rows, seq_numbers)]

    billing_months = [202309, 202310, 202311, 202312, 202401, 202402]
    regular_payments = [
        make_row("loan_payments", loan, cutoff=month * 100 + 31)
        for loan in loans
        for month in billing_months[
            rng.randrange(4) : rng.randrange(3, 7) : rng.choice([1, 1, 1, 2])
        ]
    ]
    snapshots = [
        make_row("customer_profiles", (rng.randrange(1, 11), 0)) for _ in range(30)
    ]
    snapshots += [
        row | {"ingestion_day": day} for row in snapshots[:15] for day in (2, 30)
    ]
    return {
        "scoring_loans": make_table(
            "scoring_loans", 150, [make_row("scoring_loans", (99, 999))]
        ),
        "loan_outcomes": make_table("loan_outcomes", 500),
        "loan_payments": make_table("loan_payments", 60, regular_payments),
        "customer_profiles": make_table("customer_profiles", 0, snapshots),
        "loan_scores": make_table("loan_scores", 400),
        "scorecard": _scorecard(rng),
        "extract_lines": _generate_extract_lines(rng),
    }


def _scorecard(rng: random.Random) -> list[dict]:
    categories_by_feature = {
        "intercept": [None, "a"],
        "contacts": ["1", "01", "1.0", "-3", None],
        "segment": ["A", " A", "", "Ñ", None],
        "bank_adjustment": VALUE_CHOICES["string"],
        "pay_band": ["Baja", "Media", "Alta", None],
        "age_band": ["MENOR", "AULTO_MAYOR"],
        "retired_feature": ["a", None],
    }
    weights = [-1.0, -0.5, -0.25, 0.0, 0.25, 0.5, 1.0, NAN, INF]
    return [
        {"feature": feature, "category": category, "weight": rng.choice(weights)}
        for feature, categories in categories_by_feature.items()
        for category in categories
        for _ in range(rng.choice([1, 2]))
    ]


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    lines = []
    for feed, table in [*FEED_TABLES.items(), ("unknown", "scoring_loans")]:
        for file_id in range(9):
            columns = [name for name in column_types(table) if name != "seq"]
            rng.shuffle(columns)
            header = {
                0: "\ufeff" + ",".join(f'"{name}"' for name in columns),
                1: ",".join([*columns, "NA", columns[0], ""]),
                2: ",".join(columns[1:]),
                3: '"' + ",".join(columns),
                4: "",
                5: None,
            }.get(file_id, ",".join(columns))
            file_lines = [header]
            for _ in range({6: 0, 7: 2}.get(file_id, 60)):
                n_fields = len(columns) + rng.choice(
                    [0] * 12 + [1, 4, -2, -len(columns)]
                )
                fields = [str(rng.randrange(50)) for _ in range(n_fields)]
                if fields:
                    fields[rng.randrange(n_fields)] = rng.choice(EDGE_CASE_FIELDS)
                file_lines.append(
                    ",".join(columns) if rng.random() < 0.03 else ",".join(fields)
                )
            lines += [
                {
                    "feed": feed,
                    "file_id": file_id,
                    "line_no": line_no,
                    "line_text": text,
                }
                for line_no, text in enumerate(file_lines, start=1)
                if text is not None
            ]
    lines = [line | {"line_id": 3 * index} for index, line in enumerate(lines)]
    rng.shuffle(lines)
    return lines
