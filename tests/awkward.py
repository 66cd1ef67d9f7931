"""Small input tables covering the edge cases that the jobs must handle.

All rows are synthetic, including the deliberately corrupted text.
"""

import random

from tests.support import make_sale_row, make_monthly_sales

NAN, INF = float("nan"), float("inf")
HUGE_ID = 2**63 - 1

SALES_HEADER = "\t".join(
    "periodo customer_id product_id plan_precios_cuidados cust_request_qty cust_request_tn tn".split()
)
CATALOG_COLUMNS = [
    "product_id",
    "cat1",
    "cat2",
    "cat3",
    "brand",
    "sku_size",
    "descripcion",
]


def _build_sales_rows() -> list[tuple]:
    rng = random.Random(7)
    regular_sales = [
        (row[0], rng.randint(1, 30), *row[2:])
        for product in range(100, 130)
        for row in make_monthly_sales(
            product,
            [round(rng.uniform(1, product - 90), 5) for _ in range(38)],
            last=202002,
        )
        if rng.random() > 0.01
    ]
    edge_case_series = [
        *make_monthly_sales(1, [5] * 38, last=202002),
        *make_monthly_sales(2, [3, 6, 9]),
        *make_monthly_sales(
            3, [10, None, None, None, 20, None, None, None, None, None, 60]
        ),
        *make_monthly_sales(4, [4, None, 8], last=201903),
        *make_monthly_sales(5, [7], last=201806),
        *make_monthly_sales(6, [2, 2], last=201807),
        *make_monthly_sales(7, [1, 2], last=202002),
        *make_monthly_sales(8, [0] * 30),
        *make_monthly_sales(9, [-1, 2, -3, 0, 4] * 6),
        *make_monthly_sales(10, range(1, 25), last=201909),
        *make_monthly_sales(HUGE_ID, [1.5, 2.5, None, 4.5] * 4),
        *make_monthly_sales(HUGE_ID - 1, [0.123456789, 1e-7, 3e6]),
        *make_monthly_sales(-4, [1, 1, 1, 1, 9]),
    ]
    offsetting = [make_sale_row(201908, 11, tn, 77) for tn in (0.1, 0.2, -0.3)] + [
        make_sale_row(201909, 11, 1.0)
    ]
    ties = [
        make_sale_row(201905, 12, 2.5, customer)
        for customer in (None, 81, 82, 83, HUGE_ID)
    ]
    duplicates = [make_sale_row(201902, 13, 1.25)] * 40 + [
        make_sale_row(201902, 13, NAN)
    ] * 2
    invalid_tonnes = [make_sale_row(201912, 14, tn) for tn in (None, NAN, INF, -INF)]
    invalid_months = [
        make_sale_row(month, 1, 9.0)
        for month in (None, 0, 201900, 201913, 20190215, -201905, 99912)
    ]
    null_keys = [make_sale_row(201904, None, 3.0), (None,) * 7, (None,) * 7]
    rows = (
        regular_sales
        + edge_case_series
        + offsetting
        + ties
        + duplicates
        + invalid_tonnes
        + invalid_months
        + null_keys
    )
    rng.shuffle(rows)
    return rows


def _build_catalog_rows() -> list[tuple]:
    regular_rows = [
        (
            product,
            "Casa",
            "Aseo",
            "Mayonesa" if product % 2 else "Sopas",
            "Marca",
            10**7,
            "frasco",
        )
        for product in [*range(1, 12), *range(100, 126), HUGE_ID, 999]
    ]
    return regular_rows + [
        regular_rows[0],
        (2, "Casa", None, "Mayonesa", "", None, ' dice "hola"\t; 🌶 '),
        (3, "007", "Aseo", "sopas", "NULL", 1, "two\nlines"),
        (4, None, None, None, None, None, None),
        (5, "Casa", "Aseo", "Sopas", "\\N", 1, "\uffee"),
        (5, "Casa", "Aseo", "Sopas", "\\N", 1, "\U0001f336"),
        (6, "Casa", "Aseo", "Sopas ", "#1", -5, "back\\slash"),
        (7, "\ufeffCasa", '""', "Mayonesa", "cr\r\nlf\0", 1, "ends in\r"),
        (12, "Casa", "Aseo", None, "Marca", 1, "x" * 9000),
    ]


def _build_submission_rows() -> list[tuple]:
    runs = [
        ("plan_a", "plain"),
        ("Plan_A", "plain"),
        ("007", "1.0"),
        ("revisión 2/b", "a=b%20"),
        ("", " "),
    ]
    forecasts = [
        (1, 4.0),
        (1, 6.0),
        (2, None),
        (3, NAN),
        (4, -2.0),
        (5, INF),
        (8, -INF),
        (999, 1.0),
    ]
    rows = [
        (product, *run, tn)
        for index, run in enumerate(runs)
        for product, tn in forecasts[index:]
    ]
    return (
        rows
        + [(product, "007", "1.0", 9.5) for product in range(100, 130)]
        + [(1, "no", "use", None)]
    )


def _build_raw_files() -> dict[tuple[str, str], list]:
    valid_line = "201902\t1\t100\t0\t2\t1.5\t1.25"
    numeric_strings = [
        "1,5",
        " 3",
        "3 ",
        "+3",
        "n/a",
        "NaN",
        "1e999",
        ".5",
        "5.",
        "1e-3",
        "-2E+2",
        "",
        "١",
    ]
    return {
        ("sell_in", "a.txt"): [
            SALES_HEADER,
            valid_line,
            valid_line,
            "",
            SALES_HEADER,
            valid_line + "\t9",
            valid_line[:9],
            "\ufeff" + valid_line + "\r",
            valid_line + "\r\r",
            "201903\t\t\t\t\t\t",
            "201903\t1\t101\t2147483648\t1\t1\t1",
            "201903\t9223372036854775808\t101\t0\t1\t1\t1",
            "201903\t1.0\t101\t0\t1\t1\t1",
            "201903\t-9223372036854775808\t000101\t-0\t1\t1\t7",
            *(
                f"{month}\t1\t100\t0\t1\t1\tx"
                for month in ("", "201913", "0201901", "2019-01")
            ),
            *(f"201904\t1\t101\t0\t1\t1\t{number}" for number in numeric_strings),
        ],
        ("sell_in", "b é.txt"): [
            "\ufeff" + "\t".join(reversed(SALES_HEADER.split("\t"))) + "\r",
            "\t".join(reversed(valid_line.split("\t"))) + "\r",
        ],
        ("sell_in", "misnamed.txt"): [SALES_HEADER + "s", valid_line],
        ("sell_in", "twice.txt"): [SALES_HEADER + "\ttn", valid_line + "\t1"],
        ("sell_in", "headless.txt"): [None, valid_line, valid_line],
        ("sell_in", "bare.txt"): [SALES_HEADER],
        ("targets", "t1.txt"): [
            "product_id",
            "100",
            "0100",
            "101\r",
            " 102",
            "",
            "103\t1",
            "9" * 20,
        ],
        ("targets", "t2.txt"): ["104", "100", "-5", "product_id"],
        ("history", "h 1+é%.csv"): [
            "product_id,periodo,tn",
            *["1,201901,2.5"] * 2,
            *(
                "1,201902,",
                ",201903,1",
                "1,201913,1",
                '1,201904,"1,5"',
                "",
                "1,201905,1e999",
            ),
        ],
        ("history", "_h2.csv"): [
            "\ufefftn,product_id,periodo\r",
            "4e-2,2,201901\r",
            "1\r,2,201902",
        ],
        ("history", "h3.csv"): ["product_id,month,tn", "1,201901,2.5"],
        ("history", "h4.csv"): [None, "product_id,periodo,tn", "1,201901,2.5"],
        ("catalog", "c1.csv"): [
            ",".join(CATALOG_COLUMNS),
            '1,a,b,"Jalea, frasco", Marca ,250,"dice ""hola"""',
            '"2",,"",c,d,grande,""""',
            '3,a,b,c,d,1,"open',
            '4,a,b,c,d,1,"closed" early',
            '5,a,b,c,d,1,bare " quote',
            "x,a,b,c,d,1,e",
            "6,a,b,c,d,1",
            '7,a,b,c,d,1,"' + 'long, ""text"" ' * 3000 + '"',
        ],
        ("catalog", "c2.txt"): [
            "\ufeff"
            + "|".join(f'"{name}"' for name in reversed(CATALOG_COLUMNS))
            + "\r",
            'a;b,c|99999999999999999999|"x|y"|c|b|a|8\r',
        ],
        ("catalog", "c3.txt"): [";".join(CATALOG_COLUMNS[:-1]), "1;a;b;c;d;1"],
        ("stocks", "s1.txt"): [
            "product_id;periodo;stock_final",
            "1;201901;-2.5",
            "2;201901;",
            "3;1;1",
        ],
        ("stocks", "s2.txt"): ["a,b;c", "1,", "99999999999999999999,"],
        ("stocks", "s3.txt"): ["", "", "7"],
    }


def build_edge_case_tables() -> dict[str, list[tuple]]:
    linear_trend = [
        (1, 201701 + 100 * (t // 12) + t % 12, 10.0 + 2 * t) for t in range(36)
    ]
    return {
        "sell_in": _build_sales_rows(),
        "product_catalog": _build_catalog_rows(),
        "forecast_targets": [
            (product,)
            for product in [
                *range(1, 6),
                *range(7, 15),
                *range(100, 129),
                1,
                100,
                998,
                HUGE_ID,
                -4,
            ]
        ],
        "stock_levels": [
            (201901, 1, 2.5),
            (201901, 1, 2.5),
            (201913, 2, NAN),
            (None, None, None),
        ],
        "training_cohorts": [
            *((product, "main") for product in [*range(100, 126), 100, 2, 6, 998]),
            *((product, "large") for product in range(130)),
            *((product, "Main") for product in range(100, 105)),
            (998, "unusable"),
        ],
        "product_baskets": [
            (1, 1),
            (1, 1),
            (1, 9),
            (2, 1),
            (2, HUGE_ID),
            (3, 998),
            (HUGE_ID, 5),
        ],
        "ideal_history": [
            *linear_trend,
            *((2, *row[1:]) for row in linear_trend[-8:]),
            (9, 201912, 1.0),
        ],
        "ideal_truth": [(1, 80.0), (2, 84.0), (3, None), (4, NAN), (5, 36.0)],
        "forecast_checkpoint": [
            (1, 0.0),
            (1, 0.0),
            (2, None),
            (3, -7.5),
            (100, 12.0),
            (999, 1.0),
        ],
        "submitted_forecasts": _build_submission_rows(),
        "landed_lines": [
            (file_name, line_number, dataset, text)
            for (dataset, file_name), lines in _build_raw_files().items()
            for line_number, text in enumerate(lines, 1)
            if text is not None
        ],
    }
