"""Generate small edge-case tables for tests. All data, including malformed lines, is synthetic.

Values are sampled from short lists so that duplicate rows, duplicate keys and ties are frequent.
"""

import random
from datetime import date, timedelta

NAN, INF = float("nan"), float("inf")

MISSING_VALUES = [None, "", "NaN", "nan"]
EDGE_CASE_TEXTS = [
    *(
        "NA",
        "NAN",
        "null",
        " ",
        " padded ",
        "\t",
        "#note",
        "a,b",
        "a|b",
        "\\",
        "a\\",
        '\\"',
    ),
    *(
        '"',
        '""',
        '"quoted"',
        'in"side',
        "\n",
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "end\r",
    ),
    *(
        "é",
        "e\u0301",
        "～",
        "\U0001f600",
        "\ufeffmark",
        "nul\x00byte",
        "\u2028",
        "x" * 3_000,
    ),
]
DATES = [
    *(
        "2024-03-01",
        "2024-03-01 00:00:00",
        "2024-03-01 23:59:59",
        "2024-02-29 12:30:00",
    ),
    *(
        "2024-02-01",
        "2024-01-31 23:00:00",
        "2024-01-15",
        "2024-01-01",
        "2023-12-31 06:00:00",
    ),
    *(
        "2023-11-05 01:30:00",
        "2023-06-01",
        "2024-03-10 02:30:00",
        "2025-01-01",
        "1969-12-31",
    ),
]
EDGE_CASE_DATES = [
    *(
        "2024-02-30",
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "04/01/2024",
        "2024-3-1",
        "2024-03",
    ),
    *(
        " 2024-03-01",
        "2024-03-01 ",
        "2024-03-01\n",
        "2024-03-01T10:00:00",
        "2024-03-01 24:00:00",
    ),
    *(
        "2024-03-01 10:00",
        "2024-03-01 10:00:60",
        "２０２４-03-01",
        "1582-10-10",
        "9999-12-31",
    ),
]
PRODUCT_IDS = ["P1", "P2", "P3", "P11", "P12", "P111", "Q", "P\U0001f600", "P～"]
MISTYPED_IDS = ["p1", "P1 ", "P", "1P", "P21", "P1111", "P4", "P5", "Z", "\U0001f600"]
VENDOR_IDS = ["V1", "V2", "V3", "V4", "v1", "V\U0001f600", "V～"]
CURRENCIES = ["USD", "EUR", "INR", "JPY"]
QUANTITIES = [1.0, 1.0, 2.0, 3.0, 0.1, 2.5, 400.0, -1.0, 0.0, -0.0]
AMOUNTS = [1.005, 2.675, -1.005, 0.0, -0.0, 10.0, 19.99, 1e-7, 123456.789, 0.1 + 0.2]
PRICES = [0, 1, 7, 201, -5, 16_777_217]
RATES = ["1.0", "200", "0.9", " 75.5 ", "1e2", "+.5", "-2", "3."]
INVALID_RATES = ["0", "-0.0", "1,284.50", "suspended", "2d", "Infinity", "0x10", "1\n"]
FIELDS = [
    *(
        "S1",
        "P1",
        "V1",
        "USD",
        "2024-03-01",
        "",
        "NaN",
        "nan",
        "3",
        "+3",
        "007",
        "2.5",
        " 4 ",
    ),
    *(
        "1e2",
        "7.0",
        "2147483648",
        "-2147483648",
        "two",
        "2f",
        "Infinity",
        " ",
        "a\\",
        'in"side',
    ),
    *(
        '"3"',
        '""',
        '"nan"',
        '"a|b,c"',
        '"say ""hi"""',
        '"open',
        '"closed"late',
        '"',
        '"a""',
    ),
]
# Maps each file path to its delimiter and the fields of a well-formed line.
_SALE = ["S1", "P1", "3", "V1", "2024-03-01", "", "USD"]
INPUT_FILES = {
    "landing/dump_01032024/0.dat": ("|", _SALE),
    "landing/dump_30022024/0.dat": ("|", _SALE),
    "landing/undated/01032024.dat": ("|", _SALE),
    "invalid/invalid__29022024/0.csv": (",", [*_SALE, "why"]),
    "products/0.dat": ("|", ["P1", "name", "3", "USD", "2024-03-01"]),
    "vendors/0.dat": (
        "|",
        ["V1", "name", "street", "city", "state", "land", "007", ""],
    ),
    "elsewhere/0.dat": ("|", _SALE),
}
RATE_FILES = {
    "rates/0.dat": ("|", ["dollar", "USD", "2", "2024-03-01"]),
    "elsewhere/1.dat": ("|", _SALE),
}


def generate_edge_case_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "sales_landing": generator.rows(size, generator.landed_sale),
        "sales_hold": generator.rows(size // 5, generator.held_sale),
        "warehouse_sales": generator.rows(size, generator.loaded_sale),
        "product_list": generator.rows(12, lambda: generator.product(PRODUCT_IDS)),
        "product_updates": generator.rows(
            size // 4, lambda: generator.product(PRODUCT_IDS + MISTYPED_IDS)
        ),
        "vendor_dump": generator.rows(size // 5, generator.vendor),
        "usd_rates": generator.rows(9, generator.rate),
        "usd_rate_history": generator.rows(size // 8, generator.rate),
        "file_lines": generator.file_lines(size // 6, INPUT_FILES),
        "rate_file_lines": generator.file_lines(size // 12, RATE_FILES),
        "warehouse_loads": generator.rows(
            size, lambda: generator.loaded_sale() | generator.pull_date()
        ),
    }


def generate_sparse_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tiny tables with few sale IDs, so one row can determine a day's or group's result."""
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed, size=20)
    for name in ("sales_landing", "sales_hold", "warehouse_sales"):
        for row in tables[name]:
            row["sale_id"] = rng.choice(["S1", "S2", "S3", "S4", None])
    return tables


def with_hot_keys(
    tables: dict[str, list[dict]], repeats: int = 4
) -> dict[str, list[dict]]:
    """Return the tables skewed so that most sales share one sale ID, product, vendor and currency."""
    hot_keys = {"sale_id": "S31", "product_id": "P1", "sale_currency": "USD"}

    def apply_hot_keys(row: dict) -> dict:
        return (
            row
            | hot_keys
            | ({} if row["vendor_id"] in MISSING_VALUES else {"vendor_id": "V1"})
        )

    return tables | {
        name: tables[name] + [apply_hot_keys(row) for row in tables[name]] * repeats
        for name in ("sales_landing", "warehouse_sales")
    }


class _RandomDataGenerator(random.Random):
    def rows(self, count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 6)

    def value(self, base_values, edge_cases, edge_case_rate=0.25):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else base_values
        )

    def text(self, base_values, missing_rate=0.12):
        return self.value(
            [self.value(base_values, EDGE_CASE_TEXTS, 0.1)],
            MISSING_VALUES,
            missing_rate,
        )

    def number(self, base_values, missing_rate):
        return self.value(
            [self.value(base_values, [INF, -INF], 0.01)], [None, NAN], missing_rate
        )

    def date(self):
        return self.value(DATES, EDGE_CASE_DATES + MISSING_VALUES)

    def sale(self, missing_rate):
        return {
            "sale_id": self.text([f"S{number}" for number in range(45)]),
            "product_id": self.text([self.value(PRODUCT_IDS, MISTYPED_IDS)]),
            "quantity_sold": self.number(QUANTITIES, missing_rate),
            "vendor_id": self.text(VENDOR_IDS, missing_rate),
            "sale_date": self.date(),
            "sale_amount": self.number(AMOUNTS, missing_rate),
            "sale_currency": self.text([*CURRENCIES, "usd"]),
        }

    def pull_date(self):
        days = self.choice([0, 1, 3, 4, 5, 8, 9, 12, 13, 20])
        return {"pull_date": date(2024, 2, 26) + timedelta(days)}

    def landed_sale(self):
        return self.pull_date() | self.sale(0.4)

    def held_sale(self):
        return self.sale(0.5) | {
            "sale_id": self.text([f"S{number}" for number in range(30, 60)]),
            "reason_invalid": self.text(["Quantity Sold Missing", "Vendor ID Missing"]),
        }

    def loaded_sale(self):
        return self.sale(0.1) | {
            "product_name": self.text(EDGE_CASE_TEXTS),
            "product_price": self.value(PRICES, [None]),
            "exchange_rate": self.value(RATES, INVALID_RATES + MISSING_VALUES),
            "sale_amount_usd": self.number(AMOUNTS, 0.1),
        }

    def product(self, product_ids):
        return {
            "product_id": self.text(product_ids),
            "product_name": self.text(EDGE_CASE_TEXTS),
            "product_price": self.value(PRICES, [None], 0.15),
            "product_price_currency": self.text(CURRENCIES),
            "product_updated_date": self.date(),
        }

    def vendor(self):
        names = [
            f"{prefix}{n} "
            for n in range(25)
            for prefix in ("Shop ", " SHOP  ", "É", "é")
        ]
        return {
            "vendor_id": self.text(
                VENDOR_IDS * 3 + [f"W{number}" for number in range(40)]
            ),
            "vendor_name": self.text(names),
            "vendor_add_street": self.text(
                ["1 Mill Lane", "1  mill lane ", "2 Quay", "3 Row"]
            ),
            "vendor_add_city": self.text(["Ash", "Birch"]),
            "vendor_add_state": self.text(["North", "South"]),
            "vendor_add_country": self.text(["Aland", "ALAND", "Borea"]),
            "vendor_add_zip": self.text(["00123", "123", "77", "78"]),
            "vendor_updated_date": self.value(DATES[:3], [None, "soon"]),
        }

    def rate(self):
        return {
            "currency": self.text(["crown"]),
            "currency_code": self.text(CURRENCIES),
            "exchange_rate": self.value(RATES, INVALID_RATES + MISSING_VALUES),
            "currency_updated_date": self.date(),
        }

    def file_lines(self, count, files):
        lines = []
        for path, (delimiter, valid_fields) in files.items():
            for line_no in range(1, count + 1):
                fields = [
                    self.value([field], FIELDS, 0.2)
                    for field in [*valid_fields, "", "x"]
                ]
                n_fields = self.value([len(valid_fields)], range(len(fields) + 1))
                text = delimiter.join(fields[:n_fields])
                lines.append({"file_path": path, "line_no": line_no, "line_text": text})
        return lines
