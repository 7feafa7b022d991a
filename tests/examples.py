"""Example input rows and hand-computed expected output for each report."""

from datetime import date, datetime
from hashlib import sha256

from tests.odd_rows import INF, NAN
from tests.support import march, sale

FEBRUARY, MARCH = date(2024, 2, 1), march(1)
MIDNIGHT = datetime(2024, 3, 1)
NO_QUANTITY = "Quantity Sold Missing"
NO_VENDOR = "Vendor ID Missing"


def landed(sale_id="S1", quantity=1.0, vendor="V1", day=2, **others):
    return sale(sale_id, quantity, vendor, pull_date=march(day), **others)


def loaded(usd, on="2024-03-01", **others):
    return sale("S1", 1.0, "V1", sale_date=on, sale_amount_usd=usd) | others


def product(product_id, price, since="2024-01-01", currency="USD"):
    columns = (
        "product_id",
        "product_price",
        "product_updated_date",
        "product_price_currency",
    )
    return dict(zip(columns, (product_id, price, since, currency), strict=True))


def rate(code, rate_text, since="2024-01-01"):
    return {
        "currency_code": code,
        "exchange_rate": rate_text,
        "currency_updated_date": since,
    }


def vendor(vendor_id, name=None, since=None, **address):
    details = {f"vendor_add_{field}": value for field, value in address.items()}
    return {
        "vendor_id": vendor_id,
        "vendor_name": name,
        "vendor_updated_date": since,
    } | details


def make_file_lines(path, *lines):
    return [
        {"file_path": path, "line_no": n, "line_text": t}
        for n, t in enumerate(lines, start=1)
    ]


def make_example(*expected, **tables):
    return tables, expected


# The malformed lines below are synthetic test data.
INTAKE_EXAMPLES = {
    "read_sales_dump_files": make_example(
        (
            "landing/dump_02032024/a",
            2,
            "S1",
            "P|1",
            2.0,
            None,
            MIDNIGHT,
            None,
            None,
            march(2),
        ),
        file_lines=make_file_lines(
            "landing/dump_02032024/a", "head", 'S1|"P|1"|2|nan|2024-03-01', "S2||two"
        ),
    ),
    "read_hold_files": make_example(
        ("invalid/undated/a", 3, "S1", None, None, "V1", None, 1.5, "USD", "why", None),
        file_lines=make_file_lines(
            "invalid/undated/a", "head", "", "S1,,,V1,soon,1.5,USD,why"
        ),
    ),
    "read_product_files": make_example(
        ("products/a", 3, "P2", "Rope", 3, None, None),
        file_lines=make_file_lines(
            "products/a", "head", "P1|Lamp|19.99", "P2|Rope|+3", "P3||2147483648"
        ),
    ),
    "read_vendor_files": make_example(
        ("vendors/a", 1, "V1", "Shop", None, None, None, "NA", "007", None),
        file_lines=make_file_lines("vendors/a", "V1|Shop||||NA|007"),
    ),
    "read_rate_files": make_example(
        ("rates/a", 2, "won", "KRW", "1,284.50", None),
        rate_file_lines=make_file_lines(
            "rates/a", "head", "won|KRW|1,284.50", '"euro"s|EUR', "yen|JPY|1||"
        ),
    ),
    "quarantine_malformed_lines": make_example(
        ("products/a", 2, "P1|Lamp|x|||", "surplus_fields"),
        ("vendors/a", 1, '"V1', "broken_quoting"),
        file_lines=make_file_lines("products/a", '"', "P1|Lamp|x|||")
        + make_file_lines("vendors/a", '"V1'),
    ),
    "normalize_landing_table": make_example(
        ("NA", "P1", None, None, None, None, "USD", march(2), True),
        (None, "P1", 0.0, " ", None, None, "USD", march(2), False),
        sales_landing=[
            landed("NA", NAN, "nan", sale_date="2024-02-30"),
            landed("", 0.0, " ", sale_date="NaN"),
        ],
    ),
    "delivery_calendar": make_example(
        (march(1), "_01032024", 2, None, None),
        (march(2), "_02032024", 0, march(1), "_01032024"),
        (march(3), "_03032024", 1, march(1), "_01032024"),
        sales_landing=[landed(day=1), landed(day=1), landed(day=3)],
    ),
}

HOLD_EXAMPLES = {
    "backfill_from_hold": make_example(
        ("S1", "P1", 5.0, "V1", MIDNIGHT, None, "USD", march(2), True, False),
        ("S1", "P1", None, "V1", MIDNIGHT, None, "USD", march(2), False, False),
        (None, "P1", None, "V1", MIDNIGHT, None, "USD", march(2), False, False),
        sales_landing=[landed("S1", None), landed(None, None)],
        sales_hold=[
            sale("S1", 5.0, None),
            sale("S1", None, "V2"),
            sale(None, 5.0, None),
        ],
    ),
    "released_sale_ids": make_example(
        ("S1", 2, 2, 3, True),
        sales_landing=[landed(), landed(quantity=None), landed(None)],
        sales_hold=[
            sale("S1", 5.0, None),
            sale("S1", None, "V2"),
            sale(None, 5.0, None),
        ],
    ),
    "run_row_counts": make_example(
        *[("dump", 2), ("hold", 4), ("combined", 3), ("valid", 2), ("rejected", 1)],
        *[("still_held", 1), ("enriched", 4), ("final", 2)],
        sales_landing=[landed("S1", None), landed("S2", sale_currency="XXX")],
        sales_hold=[
            sale(s, q, None) for s, q in (("S1", 5), ("S1", None), ("S3", 1), (None, 1))
        ],
        product_list=[product("P1", 1)] * 2,
        usd_rates=[rate("USD", "1")],
    ),
    "hold_aging": make_example(
        (None, 0, 2, 1, 2, 0),
        (None, 1, 1, 0, 0, 1),
        (None, -1, 1, 1, 0, 0),
        sales_landing=[landed(day=7)],
        sales_hold=[
            *[sale("S1", None, None)] * 2,
            sale(None, None, None, sale_date="2024-02-29"),
            sale("S2", None, None, sale_date="2024-03-08"),
        ],
    ),
    "held_revenue_by_vendor": make_example(
        ("V1", 2, 1, 0, 100.0, 150.0, 100.0),
        ("V2", 1, 0, 1, 0.0, 0.0, 0.0),
        sales_hold=[
            sale("held twice", 2.0, None, reason_invalid=NO_VENDOR),
            sale("held twice", 2.0, None),
            sale("no quantity", None, "V1"),
            sale("no price", None, "V2", product_id="P9"),
            sale("S1", None, "V1"),
        ],
        sales_landing=[landed("S1")],
        warehouse_sales=[sale("S0", 3.0, "V1")],
        product_list=[product("P1", 50)],
        usd_rates=[rate("USD", "1")],
    ),
    "resend_field_changes": make_example(
        ("changed", False, True, False, False, False),
        sales_hold=[
            sale("changed", 2.0, None, sale_date="2024-03-01"),
            sale("filled", None, "V1"),
        ],
        sales_landing=[
            landed("changed", 2.0),
            landed("changed", 3.0),
            landed("filled"),
        ],
    ),
    "time_to_repair": make_example(
        ("halves", march(1), NO_VENDOR, march(3), 2, 2),
        ("never", march(2), NO_QUANTITY, None, 3, 1),
        sales_landing=[
            *[landed("halves", 1.0, None, 1), landed("halves", None, "V1", 3)],
            *[landed("halves", day=5), landed("never", None, None)],
            *[landed("same day", 1.0, None), landed("same day", None, "V1")],
        ],
    ),
    "consolidate_sale_versions": make_example(
        ("S1", "P1", 3.0, "V9", MIDNIGHT, None, "USD", 4, True),
        sales_hold=[sale("S1", 9.0, "V9")],
        sales_landing=[
            landed("S1", q, None, day) for q, day in ((2.0, 1), (3.0, 1), (None, 2))
        ],
    ),
}

QUALITY_EXAMPLES = {
    "dropped_sales_report": make_example(
        ("S1", "P9", 5.0, "V1", "x", None, "XXX", march(2), "unknown_product"),
        ("S2", "P1", 1.0, "V1", "x", None, "XXX", march(2), "unknown_currency"),
        sales_landing=[
            landed(
                sale_id, qty, product_id=product_id, sale_currency="XXX", sale_date="x"
            )
            for sale_id, qty, product_id in (
                ("S1", None, "P9"),
                ("S2", 1, "P1"),
                ("S3", None, "P9"),
            )
        ],
        sales_hold=[sale("S1", 5.0, None)],
        product_list=[product("P1", 1)],
    ),
    "reference_data_faults": make_example(
        ("product_list", "P1", 3, 1, 2, 4),
        ("usd_rates", "USD", 1, 1, 2, 0),
        ("usd_rates", None, 1, 0, 0, 0),
        sales_landing=[landed()] * 2,
        product_list=[
            product("P1", 1),
            product("P1", 1),
            product("P1", None),
            product("P2", 0),
        ],
        usd_rates=[rate("USD", "0"), rate("", "1"), rate("EUR", "1")],
    ),
    "price_currency_mismatch": make_example(
        ("EUR", "USD", 2, 40.0, 40.0, 80.0),
        sales_landing=[landed(quantity=2.0)] * 2 + [landed(sale_currency="EUR")],
        product_list=[product("P1", 10, currency="EUR")],
        usd_rates=[rate("USD", "1"), rate("EUR", "0.5"), rate("EUR", "9", since=None)],
    ),
    "stated_amount_variance": make_example(
        ("S1", "P1", "V1", march(2), 998.5, 1000.0, -1.5),
        sales_landing=[
            landed(sale_amount=amount) for amount in (998.5, 1001.0, INF, None)
        ],
        product_list=[product("P1", 1000)],
    ),
    "landing_column_profile": make_example(
        (march(2), "sale_id", 3, 1, 2, 0, 0),
        (march(2), "quantity_sold", 3, 0, 1, 1, 2),
        (march(2), "vendor_id", 3, 0, 0, 2, 2),
        (march(2), "sale_amount", 3, 3, 0, 0, 0),
        *(
            (march(2), column, 3, 0, 0, 1, 3)
            for column in ("product_id", "sale_date", "sale_currency")
        ),
        sales_landing=[landed(None, 0.0), landed("", -0.0), landed("nan", NAN, "v1")],
    ),
    "double_counted_sales": make_example(
        ("S1", 3, 2, 2, march(1), march(2)),
        sales_landing=[
            *[landed(day=1), landed(sale_date="2024-03-01"), landed(quantity=2.0)],
            *[landed("S2"), landed("S2", None)],
        ],
    ),
    "late_arrival_profile": make_example(
        (march(9), 5, 1, 1, 2, 1, 8, 8),
        sales_landing=[
            landed(day=9, sale_date=f"2024-03-{day:02d}") for day in (10, 8, 7, 1, 0)
        ],
    ),
    "vendor_quality_scorecard": make_example(
        ("V1", 2, 1, 1, 0, 0, 0.5, True),
        (None, 1, 0, 0, 1, 1, 1.0, False),
        sales_landing=[
            *[landed(), landed(quantity=None, product_id=None)],
            landed(vendor="", sale_currency="usd", sale_date="soon"),
        ],
        product_list=[product("P1", 1)] * 2,
        usd_rates=[rate("USD", "1")],
        vendor_dump=[vendor("V1"), vendor("V1"), vendor("")],
    ),
    "dump_fault_alerts": make_example(
        (march(1), "quantity_sold", 4, 1, 0, 0, False),
        (march(1), "vendor_id", 4, 1, 0, 0, False),
        (march(2), "quantity_sold", 2, 1, 4, 1, False),
        (march(2), "vendor_id", 2, 2, 4, 1, True),
        sales_landing=[
            *[landed(day=1)] * 3,
            *[
                landed("S1", None, None, 1),
                landed("S1", None, None),
                landed("S1", 1.0, None),
            ],
        ],
    ),
    "quantity_outliers": make_example(
        ("S1", "P1", "V1", march(2), 13.0, 2.5, 0.5),
        sales_landing=[
            *(
                landed(quantity=quantity)
                for quantity in (2, 2, 2, 2, 2, 3, 3, 3, 12.5, 13)
            ),
            *(
                landed(quantity=quantity, product_id="P2")
                for quantity in (*[1] * 8, 0, 900)
            ),
        ],
    ),
    "reconcile_landing_with_warehouse": make_example(
        *[("S1", 1, 2, "same"), ("S2", 2, 1, "changed")],
        *[("S3", 1, 0, "not_loaded"), ("S4", 0, 1, "warehouse_only")],
        sales_landing=[
            *map(landed, ("S1", "S2", "S3")),
            landed("S2", 2.0),
            landed("S4", None),
        ],
        warehouse_sales=[
            loaded(1.0, None, sale_id=sale_id) for sale_id in ("S1", "S1", "S2", "S4")
        ],
    ),
    "redelivered_rows_by_dump": make_example(
        (march(1), march(1), 1, 1.0),
        (march(2), march(1), 1, 0.5),
        (march(2), march(2), 1, 0.5),
        sales_landing=[landed(day=1), landed(), landed(), landed(quantity=2.0)],
    ),
    "overstated_revenue_by_month": make_example(
        (MARCH, 5, 1, 1, 27.0, 10.0, 4.0, 13.0),
        warehouse_sales=[
            *map(loaded, (10, 10, 4)),
            *(loaded(n, sale_id=None) for n in (1, 2)),
        ],
    ),
    "match_returns_to_sales": make_example(
        (
            "S1",
            "P1",
            -2.0,
            "V1",
            MIDNIGHT,
            None,
            "USD",
            march(2),
            MIDNIGHT,
            2.0,
            "matched",
        ),
        (
            "S1",
            "P1",
            -3.0,
            "V1",
            MIDNIGHT,
            None,
            "USD",
            march(2),
            MIDNIGHT,
            2.0,
            "exceeds_sale",
        ),
        (
            "S1",
            "P1",
            -1.0,
            "V2",
            MIDNIGHT,
            None,
            "USD",
            march(2),
            None,
            None,
            "no_sale",
        ),
        sales_landing=[
            *[landed(quantity=-2.0), landed(quantity=-3.0), landed("S1", -1.0, "V2")],
            *[
                landed(quantity=2.0),
                landed("S1", 9.0, "V2", sale_date="2024-03-01 00:00:01"),
            ],
        ],
        warehouse_sales=[loaded(1.0, "2024-02-01", quantity_sold=9.0)],
    ),
    "recover_garbled_sale_dates": make_example(
        (march(2), "01/03/2024", 2, 2, march(1)),
        (march(2), "02/04/2024", 1, 1, date(2024, 2, 4)),
        (march(2), "soon", 1, 0, None),
        sales_landing=[
            landed(sale_date=text)
            for text in (*["01/03/2024"] * 2, "02/04/2024", "soon", "")
        ],
    ),
    "suggest_currency_codes": make_example(
        ("V1", "HEN", 1, None, "rate_missing"),
        ("V1", "OWL", 1, None, "rate_missing"),
        ("V1", " hen", 1, "HEN", "spelling"),
        ("V1", "UDS", 1, "USD", "vendor"),
        ("V1", None, 1, "USD", "vendor"),
        sales_landing=[
            landed(sale_currency=code)
            for code in ("USD", "USD", "HEN", "OWL", " hen", "UDS", "")
        ],
        usd_rates=[rate("USD", "1")],
        usd_rate_history=[rate("HEN", "3")],
        product_list=[product("P1", 1, currency="OWL")],
    ),
}

CATALOG_EXAMPLES = {
    "merge_product_updates": make_example(
        ("P1", None, 1, "USD", MIDNIGHT, "kept"),
        ("P2", None, None, "USD", MIDNIGHT, "updated"),
        ("P3", None, 3, "USD", None, "inserted"),
        product_list=[product("P1", 1, "2024-03-01"), product("P2", 2, "2024-03-01")],
        product_updates=[
            product("P1", 9),
            product("P2", None, "2024-03-01"),
            product("P3", 3, ""),
        ],
    ),
    "product_price_history": make_example(
        ("P1", MIDNIGHT, datetime(2024, 3, 20), 5),
        ("P1", datetime(2024, 3, 20), datetime(2024, 3, 30), 6),
        ("P1", datetime(2024, 3, 30), None, 5),
        product_list=[product("P1", 5, "2024-03-01"), product("P1", 9, "2024-03-20")],
        product_updates=[
            product("P1", p, f"2024-03-{d}") for p, d in ((5, 10), (6, 20), (5, 30))
        ],
    ),
    "price_as_of_sale_date": make_example(
        ("S1", "P1", 2.0, "V1", MIDNIGHT, 10.0, "USD", 5, MIDNIGHT),
        ("S1", "P1", 1.0, "V1", datetime(2024, 2, 1), None, "USD", None, None),
        sales_landing=[
            landed(quantity=2.0),
            landed(sale_date="2024-02-01"),
            landed(vendor=None),
        ],
        product_list=[product("P1", 9, "2024-03-01")],
        product_updates=[
            product("P1", 5, "2024-03-01"),
            product("P1", 7, "2024-03-01 00:00:01"),
        ],
    ),
    "recover_unlisted_product_sales": make_example(
        ("S1", "P2", 1.0, "V1", "2024-03-01 00:00:00", 201.0, "USD", 201, "200", 1.01),
        sales_landing=[landed(), landed(product_id="P2")],
        product_list=[product("P1", None)],
        product_updates=[
            product("P1", 1),
            product("P2", 201),
            product("P2", 999, "soon"),
        ],
        usd_rates=[rate("USD", "200")],
    ),
    "suggest_product_ids": make_example(
        ("P1", 2, 2, "P12"),
        ("1P2", 1, 0, None),
        sales_landing=[
            landed(product_id=product_id) for product_id in ("P1", "P1", "1P2", "P12")
        ],
        product_list=[product(product_id, 1) for product_id in ("P12", "P12", "p1")],
    ),
    "sales_with_vendor_details": make_example(
        ("S1", "P1", "V1", MIDNIGHT, 1.0, "New", None, None, None, None, "007", True),
        ("S1", "P1", "V2", MIDNIGHT, 1.0, None, None, None, None, None, None, False),
        warehouse_sales=[loaded(1.0), loaded(1.0, vendor_id="V2")],
        vendor_dump=[
            vendor("V1", "Old", city="Ash"),
            vendor("V1", "New", "2024-01-01", zip="007"),
        ],
    ),
    "vendor_duplicate_groups": make_example(
        *[
            ("V1", "V1", 3),
            ("V2", "V1", 3),
            ("V3", "V1", 3),
            ("V4", "V4", 1),
            ("V5", "V5", 1),
        ],
        vendor_dump=[
            *[vendor("V1", "The  Shop"), vendor("V4", " "), vendor("V5", " ")],
            vendor("V2", "the shop ", street="1 Row", zip="7", country="A"),
            vendor("V3", "Other", street="1 ROW", zip="7", country="a"),
        ],
    ),
}

REVENUE_EXAMPLES = {
    "daily_revenue_by_currency": make_example(
        (MARCH, "USD", 3, 1, 1, 0.5, 0.01),
        (None, "USD", 1, 0, 0, 0.0, 0.0),
        warehouse_sales=[
            *[
                loaded(1.005, sale_amount=1.5),
                loaded(-1.0, sale_amount=-1.0, quantity_sold=-1.0),
            ],
            *[loaded(NAN, "2024-03-01 23:59:59"), loaded(INF, "soon")],
        ],
    ),
    "revenue_rollup_by_region": make_example(
        (0, None, None, None, 3, 2, 7.0),
        *[(1, "A", None, None, 2, 1, 3.0), (2, "A", "N", None, 2, 1, 3.0)],
        (3, "A", "N", "Ash", 2, 1, 3.0),
        *((depth, None, None, None, 1, 1, 4.0) for depth in (1, 2, 3)),
        warehouse_sales=[loaded(1.0), loaded(2.0), loaded(4.0, vendor_id="V2")],
        vendor_dump=[
            vendor("V1", country="A", state=state, city="Ash") for state in "MN"
        ],
    ),
    "top_products_by_month": make_example(
        *((FEBRUARY, rank, f"P{rank + 9}", 1, 1.0, None) for rank in range(1, 11)),
        (MARCH, 1, "P20", 2, 4.0, 11),
        warehouse_sales=[
            *(loaded(1.0, "2024-02-29", product_id=f"P{n}") for n in range(10, 21)),
            *[loaded(2.0, product_id="P20")] * 2,
        ],
    ),
    "vendor_revenue_trend": make_example(
        ("V1", date(2024, 2, 29), 1.0, 1.0, 1.0),
        ("V1", march(6), 2.0, 3.0, 2.0),
        ("V1", march(7), -4.0, -2.0, -2.0),
        warehouse_sales=[
            loaded(1.0, "2024-02-29"),
            loaded(2.0, "2024-03-06"),
            loaded(-4.0, "2024-03-07"),
        ],
    ),
    "product_revenue_concentration": make_example(
        *[("A", 3.0, 1, 3.0, 0.75), ("B", 3.0, 2, 6.0, 1.5), ("C", -2.0, 3, 4.0, 1.0)],
        warehouse_sales=[
            loaded(usd, product_id=p) for p, usd in zip([*"BAC", ""], (3, 3, -2, 9))
        ],
    ),
    "revenue_at_current_rates": make_example(
        (MARCH, "USD", 2, 2.0, 4.0, 3.0),
        warehouse_sales=[loaded(1.0, sale_amount=6.0)] * 2
        + [loaded(None, sale_amount=6.0)],
        usd_rates=[rate("USD", "2"), rate("USD", "4"), rate("USD", "0", "2024-02-02")],
    ),
    "convert_at_sale_date_rate": make_example(
        ("S1", MIDNIGHT, "USD", 201.0, 9.0, 200.0, datetime(2024, 1, 1), 1.01),
        ("S1", None, "USD", 201.0, 9.0, None, None, None),
        warehouse_sales=[
            loaded(9.0, day, sale_amount=201.0) for day in ("2024-03-01", "soon")
        ],
        usd_rate_history=[
            *[rate("USD", "200"), rate("USD", "30")],
            *[rate("USD", "suspended", "2024-03-01"), rate("USD", "1", "2024-03-02")],
        ],
    ),
    "price_volume_rate_effects": make_example(
        ("P1", "USD", MARCH, 2.0, 1.5, 0.5, 1.5),
        warehouse_sales=[
            *[
                loaded(8.0, "2024-02-10", sale_amount=4.0),
                loaded(1.0, "2024-05-01", sale_amount=1),
            ],
            *[loaded(6.0, sale_amount=6.0)] * 2,
        ],
    ),
    "vendor_silent_spells": make_example(
        ("V1", march(2), march(15), 14, False),
        ("V1", march(17), march(30), 14, True),
        warehouse_sales=[
            loaded(1.0, f"2024-03-{day:02d}", vendor_id=vendor_id)
            for vendor_id, day in (("V1", 1), ("V1", 16), ("V2", 16), ("V2", 30))
        ],
    ),
    "price_change_response": make_example(
        ("P1", march(2), 5, 6, 3.0, 0.0, 2, 1),
        ("P1", march(9), 6, 7, 0.0, None, 1, 0),
        sales_landing=[
            landed(day=2),
            landed(quantity=2.0, day=3),
            landed(quantity=2.0, day=4),
        ],
        warehouse_sales=[
            *[loaded(1.0), *[loaded(1.0, "2024-02-28", sale_id="S2")] * 3],
            loaded(1.0, "2024-03-04", sale_id="S3", product_id="P2"),
        ],
        product_list=[product("P1", 5)],
        product_updates=[
            product("P1", 6, "2024-03-02"),
            product("P1", 7, "2024-03-09"),
        ],
    ),
    "archive_warehouse_by_month": make_example(
        (MARCH, 2, 1, MIDNIGHT, datetime(2024, 3, 31, 23, 59, 59), 3.01),
        (None, 1, 0, None, None, 0.0),
        warehouse_sales=[
            loaded(1.005),
            loaded(2.0, "2024-03-31 23:59:59"),
            loaded(INF, "soon", sale_id="nan"),
        ],
    ),
    "audit_sample_by_currency": make_example(
        ("USD", "S1", sha256(b"audit:S1").hexdigest(), 1, 1, 1.0),
        warehouse_sales=[loaded(1.0), loaded(2.0), loaded(1.0, sale_id=None)],
    ),
}

EXAMPLES = (
    INTAKE_EXAMPLES
    | HOLD_EXAMPLES
    | QUALITY_EXAMPLES
    | CATALOG_EXAMPLES
    | REVENUE_EXAMPLES
)
