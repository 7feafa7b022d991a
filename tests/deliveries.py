"""A small sales dataset, written as input files under the base directory of a daily batch."""

from collections.abc import Iterable, Mapping
from datetime import date

from tests.support import march, sale, write_delimited
from tillbook.plans.stages import DailyBatch
from tillbook.sources import delimited

PRODUCTS = [
    {"product_id": "P1", "product_name": 'Lamp, "tall" | brass', "product_price": 201},
    {"product_id": "P2", "product_name": "Rope", "product_price": 3},
]
EXCHANGE_RATES = [
    {"currency_code": "USD", "exchange_rate": "1"},
    {"currency_code": "JPY", "exchange_rate": "200"},
]
# One sale arrives as two partial records, separated by a day with no dump.
DUMPS = {
    march(1): [sale("halves", 1.0, None), sale("first", 2.0, "V1", product_id="P2")],
    march(3): [
        sale("halves", None, "V2", sale_currency="JPY"),
        sale("waiting", None, "V1"),
    ],
    march(4): [sale("twice", 1.0, "V1")] * 2
    + [sale("unlisted", 1.0, "V1", product_id="P9")],
}
EXPECTED_LOADED_ROWS = {("first", 6.0): 1, ("halves", 1.01): 1, ("twice", 201.0): 2}


def write_input_files(
    batch: DailyBatch, dumps: Mapping[date, Iterable[Mapping]]
) -> DailyBatch:
    """Write the product list, exchange rates and given sales dumps, then return the batch."""
    layout = batch.layout
    write_delimited(
        f"{batch.path(layout.products)}/list.dat", delimited.PRODUCT_FILES, PRODUCTS
    )
    write_delimited(
        f"{batch.path(layout.rates)}/rates.dat", delimited.RATE_FILES, EXCHANGE_RATES
    )
    for day, sales in dumps.items():
        write_delimited(
            f"{batch.path(layout.dump, day)}/sales.dat", delimited.DUMP_FILES, sales
        )
    return batch
