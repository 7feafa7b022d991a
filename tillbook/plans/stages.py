"""The three stages of the daily batch, which exchange data only through files.

    dump + previous hold  --ingest-->   valid sales + next hold
    valid + product list  --price-->    enriched sales
    enriched + rates      --publish-->  final sales, the CSV export and the warehouse

Each stage is idempotent and can run on its own: it overwrites its outputs for the pull date and
leaves its inputs unchanged. Malformed lines in any delivery it reads go to the date's quarantine.
Each stage returns its output row counts, collected during the write.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.dates import with_normalized_sale_date
from tillbook.functions.missing import NULL_MARKERS
from tillbook.operators.hold import backfill_stored, build_next_hold, get_valid_sales
from tillbook.operators.pricing import convert_to_usd, price_sales
from tillbook.plans.layout import Layout, parse_pull_date, format_date_suffix
from tillbook.session import run_concurrently
from tillbook.sources import delimited, folders
from tillbook.sources.delimited import FileFormat
from tillbook.sources.export import Export
from tillbook.sources.lines import Delivery, validate_files, read_records
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import CsvTable, Table, empty_dataframe
from tillbook.sources.warehouse import Warehouse

RowCounts = dict[str, int]

# File format for each delivery kind. Keys match the path attributes of `Layout`.
DELIVERY_FORMATS = {
    "dump": delimited.DUMP_FILES,
    "hold": delimited.HOLD_FILES,
    "products": delimited.PRODUCT_FILES,
    "rates": delimited.RATE_FILES,
    "vendors": delimited.VENDOR_FILES,
}


@dataclass(frozen=True)
class DailyBatch:
    """The daily sales batch, rooted at one base folder.

    Attributes:
        base: The root folder for deliveries and outputs.
        layout: Path templates relative to `base`.
        multiline: Delivery kinds whose quoted values may contain line breaks. A malformed record
            in one of these fails the run. For all other kinds, malformed lines are quarantined.
        use_hold: Whether to backfill a dump from the previous hold or validate it on its own.
        keep_unidentified: Whether to retain held rows without a sale id indefinitely.
        missing: Strings treated as null in deliveries.
        compress: Whether to gzip intermediate CSV files. The export is never compressed.
    """

    spark: SparkSession = field(repr=False)
    base: str
    layout: Layout = Layout()
    multiline: Collection[str] = ()
    use_hold: bool = True
    keep_unidentified: bool = False
    missing: Sequence[str] = NULL_MARKERS
    compress: bool = True

    def __post_init__(self) -> None:
        if not set(self.multiline) <= DELIVERY_FORMATS.keys():
            raise ValueError(
                f"multiline must list some of {', '.join(DELIVERY_FORMATS)}"
            )

    def ingest(self, pull_date: date) -> RowCounts:
        """Stage one: backfill the dump from the hold and split it into valid sales and a new hold.

        Sale dates are normalized to the long format, or left empty if they cannot be parsed.
        """
        self.refuse_overlap(pull_date)
        self._refuse_late_dump(pull_date)
        with Scratch(self.spark) as scratch:
            kinds = ("dump", "hold")
            read_tasks = (
                partial(self.read, kind, pull_date, scratch) for kind in kinds
            )
            deliveries = dict(
                zip(kinds, run_concurrently(self.spark, *read_tasks), strict=True)
            )
            dump_df, hold_df = (
                with_normalized_sale_date(delivery.records)
                for delivery in deliveries.values()
            )
            backfilled = backfill_stored(dump_df, hold_df, scratch)
            next_hold_df = build_next_hold(
                backfilled, hold_df, keep_unidentified=self.keep_unidentified
            )
            outputs = {
                "valid": (self.valid(pull_date), get_valid_sales(backfilled)),
                "hold": (self.hold(pull_date), next_hold_df),
            }
            return self._store(pull_date, outputs, deliveries)

    def price(self, pull_date: date, products: Delivery | None = None) -> RowCounts:
        """Stage two: enrich valid sales with product name and price, and compute their amounts.

        Pass `products` to reuse a product list that has already been read for this date.
        """
        self.refuse_overlap(pull_date)
        valid_df = read_stage_output(self.valid(pull_date))
        with Scratch(self.spark) as scratch:
            products = products or self.read("products", pull_date, scratch)
            outputs = {
                "enriched": (
                    self.enriched(pull_date),
                    price_sales(valid_df, products.records),
                )
            }
            return self._store(pull_date, outputs, {"products": products})

    def publish(
        self, pull_date: date, warehouse: Warehouse, resume: bool = False
    ) -> RowCounts:
        """Stage three: convert sales to US dollars, export them and load them into the warehouse.

        The warehouse loads each pull date only once, so `loaded` is 0 on a rerun. With `resume`,
        the final sales and export are reused if the enriched files and rates are unchanged.
        """
        self.refuse_overlap(pull_date)
        enriched_df = read_stage_output(self.enriched(pull_date))
        final_table = self.final(pull_date)
        with Scratch(self.spark) as scratch:
            rates = self.read("rates", pull_date, scratch)
            input_digest = _digest(*enriched_df.inputFiles(), _checksum(rates.records))
            if resume and [
                path.endswith(input_digest) for path in final_table.locations()
            ] == [True]:
                final_task = final_table.read().count
            else:
                converted_df = convert_to_usd(enriched_df, rates.records)
                batch_id = f"{len(final_table.batches())}-{input_digest}"
                final_task = partial(
                    _overwrite_and_count, final_table, converted_df, batch_id
                )
            quarantine_task = partial(self._store, pull_date, {}, {"rates": rates})
            final_count, quarantine_counts = run_concurrently(
                self.spark, final_task, quarantine_task
            )
        row_counts = {"final": final_count} | quarantine_counts
        final_df = final_table.read()
        _, is_loaded = run_concurrently(
            self.spark,
            partial(self.export().replace, final_df, _digest(*final_df.inputFiles())),
            partial(warehouse.append, final_df, pull_date.isoformat()),
        )
        return row_counts | {"loaded": row_counts["final"] if is_loaded else 0}

    def read(self, kind: str, pull_date: date, scratch: Scratch) -> Delivery:
        """Read a date's delivery of a kind in `DELIVERY_FORMATS`, valid while `scratch` is open.

        The hold is the latest one before that date, or empty on the first run. To import an
        external hold, place it at the hold path as plain CSV files.
        """
        path = self.delivery_path(kind, pull_date)
        file_format = self.file_format(kind)
        if path is not None and kind not in self.multiline:
            records_df, malformed_df = validate_files(
                self.spark, path, file_format, scratch
            )
            return Delivery(records_df.select(*file_format.schema.names), malformed_df)
        if path is not None:
            records_df = read_records(self.spark, path, file_format, scratch)
        elif hold_date := self.last_hold_date(before=pull_date):
            records_df = scratch.store(read_stage_output(self.hold(hold_date)))
        else:
            records_df = empty_dataframe(self.spark, schemas.HOLD)
        return Delivery(records_df, empty_dataframe(self.spark, schemas.FAULTY_LINE))

    def delivery_path(self, kind: str, pull_date: date) -> str | None:
        """Return a delivery's path for a date, or None for a hold not delivered externally."""
        if kind != "hold":
            return self.path(getattr(self.layout, kind), pull_date)
        hold_date = self.last_hold_date(before=pull_date)
        return (
            self.hold(hold_date).path
            if hold_date and not self.hold(hold_date).is_begun()
            else None
        )

    def file_format(self, kind: str) -> FileFormat:
        """Return the file format for a delivery kind, using the batch's null markers."""
        return replace(DELIVERY_FORMATS[kind], missing=self.missing)

    def dump_dates(self) -> list[date]:
        """Return the pull dates that have a dump, oldest first."""
        return self._dates(self.layout.dump)

    def last_hold_date(self, before: date = date.max) -> date | None:
        """Return the latest hold date prior to `before`, however old, or None on the first run."""
        hold_dates = self._dates(self.layout.hold) if self.use_hold else []
        return max((day for day in hold_dates if day < before), default=None)

    def hold(self, pull_date: date) -> Table:
        """Return the table of sales on hold after this date's run, with their hold reasons."""
        return self._csv_table(self.layout.hold, pull_date, schemas.HOLD)

    def hold_archive(self) -> Table:
        """Return the archive table of expired hold rows."""
        return Table(self.spark, self.path(self.layout.hold_archive), schemas.HOLD)

    def valid(self, pull_date: date) -> Table:
        """Return the table of complete sales for a date."""
        return self._csv_table(self.layout.valid, pull_date, schemas.SALE)

    def quarantine(self, pull_date: date, kind: str = "dump") -> Table:
        """Return the table of malformed lines for a date and delivery kind."""
        quarantine_dir = self.path(self.layout.quarantine, pull_date)
        return Table(self.spark, f"{quarantine_dir}/{kind}", schemas.FAULTY_LINE)

    def enriched(self, pull_date: date) -> Table:
        """Return the table of priced sales for a date."""
        return self._csv_table(self.layout.enriched, pull_date, schemas.ENRICHED)

    def final(self, pull_date: date) -> Table:
        """Return the table of sales in US dollars for a date."""
        return Table(self.spark, self.path(self.layout.final, pull_date), schemas.FINAL)

    def export(self) -> Export:
        """Return the export of final sales for the most recently published date."""
        return Export(self.spark, self.path(self.layout.export), schemas.FINAL)

    def path(self, template: str, pull_date: date | None = None) -> str:
        """Resolve a layout template to a full path."""
        relative_path = (
            template.format(suffix=format_date_suffix(pull_date))
            if pull_date
            else template
        )
        return f"{self.base.rstrip('/')}/{relative_path}"

    def refuse_overlap(self, pull_date: date) -> None:
        """Raise if an output path overlaps an input path or another output path."""
        folders.refuse_overlap(
            self.spark,
            inputs=(self.path(template, pull_date) for template in self.layout.inputs),
            outputs=(
                self.path(template, pull_date) for template in self.layout.outputs
            ),
        )

    def _csv_table(self, template: str, pull_date: date, schema: StructType) -> Table:
        return CsvTable(
            self.spark, self.path(template, pull_date), schema, self.compress
        )

    def _store(
        self,
        pull_date: date,
        outputs: dict[str, tuple[Table, DataFrame]],
        deliveries: Mapping[str, Delivery],
    ) -> RowCounts:
        """Write a stage's outputs and quarantine its malformed input lines concurrently."""
        outputs = outputs | {
            f"quarantined_{kind}": (
                self.quarantine(pull_date, kind),
                delivery.faulty_lines,
            )
            for kind, delivery in deliveries.items()
            if kind not in self.multiline
        }
        write_tasks = (
            partial(_overwrite_and_count, *output) for output in outputs.values()
        )
        return dict(
            zip(outputs, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def _dates(self, template: str) -> list[date]:
        parent, pattern = re.match(r"(.*?)([^/]*\{suffix\}[^/]*)", template).groups()
        names = folders.list_names(self.spark, self.path(parent))
        return sorted(filter(None, (parse_pull_date(name, pattern) for name in names)))

    def _refuse_late_dump(self, pull_date: date) -> None:
        hold_dates = self._dates(self.layout.hold) if self.use_hold else []
        if hold_dates and hold_dates[-1] > pull_date and pull_date not in hold_dates:
            raise ValueError(
                f"the hold has moved on to {hold_dates[-1]}, so incomplete sales of {pull_date} would be"
                " lost; deliver that dump under a new pull date"
            )


def read_stage_output(table: Table) -> DataFrame:
    """Read a stage's output. Raise if it was never written, rather than returning no rows."""
    if not table.exists():
        raise FileNotFoundError(
            f"{table.path} is not finished; run the stage that writes it first"
        )
    return table.read()


def _overwrite_and_count(
    table: Table, rows: DataFrame, batch: str | None = None
) -> int:
    observation = Observation()
    table.replace(rows.observe(observation, F.count("*").alias("rows")), batch)
    return observation.get["rows"]


def _checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum of the rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    return str(rows.agg(F.sum(row_hash)).first()[0])


def _digest(*values: str) -> str:
    return sha256("\n".join(sorted(values)).encode()).hexdigest()[:16]
