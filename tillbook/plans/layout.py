"""Input and output paths of the daily batch."""

from dataclasses import dataclass
from datetime import date, datetime

from tillbook.sources.export import REPLACED_SUFFIX

_SUFFIX_FORMAT = "_%d%m%Y"


@dataclass(frozen=True)
class Layout:
    """Path templates relative to the base folder. `{suffix}` is the pull date as _ddMMyyyy.

    A delivery may be a folder of files or a single file.
    """

    dump: str = "landing/dump{suffix}"
    products: str = "products"
    rates: str = "rates"
    vendors: str = "vendors"

    hold: str = "invalid/invalid_{suffix}"
    valid: str = "valid/valid_{suffix}"
    quarantine: str = "quarantine/quarantine_{suffix}"
    enriched: str = "enriched/enriched_{suffix}"
    final: str = "final/final_{suffix}"
    export: str = "export"
    journal: str = "runs/run{suffix}"
    audit: str = "audit/audit_{suffix}"
    hold_archive: str = "hold_archive"

    def __post_init__(self) -> None:
        # Without a date in the path, a run would overwrite the hold it is reading.
        for template in (self.dump, *self._dated_outputs):
            if "{suffix}" not in template:
                raise ValueError(
                    f"{template} needs a {{suffix}} to keep pull dates apart"
                )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The paths written by upstream systems."""
        return self.dump, self.products, self.rates, self.vendors

    @property
    def outputs(self) -> tuple[str, ...]:
        """The paths written by the batch."""
        replaced_exports = self.export.rstrip("/") + REPLACED_SUFFIX
        return *self._dated_outputs, self.export, replaced_exports, self.hold_archive

    @property
    def _dated_outputs(self) -> tuple[str, ...]:
        stage_outputs = (
            self.hold,
            self.valid,
            self.quarantine,
            self.enriched,
            self.final,
        )
        return *stage_outputs, self.journal, self.audit


def format_date_suffix(pull_date: date) -> str:
    """Format a pull date as a path suffix, such as _01032024."""
    return f"_{pull_date.day:02d}{pull_date.month:02d}{pull_date.year:04d}"


def parse_pull_date(name: str, pattern: str) -> date | None:
    """Parse the pull date from `name`, or return None if it does not match `pattern` exactly."""
    try:
        parsed = datetime.strptime(
            name, pattern.replace("%", "%%").format(suffix=_SUFFIX_FORMAT)
        )
    except ValueError:
        return None
    return (
        parsed.date()
        if pattern.format(suffix=format_date_suffix(parsed)) == name
        else None
    )
