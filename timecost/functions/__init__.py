"""Column-level helpers: parsing service text, formatting ids, money."""

from timecost.functions.parsing import (
    elapsed_days, iso_duration_hours, service_date, service_time, utc_wall_clock,
)
from timecost.functions.text import (
    csv_field, day_label, invoice_number, sheet_id, split_title_code, split_title_name,
)

__all__ = [
    "elapsed_days", "iso_duration_hours", "service_date", "service_time", "utc_wall_clock",
    "csv_field", "day_label", "invoice_number", "sheet_id", "split_title_code", "split_title_name",
]
