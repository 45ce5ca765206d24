"""Column expressions: built-in Spark functions only, so they stay inside codegen."""

from cardmart.functions.dates import (
    is_real_date, lateness_days, purchase_date, timeid, timeid_date, utc_date, year_month,
)
from cardmart.functions.money import to_cents
from cardmart.functions.text import (
    format_phone, full_street_address, mask_card, parse_instant, title_case, standard_type,
)

__all__ = [
    "format_phone", "full_street_address",
     "is_real_date", "lateness_days",
    "mask_card", "parse_instant", "purchase_date",
    "standard_type", "timeid", "timeid_date", "title_case", "to_cents", "utc_date", "year_month",
]
