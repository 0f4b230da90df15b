"""Column expressions shared by all jobs. Everything here stays JVM-side."""

from paisaline.functions.money import json_integer, rupees_to_paise, strict_integer
from paisaline.functions.hashing import md5_key, md5_row_hash
from paisaline.functions.timefn import (
    BUSINESS_TZ,
    business_date,
    business_hour,
    business_hour_start,
    instant_from_text,
    micros_since_epoch,
    month_index,
    months_between_calendar,
    minutes_between_boundaries,
    to_utc_ntz,
)

__all__ = [
    "BUSINESS_TZ",
    "business_date",
    "business_hour",
    "business_hour_start",
    "instant_from_text",
    "json_integer",
    "md5_key",
    "md5_row_hash",
    "micros_since_epoch",
    "month_index",
    "months_between_calendar",
    "minutes_between_boundaries",
    "rupees_to_paise",
    "strict_integer",
    "to_utc_ntz",
]
