"""Column expressions shared by the jobs."""

from landfall.functions.codes import SHOP_LABELS, recode
from landfall.functions.dates import lenient_day_first_date, strict_day_first_timestamp
from landfall.functions.keys import city_key, email_key, name_key, phone_key

__all__ = [
    "SHOP_LABELS",
    "recode",
    "lenient_day_first_date",
    "strict_day_first_timestamp",
    "name_key",
    "city_key",
    "email_key",
    "phone_key",
]
