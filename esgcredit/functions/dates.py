"""Parsing of feed date text into timestamps used only for ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from esgcredit.functions.text import strip

# The four accepted forms: a date; a date-time with 'T'; the same with a 1-6
# digit fraction; the same without a fraction but with a trailing 'Z'.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
ORDER_DATE_FORMS = (
    rf"^{_DATE}$",
    rf"^{_DATE}T{_TIME}$",
    rf"^{_DATE}T{_TIME}\.[0-9]{{1,6}}$",
    rf"^{_DATE}T{_TIME}Z$",
)


def parse_order_date(text: Column) -> Column:
    """Timestamp (no time zone) for the four accepted forms, else null.

    Null sorts before every real date, so unparsable text ranks oldest.
    Impossible calendar dates fail the cast and also give null.
    """
    t = strip(text)
    accepted = None
    for pattern in ORDER_DATE_FORMS:
        cond = t.rlike(pattern)
        accepted = cond if accepted is None else (accepted | cond)
    canonical = F.regexp_replace(F.regexp_replace(t, "Z$", ""), "T", " ")
    return F.when(accepted, canonical.try_cast("timestamp_ntz"))
