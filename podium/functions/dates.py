"""Edition dates: text in one of a few known layouts to a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order: ISO, US month-first, English long form.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy", "MMMM d, yyyy"]

# Shapes of the known layouts. A text is handed to a layout's parser only when
# it has that shape, which skips the cost of failed parses.
_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
}


def parse_edition_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first reading of the text that fits one of ``formats``, else null.

    A fixed order avoids guessing the layout from the data: ``03/04/2001`` is
    always read month first, whatever other rows hold.
    """
    readings = []
    for f in formats:
        reading = F.try_to_date(c, f)
        if f in _SHAPES:
            reading = F.when(c.rlike(_SHAPES[f]), reading)
        readings.append(reading)
    return F.coalesce(*readings)


def date_month(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Month, 1 to 12, of a date text, as a 64-bit integer."""
    return F.month(parse_edition_date(c, formats)).cast("bigint")


def date_ok(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """True when the text is null or fits one of the formats."""
    return c.isNull() | parse_edition_date(c, formats).isNotNull()
