"""Date cells from spreadsheets, as Spark expressions.

Workbook cells hold dates in several forms. :func:`sheet_date` accepts:

* ``yyyy-mm-dd``;
* ``yyyy-mm-dd 00:00:00``;
* ``d/m/yyyy`` with one or two digits for day and month;
* a whole serial number of days after 1899-12-30 (the spreadsheet epoch).

It returns a ``timestamp_ntz`` at midnight, or null when the cell is blank, in
no accepted form, or not a real calendar date (``31/02/2019``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_MIDNIGHT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"
DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
SERIAL = r"^[0-9]+\z"
BLANK = r"^\s*\z"
# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"
# The last serial taken for a date; far greater ones would overflow a timestamp.
LAST_SERIAL = 9_999_999


def _from_iso(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd").cast("timestamp_ntz")


def is_blank(cell: Column) -> Column:
    return cell.isNull() | cell.rlike(BLANK)


def sheet_date(cell: Column) -> Column:
    """The date in ``cell`` as a midnight ``timestamp_ntz``; null when blank or invalid."""
    dmy = F.concat_ws(
        "-",
        F.regexp_extract(cell, DAY_MONTH_YEAR, 3),
        F.lpad(F.regexp_extract(cell, DAY_MONTH_YEAR, 2), 2, "0"),
        F.lpad(F.regexp_extract(cell, DAY_MONTH_YEAR, 1), 2, "0"),
    )
    days = F.when(cell.try_cast("long") <= LAST_SERIAL, cell.try_cast("int"))
    serial = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days).cast("timestamp_ntz")
    return (
        F.when(cell.rlike(ISO_DATE), _from_iso(cell))
        .when(cell.rlike(ISO_MIDNIGHT), _from_iso(F.substring(cell, 1, 10)))
        .when(cell.rlike(DAY_MONTH_YEAR), _from_iso(dmy))
        .when(cell.rlike(SERIAL), serial)
    )


def is_rejected(cell: Column) -> Column:
    """A non-blank cell that :func:`sheet_date` cannot convert."""
    return ~is_blank(cell) & sheet_date(cell).isNull()


def sheet_cell_date(cell: Column, date1904: Column) -> Column:
    """The date in a workbook cell, a struct ``text, is_number``, as a midnight ``timestamp_ntz``; null if it holds none.

    A number counts the days after 1899-12-30, or after 1904-01-01 where
    ``date1904`` is true, whatever its display format. Text must be
    ``yyyy-mm-dd`` or ``dd/mm/yyyy``.
    """
    text, serial = cell["text"], F.floor(cell["text"].try_cast("double"))
    epoch = F.when(date1904, F.lit("1904-01-01")).otherwise(SERIAL_EPOCH).cast("date")
    days = F.when(serial.between(0, LAST_SERIAL), serial.cast("int"))
    return (
        F.when(cell["is_number"], F.date_add(epoch, days).cast("timestamp_ntz"))
        .when(text.rlike(ISO_DATE), _from_iso(text))
        .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy").cast("timestamp_ntz"))
    )
