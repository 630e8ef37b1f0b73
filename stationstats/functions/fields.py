"""Splitting and cleaning the comma-separated observation line.

A line is ``station_id,yyyyMMdd,element,value,m_flag,q_flag,s_flag,obs_time``.
Fields are addressed by position; there is no quoting and no header handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: every code point from U+0000 to
# U+0020 (control characters and the space). U+FEFF and other Unicode spaces stay.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x00, 0x21))


def trim_text(column: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, keeping case and inner characters."""
    return F.btrim(F.col(column) if isinstance(column, str) else column, F.lit(TRIM_CHARACTERS))


def line_fields(line: Column | str, max_fields: int | None = None) -> Column:
    """Split a line on commas, dropping trailing empty fields.

    Trailing commas are removed before the split, so ``"a,b,c,,,"`` gives three
    fields. Fields that hold only blanks are not empty and are kept. With
    ``max_fields`` the split stops there and the last element holds the rest of
    the line, so a caller that reads only the first fields does not pay for
    splitting a long tail.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line, F.lit(","))
    return F.split(trimmed, ",", max_fields) if max_fields else F.split(trimmed, ",")


def field(fields: Column, position: int) -> Column:
    """The trimmed field at a 0-based position, or null when the line is shorter."""
    return trim_text(F.get(fields, position))


def signed_long(text: Column) -> Column:
    """``text`` as a 64-bit integer when it is an optional sign and ASCII digits, else null.

    ``try_cast`` parses strictly whatever the ANSI setting: ``+007`` is 7,
    while ``12.5``, ``1e3``, ``NaN``, non-ASCII digits and values beyond 64 bits
    give null. Callers trim the text first; the cast itself would also trim
    U+007F, which is no part of a number.
    """
    return F.when(~text.contains("\x7f"), text.try_cast("long"))


def is_signed_long_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits that fit in 64 bits."""
    return signed_long(text).isNotNull()
