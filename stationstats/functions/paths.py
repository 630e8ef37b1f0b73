"""Facts taken from a file's path rather than from its lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """Last segment of a ``/``-separated path or URI."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def file_year(path: Column | str) -> Column:
    """The year a yearly file covers: the first four characters of its base name.

    The date field inside the line is never consulted, so a ``2016-late.csv``
    file counts as 2016 whatever its lines say. A base name that does not start
    with four ASCII digits raises an error instead of guessing.
    """
    path = F.col(path) if isinstance(path, str) else path
    prefix = F.substring(base_name(path), 1, 4)
    bad_name = F.raise_error(
        F.concat(F.lit("file name does not start with a four-digit year: "), F.coalesce(path, F.lit("<null>")))
    )
    # Four characters, none left once the ASCII digits are removed: cheaper per
    # line than a regular expression.
    four_digits = (F.length(prefix) == 4) & (F.translate(prefix, "0123456789", "") == "")
    return F.when(four_digits, prefix.cast("int")).otherwise(bad_name.cast("int"))
