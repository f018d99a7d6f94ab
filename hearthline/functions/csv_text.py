"""Split CSV records into fields when each file has its own header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma, an optional quoted part (group 1) and any text before the next comma (group 2).
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of untrimmed fields.

    A field starting with a double quote is quoted, with inner quotes escaped by doubling.
    Backslashes are literal. ``from_csv`` is unsuitable because it needs a fixed field count.
    """
    delimited = F.concat(F.lit(","), line)
    unquoted = F.zip_with(
        F.regexp_extract_all(delimited, F.lit(_FIELD_PATTERN), 1),
        F.regexp_extract_all(delimited, F.lit(_FIELD_PATTERN), 2),
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
