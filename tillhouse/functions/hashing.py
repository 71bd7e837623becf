"""Row hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(name: str) -> Column:
    """Cast a column to string for hashing, replacing null with an empty string."""
    return F.expr(f"coalesce(string({name}), '')")


def concat_columns(*columns: str) -> Column:
    """Concatenate columns into a ``|``-delimited string. Equal strings give equal row hashes."""
    return F.concat_ws("|", *map(as_text, columns))


def row_hash(*columns: str) -> Column:
    """Return the lowercase hex MD5 digest of ``concat_columns``."""
    return F.md5(concat_columns(*columns))
