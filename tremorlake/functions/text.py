"""String expressions for surrogate keys, labels and delimited lists."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    nullif,
    split,
    translate,
)

# Placeholder for nulls in a surrogate key. Existing keys depend on this exact string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the column values joined by ``-``. The result is never null."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws("-", *parts))


def nan_to_null(label: Column | str) -> Column:
    """Replace the exact string ``nan``, which boundary files use for missing names, with null."""
    return nullif(label, lit("nan"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that the result is locale-independent."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def list_items(text: Column | str) -> Column:
    """Split a comma-delimited string such as ``,a,b,`` into its non-empty items."""
    return array_remove(split(text, ","), "")
