"""Text expressions: header-name normalisation and value cleansing.

Everything here builds Spark ``Column`` expressions, so it runs inside whole-stage
codegen on the executors and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by cleansing: the C0 controls U+0000..U+001F and DEL U+007F.
CONTROL_CHARS = r"[\x{0000}-\x{001F}\x{007F}]"

# A header name keeps only ASCII digits and lower-case letters; every other run of
# characters becomes one underscore.  A name that is left empty becomes this one.
NAME_RUN = "[^0-9a-z]+"
EMPTY_NAME = "col"


def normalize_name(name: Column) -> Column:
    """Lower-case, collapse each run outside ``0-9a-z`` to ``_``, strip outer ``_``.

    ``"  Order ID!! "`` -> ``order_id``; ``"!!!"`` -> ``col``; ``"Größe"`` -> ``gr_e``.
    """
    snake = F.regexp_replace(F.lower(name), NAME_RUN, "_")
    stripped = F.regexp_replace(snake, "^_+|_+$", "")
    return F.when(stripped == "", F.lit(EMPTY_NAME)).otherwise(stripped)


def normalize_header(header: Column) -> Column:
    """Normalise every name of an ``array<string>`` header, keeping positions."""
    return F.transform(header, normalize_name)


def normalize_name_py(name: str) -> str:
    """The same rule as :func:`normalize_name`, for names already on the driver
    (a DataFrame's own column names)."""
    import re

    snake = re.sub(NAME_RUN, "_", name.lower())
    stripped = snake.strip("_")
    return stripped or EMPTY_NAME


def strip_controls(value: Column) -> Column:
    """Delete U+0000..U+001F and U+007F; tabs and newlines are deleted, not replaced."""
    return F.regexp_replace(value, CONTROL_CHARS, "")


def trim_spaces(value: Column) -> Column:
    """Remove leading and trailing U+0020 only (no-break and zero-width spaces stay).

    A blank string becomes ``''``, not NULL.
    """
    return F.trim(value, F.lit(" "))


def cleanse(value: Column) -> Column:
    """Strip controls first, then trim, so spaces behind a control character go too."""
    return trim_spaces(strip_controls(value))


def empty_as_null(value: Column) -> Column:
    """CSV cannot tell an empty field from a missing one: both read back as NULL."""
    return F.when(value != "", value)
