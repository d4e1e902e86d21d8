"""Field normalisation applied when exports are landed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the raw ``edited`` field is reduced to a boolean.
#   'edit_time': true only when the field holds something other than 'false'
#   'not_null' : true whenever the field is present, 'false' included (a
#                parity mode for histories built that way)
EDITED_MODES = ("edit_time", "not_null")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edited_flag(raw, mode: str = "edit_time") -> Column:
    """Reduce raw ``edited`` ('false' or an edit time) to a boolean."""
    raw = _col(raw)
    if mode == "not_null":
        return raw.isNotNull()
    if mode != "edit_time":
        raise ValueError(f"edited mode must be one of {EDITED_MODES}, not {mode!r}")
    stripped = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.coalesce(F.lower(stripped) != F.lit("false"), F.lit(False))


def author_to_string(author) -> Column:
    """The author as a string; a missing author becomes the string 'None'."""
    return F.coalesce(_col(author).cast("string"), F.lit("None"))
