"""Written intermediate tables and keys that hold for any documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.session import written

__all__ = ["text_key", "written"]


def text_key(text: Column) -> Column:
    """A 256-bit key of a text. Operators whose result depends on the text alone join on it, so
    null ids, repeated ids and repeated rows need no rule of their own."""
    return F.unhex(F.sha2(text, 256))
