"""Text normalisation for comparing app names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised_name(c: Column | str) -> Column:
    """Trim white space, collapse inner runs to one space and lower-case.

    Accents and other characters are kept, so only case and spacing are ignored.
    """
    text = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))
