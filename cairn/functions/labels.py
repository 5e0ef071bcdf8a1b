"""Label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def high_income(income: Column | str) -> Column:
    """1 when the income text, with outer blanks and then one trailing dot removed, is ``>50K``; else 0.

    The survey's test file ends its labels with a dot (`` >50K.``), so an exact
    match would mark every test row negative.  Case is not folded.
    """
    c = F.col(income) if isinstance(income, str) else income
    cleaned = F.regexp_replace(F.trim(c), r"\.$", "")
    return F.when(cleaned == F.lit(">50K"), F.lit(1)).otherwise(F.lit(0)).cast("int")
