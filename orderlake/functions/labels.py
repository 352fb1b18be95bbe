"""Display labels for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euro_label(value: Column) -> Column:
    """Whole euros, half to even, thousands separated by spaces: ``1234.5 -> '1 234 €'``.

    Rounding happens before formatting, so a value that rounds to zero never
    prints as ``-0``; negatives keep a leading ``-``; NULL stays NULL.
    """
    whole = F.bround(value, 0).cast("decimal(38,0)")
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.translate(F.format_number(whole, 0), ",", " "), F.lit(" €"))
    )
