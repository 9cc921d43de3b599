"""Cut a sequence by its ids, so that what belongs to one session or visitor need not meet in one task.

Questions about order ("which view came next", "how many visits so far") are
answered within each slice, and the slices of a key are then connected by one
small row each. A usual session lies in one slice or two; a crawler's views
spread over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slice_of(ids: DataFrame, column: str, *, slices: int = 64) -> Column:
    """The slice of ``column``, rising with it: the range of its values in ``ids`` is cut into equal parts.

    Ids are given in the order of recording, so equal parts hold similar numbers of rows. Should they not,
    the work is split less evenly; results stay the same.
    """
    bounds = ids.agg(F.struct(F.min(column).alias("low"), F.max(column).alias("high"))).scalar()
    number = F.width_bucket(F.col(column), bounds["low"], bounds["high"], F.lit(slices))
    return F.coalesce(number, F.lit(0)).cast("int")
