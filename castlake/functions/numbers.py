"""Aggregate functions for integer columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def lower_median(column: str) -> Column:
    """Return the exact median, using the lower of the two middle values for an even count.

    Partial aggregation shuffles a count per distinct value rather than every row, so this suits
    large groups with low-cardinality values, such as durations in days or delays in seconds.
    """
    return expr(f"percentile_disc(0.5) within group (order by `{column}`)").cast(
        "bigint"
    )
