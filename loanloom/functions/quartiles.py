"""Order statistics of a short sorted array, such as the values of a rolling window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An outlier lies more than this many interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 1.5


def quantile(sorted_values: Column, fraction: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if the array is empty."""
    position = (F.size(sorted_values) - 1) * fraction
    lower_index = F.floor(position)
    upper_index = F.ceil(position)
    low, high = (
        F.get(sorted_values, index.cast("int")).cast("double")
        for index in (lower_index, upper_index)
    )
    return low + (high - low) * (position - lower_index)


def outlier_count(
    values: Column, lower_quartile: Column, upper_quartile: Column
) -> Column:
    """Count the ``values`` that lie strictly outside the IQR fences."""
    margin = (upper_quartile - lower_quartile) * IQR_MULTIPLIER
    outliers = F.filter(
        values,
        lambda value: (value < lower_quartile - margin)
        | (value > upper_quartile + margin),
    )
    return F.size(outliers).cast("bigint")
