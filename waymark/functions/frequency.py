"""Map change intervals to the sitemap protocol's `changefreq` labels."""

from pyspark.sql import Column
from pyspark.sql.functions import when

CHANGEFREQ_LABELS = (
    "always",
    "hourly",
    "daily",
    "weekly",
    "monthly",
    "yearly",
    "never",
)

# A decimal number with optional leading spaces, sign and exponent. Casting alone would also
# accept "1d", "NaN" and trailing whitespace.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def change_frequency(interval_days: Column) -> Column:
    """Map the days between changes to a label. Zero means "never changed"; null stays null."""
    return (
        when((interval_days == 0) | (interval_days > 91), "yearly")
        .when(interval_days > 14, "monthly")
        .when(interval_days > 3.5, "weekly")
        .when(interval_days.isNotNull(), "daily")
    )


def label_if_numeric(changefreq: Column) -> Column:
    """Convert numeric strings (days between changes) to labels, leaving other values unchanged."""
    label = change_frequency(changefreq.try_cast("double"))
    return when(changefreq.rlike(_NUMBER_PATTERN), label).otherwise(changefreq)
