"""Rating scale bounds, validation and clipping."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Ratings range from zero to five stars.
MIN_RATING = 0.0
MAX_RATING = 5.0


def on_scale(rating: Column) -> Column:
    """Check whether a rating is in the valid range. Never true for null or NaN."""
    return rating.between(MIN_RATING, MAX_RATING)


def clip(prediction: Column) -> Column:
    """Clip a prediction to the rating range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        when(prediction > MAX_RATING, MAX_RATING)
        .when(prediction < MIN_RATING, MIN_RATING)
        .otherwise(prediction)
    )
