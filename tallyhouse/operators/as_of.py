"""As-of (point-in-time) join: match each row to the latest event on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    date_col: str,
    event_date_col: str,
) -> DataFrame:
    """Join each row of `df` to the latest event with the same key on or before its date.

    Event columns are null if there is no match. An event with a null date precedes all dates.

    Both inputs must already be unique by key and date. They are unioned and sorted once, with no
    pairwise join, and window size is bounded by the number of dates even for hot keys.
    """
    event_columns = [column for column in events.columns if column not in on]
    timeline = df.withColumn("_asks", F.lit(True)).unionByName(
        events.select(
            *on,
            F.col(event_date_col).alias(date_col),
            F.lit(False).alias("_asks"),
            F.struct(*event_columns).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*on)
        .orderBy(F.asc_nulls_first(date_col), "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_event", F.last("_event", ignorenulls=True).over(running_window)
        )
        .filter("_asks")
        .select(*df.columns, "_event.*")
    )
