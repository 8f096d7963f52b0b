"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.operators import windows
from tillworks.sources.scratch import materialize


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    values: Sequence[str],
) -> DataFrame:
    """Add to each row the latest non-null ``values`` from events with the same key at or before the row's time.

    ``row_order`` and ``event_order`` each name a time column and a tiebreaker id column. Rows and events are
    unioned and forward-filled per key instead of joined, so the cost scales with their sum, not their product.
    """

    def to_timeline(
        source: DataFrame,
        order_cols: tuple[str, str],
        is_row: bool,
        columns: Sequence[str],
    ) -> DataFrame:
        time_col, tiebreak_col = order_cols
        return source.select(
            *columns,
            col(time_col).alias("_time"),
            lit(is_row).alias("_is_row"),
            col(tiebreak_col).alias("_id"),
        )

    event_timeline = to_timeline(events, event_order, False, [key, *values])
    timeline = to_timeline(df, row_order, True, df.columns).unionByName(
        event_timeline.withColumnsRenamed({name: f"_set_{name}" for name in values}),
        allowMissingColumns=True,
    )
    forward_filled = windows.over(
        materialize(timeline),
        by=[key],
        order=["_time", "_is_row"],
        tiebreak="_id",
        **{name: windows.previous(f"_set_{name}") for name in values},
    )
    return forward_filled.filter("_is_row").select(*df.columns, *values)
