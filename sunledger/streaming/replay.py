"""Replay historical readings through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import to_epoch_minutes
from sunledger.functions.sql import double
from sunledger.streaming.runner import Inbox

NUM_DELIVERIES = 3

_ARRIVAL_MINUTE = to_epoch_minutes("received_at")


def replay(
    inbox: Inbox,
    start_query: Callable[[], StreamingQuery],
    n_deliveries: int = NUM_DELIVERIES,
    **tables: DataFrame,
) -> None:
    """Write the named tables to the inbox in ``n_deliveries`` similarly sized chunks, in received_at order.

    After each chunk, the query resumes from its checkpoint, processes the new files and stops. Use this
    to backfill a new incremental table; the query can continue with live files afterwards.
    """
    arrivals_df = reduce(
        DataFrame.union,
        (df.selectExpr(f"{_ARRIVAL_MINUTE} AS at") for df in tables.values()),
    )
    boundaries = arrivals_df.approxQuantile(
        "at", [k / n_deliveries for k in range(1, n_deliveries)], 0.01
    )
    for lower_bound, upper_bound in pairwise(
        [float("-inf"), *sorted(set(boundaries)), float("inf")]
    ):
        for name, df in tables.items():
            chunk_df = df.where(
                f"{_ARRIVAL_MINUTE} > {double(lower_bound)} AND {_ARRIVAL_MINUTE} <= {double(upper_bound)}"
            )
            chunk_df.write.mode("append").parquet(inbox.path(name))
        start_query().awaitTermination()
