"""Run a load function over the consecutive intervals of a window, with bounded retries."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from math import ceil

from ledgerlake.jobs.retries import Retrier
from ledgerlake.plans.intervals import DEFAULT_INTERVAL, TimeWindow


def run_intervals(
    load: Callable[..., object],
    window: TimeWindow,
    length: timedelta = DEFAULT_INTERVAL,
    *args: object,
    retrier: Retrier | None = None,
    intervals_per_call: int = 1,
    **kwargs: object,
) -> None:
    """Call ``load(start, end, *args, **kwargs)`` for each interval, in order.

    A failed interval is retried before the next one starts, so the load must be idempotent. Use
    ``Table.append_run``, ``Table.replace_where`` or a merge on complete keys to ensure this.

    A load that handles interval boundaries itself can take batches of up to ``intervals_per_call``
    intervals. A failed batch is recursively bisected and retried, down to single intervals.

    Raises:
        LoadFailedError: if an interval exhausts its retries. Earlier intervals are already loaded.
    """
    retrier = retrier or Retrier(max_retries=5)

    def load_or_bisect(batch_window: TimeWindow) -> None:
        load_batch = partial(
            load, batch_window.start, batch_window.end, *args, **kwargs
        )
        n_intervals = batch_window.count(length)
        if n_intervals == 1:
            retrier.run(load_batch, batch_window)
        elif not retrier.attempt(load_batch, batch_window):
            for half in batch_window.split(length * ceil(n_intervals / 2)):
                load_or_bisect(half)

    for batch_window in window.split(length * intervals_per_call):
        load_or_bisect(batch_window)
