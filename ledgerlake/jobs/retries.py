"""Bounded retries with exponential backoff for idempotent operations."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from ledgerlake.errors import LoadFailedError

logger = logging.getLogger(__name__)

LOG_EVERY = 5


@dataclass
class Retrier:
    """Retries the operations of one run, sharing an error count and logging every fifth error.

    Attributes:
        max_retries: Maximum number of retries after an operation's first failure.
        first_pause_seconds: Initial backoff delay, doubled for each subsequent retry.
    """

    max_retries: int = 3
    first_pause_seconds: float = 2.0
    n_errors: int = 0

    def run[T](self, operation: Callable[[], T], label: object) -> T:
        """Run ``operation`` with retries and return its result. ``label`` identifies it in errors.

        Raises:
            LoadFailedError: if retries are exhausted, chained from the last error.
        """
        retries = 0
        while True:
            try:
                return operation()
            except Exception as error:
                self._note(error, label)
                if retries >= self.max_retries:
                    message = f"loading {label} failed {retries + 1} times: {error}"
                    raise LoadFailedError(message) from error
            time.sleep(self.first_pause_seconds * 2**retries)
            retries += 1

    def attempt(self, operation: Callable[[], object], label: object) -> bool:
        """Try ``operation`` once and return whether it succeeded, for callers with a fallback."""
        try:
            operation()
        except Exception as error:
            self._note(error, label)
            return False
        return True

    def _note(self, error: Exception, label: object) -> None:
        self.n_errors += 1
        if self.n_errors % LOG_EVERY == 0:
            logger.error(
                "error %d of this run, loading %s: %s", self.n_errors, label, error
            )
