"""Argument validation and logging shared by all jobs."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


@contextmanager
def job(name: str, **required: object) -> Iterator[None]:
    """Reject empty ``required`` arguments, then log the job's outcome. Failures are re-raised."""
    missing = [
        argument for argument, value in required.items() if value is None or value == ""
    ]
    if missing:
        raise ValueError(f"{name}: missing argument: {', '.join(missing)}")
    start_time = time.monotonic()
    log.info("%s started", name)
    try:
        yield
    except Exception:
        log.exception("%s failed", name)
        raise
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)
