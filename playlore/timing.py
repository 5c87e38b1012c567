"""Timing utilities for computations that share steps.

A shared step runs once, for the first caller. Each caller records the step's full duration
instead of its own wait time, so timings do not depend on execution order.
"""

import time
from collections.abc import Hashable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field


@dataclass
class TimingRecord:
    """Durations, in seconds, of a block's own work and of each shared step that it used."""

    own_seconds: float = 0.0
    steps: dict[Hashable, float] = field(default_factory=dict)
    waits: list[tuple[float, float]] = field(default_factory=list)

    @property
    def seconds(self) -> float:
        """The total duration had the block run all shared steps itself."""
        return self.own_seconds + sum(self.steps.values())


_active_timing: ContextVar[TimingRecord | None] = ContextVar("open_bill", default=None)


@contextmanager
def billed() -> Iterator[TimingRecord]:
    """Time a block. The yielded record is complete only after the block exits."""
    timing = TimingRecord()
    work_start = time.perf_counter()
    token = _active_timing.set(timing)
    try:
        yield timing
    finally:
        _active_timing.reset(token)
    # Wait intervals from different threads may overlap.
    for start, stop in [*sorted(timing.waits), (time.perf_counter(), 0.0)]:
        timing.own_seconds += max(start - work_start, 0.0)
        work_start = max(work_start, stop)


def record_shared_steps(steps: Mapping[Hashable, float], wait_start: float) -> None:
    """Add shared step durations to the active timing record, if any, in place of the wait time."""
    if timing := _active_timing.get():
        timing.steps.update(steps)
        timing.waits.append((wait_start, time.perf_counter()))
