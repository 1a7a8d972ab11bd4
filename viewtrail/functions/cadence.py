"""Polling intervals by video age. New videos change fastest, so they are polled most often."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from viewtrail.functions.times import to_micros

RUN_PERIOD = timedelta(minutes=5)
RUNS_PER_DAY = timedelta(days=1) // RUN_PERIOD


@dataclass(frozen=True)
class CadenceStep:
    """Polling interval for videos aged up to `max_age`, inclusive. The last step is unbounded."""

    name: str
    wait: timedelta
    max_age: timedelta | None = None


@dataclass(frozen=True)
class Cadence:
    """Polling schedule with steps in ascending age order. Methods take the age in microseconds."""

    steps: tuple[CadenceStep, ...]

    def step_name(self, age: Column) -> Column:
        return self._by_age(age, lambda step: step.name)

    def wait_micros(self, age: Column) -> Column:
        return self._by_age(age, lambda step: to_micros(step.wait)).cast("bigint")

    def interval_hours(self, age: Column) -> Column:
        """Return the polling interval in hours to two decimals, as stored in the videos table."""
        return self._by_age(age, lambda step: step.wait / timedelta(hours=1)).cast(
            "decimal(5,2)"
        )

    def _by_age(
        self, age: Column, get_value: Callable[[CadenceStep], object]
    ) -> Column:
        *bounded_steps, last_step = self.steps
        cases = (
            when(age <= to_micros(step.max_age), get_value(step))
            for step in bounded_steps
        )
        return coalesce(*cases, lit(get_value(last_step)))


THREE_STEP = Cadence(
    (
        CadenceStep("5min", wait=timedelta(hours=0.083), max_age=timedelta(hours=1)),
        CadenceStep("15min", wait=timedelta(hours=0.25), max_age=timedelta(hours=2)),
        CadenceStep("1h", wait=timedelta(hours=1)),
    )
)

# The two-hour bound is exclusive here: a video exactly two hours old is polled hourly.
TWO_STEP = Cadence(
    (
        CadenceStep(
            "15min",
            wait=timedelta(hours=0.25),
            max_age=timedelta(hours=2, microseconds=-1),
        ),
        CadenceStep("1h", wait=timedelta(hours=1)),
    )
)
