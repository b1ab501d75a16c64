"""Run identity: the run id and the one load time stamped on a run's rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunStamp:
    run_id: str
    loaded_at: dt.datetime

    @classmethod
    def scheduled(cls, day: dt.date, seconds_after: int = 5) -> "RunStamp":
        """The daily scheduled run whose interval ends on ``day`` at 17:00 UTC (00:00 UTC+7)."""
        start = dt.datetime(day.year, day.month, day.day, 17, 0, 0)
        return cls(f"scheduled__{day.isoformat()}T17:00:00+00:00", start + dt.timedelta(seconds=seconds_after))


# The run the reports describe, and the last run that produced the stored
# cleaned taps they start from.
DAILY_RUN = RunStamp.scheduled(dt.date(2025, 7, 24))
PRIOR_RUN = RunStamp.scheduled(dt.date(2025, 7, 16))
