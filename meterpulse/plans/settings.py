"""Run times of the jobs.

The landed data ends on 2025-01-06 00:00 UTC and every job runs "as of"
that instant unless told otherwise: the hourly gold refresh runs at minute 5
of every hour since the first data, inference every six hours and the drift
and backtest replays cover the last week of six-hourly runs.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

UTC = timezone.utc

AS_OF = datetime(2025, 1, 6, 0, 0, tzinfo=UTC)
FIRST_REFRESH = datetime(2024, 11, 4, 1, 5, tzinfo=UTC)
LAST_REFRESH = datetime(2025, 1, 6, 0, 5, tzinfo=UTC)
REPLAY_FIRST_RUN = datetime(2024, 12, 30, 0, 0, tzinfo=UTC)
REPLAY_LAST_RUN = datetime(2025, 1, 5, 18, 0, tzinfo=UTC)
FIRST_TRAINING = datetime(2024, 12, 22, 0, 0, tzinfo=UTC)
LAST_TRAINING = datetime(2025, 1, 5, 0, 0, tzinfo=UTC)
FIRST_INFERENCE = datetime(2024, 12, 22, 6, 0, tzinfo=UTC)
FORECAST_DAY = date(2025, 1, 6)
