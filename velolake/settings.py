"""Thresholds and defaults shared across jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime

POLL_INTERVAL_S = 60

# Displacements under this many metres are position jitter, not movements.
MIN_DISTANCE_M = 60

# Reports never read the system clock, which keeps them reproducible. This is their default
# as-of time; the CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2025, 6, 3, 8, tzinfo=UTC)

# Log lines and metric samples are retained for 14 days before the expiry as-of time, which callers can override.
RETENTION_HOURS = 336
DEFAULT_EXPIRY_AS_OF = datetime(2025, 6, 17, 7, 30, tzinfo=UTC)

# Default training cutoffs: the models train on trips and station polls before these times.
DEFAULT_TRIP_SPLIT = datetime(2025, 5, 19, tzinfo=UTC)
DEFAULT_STOCK_SPLIT = datetime(2025, 6, 1, tzinfo=UTC)


@dataclass(frozen=True)
class LoadSettings:
    """Options for jobs that write history tables. `min_distance_m` is clamped to at least 60 m."""

    poll_interval_s: int = POLL_INTERVAL_S
    min_distance_m: float = MIN_DISTANCE_M
    store_raw_json: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "min_distance_m", max(self.min_distance_m, MIN_DISTANCE_M)
        )
