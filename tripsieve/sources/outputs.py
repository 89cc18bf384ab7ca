"""Output directory layout for a cleaning run."""

from dataclasses import dataclass

from tripsieve.sources import storage


@dataclass(frozen=True)
class OutputFolder:
    """Output table paths for one run. A run overwrites only its own tables."""

    root: str

    @property
    def trips(self) -> str:
        return storage.join(self.root, "trips")

    @property
    def hourly(self) -> str:
        return storage.join(self.root, "avg_speed_per_hour")

    @property
    def quarantine(self) -> str:
        return storage.join(self.root, "quarantine")
