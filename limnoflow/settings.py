"""Deployment settings: thresholds, project labels, dates and output directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Physics:
    """Thresholds for the three lake metrics.

    Attributes:
        density_cutoff: A lake is mixed if top and bottom density differ by less, in kg/m3.
        min_gradient: Minimum density gradient of a seasonal thermocline, in kg/m3 per metre.
        peak_fraction: The same minimum, as a fraction of the profile's maximum gradient.
        min_temperature_range: Minimum temperature range for a profile to have a thermocline.
        seasonal: Whether a deeper density step takes precedence over the steepest one.
        grid_step: Layer thickness in metres used to integrate stability.
    """

    density_cutoff: float = 0.1
    min_gradient: float = 0.1
    peak_fraction: float = 0.15
    min_temperature_range: float = 1.0
    seasonal: bool = True
    grid_step: float = 0.1

    def __post_init__(self) -> None:
        if not self.grid_step > 0:
            raise ValueError(f"grid_step must be positive, not {self.grid_step}")


@dataclass(frozen=True)
class Project:
    """Labels attached to published forecasts. A ledger may contain multiple projects."""

    project_id: str = "lakecast"
    duration: str = "P1D"


@dataclass(frozen=True)
class Blocks:
    """Block sizes for splitting ensemble-wide or cross-lake computations across tasks.

    Attributes:
        members: Approximate number of members per block. A task compares at most two blocks.
        lakes: Number of lakes that each task samples from when bootstrapping.
        exact_spread: Whether the energy score compares all pairs of blocks, which is quadratic in
            the number of members. Otherwise members are only compared within their block, which
            is exact for a single block and accurate to a fraction of a percent for several.
    """

    members: int = 1024
    lakes: int = 8192
    exact_spread: bool = False

    def __post_init__(self) -> None:
        if min(self.members, self.lakes) < 1:
            raise ValueError(f"blocks cannot be empty: {self}")


@dataclass(frozen=True)
class Settings:
    """Configuration for a named query, apart from its input tables.

    Dates are fixed rather than read from the system clock, so that queries over a snapshot of the
    tables are reproducible.

    Attributes:
        today: The issue date whose runs are reprocessed even if already published.
        training_cutoff: Models are trained on earlier dates and applied from this date onward.
        output_dir: Directory for output files, reports and fitted models. By default each query
            uses a new directory under ``spark.checkpoint.dir``.
        interval: Trigger interval for streaming queries, such as ``"5 minutes"``. By default a
            query processes all available files and then stops.
    """

    project: Project = Project()
    physics: Physics = Physics()
    today: date = date(2024, 11, 10)
    training_cutoff: date = date(2024, 11, 4)
    output_dir: str | None = None
    interval: str | None = None
    blocks: Blocks = Blocks()


DEFAULT_SETTINGS = Settings()
