"""Run settings.

A run is fixed by one row of a settings table (``run_config``): the period
size, the cut-off month, the gift-type exclusion rule, the split share, the
model window and the planning budget. Settings are tiny and are read once on
the Spark driver; data never is.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

STEPS = ("M", "Q", "Y")
OBJECTIVES = ("rms", "mean")


@dataclass(frozen=True)
class RunConfig:
    """Settings of one analysis run.

    ``cut_off_date`` is the first day of the last month of history; that whole
    month is included. ``frequency_lookback`` is the number of periods, the
    current one included, over which frequency and monetary value are taken;
    by default 60 months, 4 quarters or 1 year. ``type_pattern`` is a regular expression
    that ignores letter case unless ``type_regex`` or ``type_case_sensitive`` says otherwise.
    """

    run_id: int = 1
    time_step: str = "M"
    cut_off_date: dt.date = dt.date(2025, 6, 1)
    sample_fraction: float = 1.0
    test_size: float = 0.2
    window_size: int = 24
    exclude_one_time_donors: bool = False
    decay_coefficient: float = 0.9
    type_pattern: str = "Donation"
    match_pattern: bool = False
    exclude_nans: bool = True
    horizon: int = 12
    objective: str = "rms"
    budget: int = 7
    lower_bound: int = 0
    upper_bound: int = 1
    seed: int = 42
    frequency_lookback: int | None = None
    type_case_sensitive: bool = False
    type_regex: bool = True

    def __post_init__(self) -> None:
        if self.time_step not in STEPS:
            raise ValueError(f"time_step must be one of {STEPS}, got {self.time_step!r}")
        if self.objective not in OBJECTIVES:
            raise ValueError(f"objective must be one of {OBJECTIVES}, got {self.objective!r}")
        if not 0.0 <= self.decay_coefficient <= 1.0:
            raise ValueError("decay_coefficient must lie in [0, 1]")
        if self.horizon < 1 or self.horizon > self.window_size:
            raise ValueError("horizon must lie between 1 and window_size")
        if self.lower_bound < 0 or self.upper_bound < self.lower_bound:
            raise ValueError("contact bounds must satisfy 0 <= lower_bound <= upper_bound")
        if isinstance(self.cut_off_date, dt.datetime):
            object.__setattr__(self, "cut_off_date", self.cut_off_date.date())

    @property
    def lookback(self) -> int:
        if self.frequency_lookback is not None:
            return self.frequency_lookback
        return {"M": 60, "Q": 4, "Y": 1}[self.time_step]

    @property
    def recency_days(self) -> int:
        """Days per recency unit: 30 for months, 90 for quarters, 365 for years."""
        return {"M": 30, "Q": 90, "Y": 365}[self.time_step]

    @property
    def history_end(self) -> dt.date:
        """First day after history: the month after the cut-off month."""
        c = self.cut_off_date
        return dt.date(c.year + (c.month // 12), c.month % 12 + 1, 1)

    @property
    def plan_rows(self) -> int:
        """Real rows a donor needs for a planning window: W - H + 1."""
        return self.window_size - self.horizon + 1

    def replace(self, **changes) -> "RunConfig":
        return dataclasses.replace(self, **changes)

    def to_json(self) -> str:
        d = dataclasses.asdict(self)
        d["cut_off_date"] = self.cut_off_date.isoformat()
        return json.dumps(d, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "RunConfig":
        d = json.loads(text)
        d["cut_off_date"] = dt.date.fromisoformat(d["cut_off_date"])
        return RunConfig(**d)


_FIELDS = {f.name for f in dataclasses.fields(RunConfig)}


def load_run_config(settings: DataFrame, run_id: int) -> RunConfig:
    """Read one run's settings row (a handful of scalars) into a RunConfig."""
    rows = settings.filter(settings.run_id == run_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"run_config must hold exactly one row for run_id {run_id}")
    values = {k: v for k, v in rows[0].asDict().items() if k in _FIELDS}
    return RunConfig(**values)


def all_run_configs(settings: DataFrame) -> list[RunConfig]:
    """Every run of a settings table. The table is a few rows of settings."""
    rows = settings.collect()
    return [RunConfig(**{k: v for k, v in r.asDict().items() if k in _FIELDS}) for r in rows]
