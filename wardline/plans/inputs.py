"""Clean tables derived from a folder of raw extracts, as lazy DataFrames.

Analysis jobs start from here; Catalyst prunes the columns each job does
not use and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import cleaning
from wardline.session import compile_wide_stages
from wardline.sources.schemas import WAIT_TIMES_REQUIRED
from wardline.sources.tables import read_raw
from wardline.sources.workspace import stored


@dataclass
class CleanInputs:
    """Raw and clean admissions, ER visits and wait times of one input folder."""

    spark: SparkSession
    input_dir: str
    reuse: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        compile_wide_stages(self.spark)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            df = build()
            if self.reuse and not name.startswith("raw_"):
                # Jobs that read a clean table several times (the star build numbers
                # each dimension separately) write it once: later reads are plain
                # scans of the columns they need and hold no memory.
                df = stored(df, name)
            self._cache[name] = df
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        required = WAIT_TIMES_REQUIRED if name == "wait_times" else None
        return self._get("raw_" + name, lambda: read_raw(self.spark, self.input_dir, name, required))

    @property
    def admissions(self) -> DataFrame:
        return self._get("admissions", lambda: cleaning.clean_admissions(self.raw("admissions")))

    @property
    def er_visits(self) -> DataFrame:
        return self._get("er_visits", lambda: cleaning.clean_er_visits(self.raw("er_visits")))

    @property
    def wait_times(self) -> DataFrame:
        return self._get("wait_times", lambda: cleaning.clean_wait_times(self.raw("wait_times")))

    @property
    def risk_requests(self) -> DataFrame:
        return self.raw("risk_requests")
