"""Process-wide defaults for job parameters.

By default, jobs run as of today, assume no earlier runs, and include all projects. Applications
with a fixed schedule or fixed project lists can set them once with `configure`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Any


@dataclass(frozen=True)
class Defaults:
    """Default values for omitted job parameters.

    as_of: the run date, treated as an incomplete day; None means today in UTC.
    earlier_runs: previous run dates, for jobs that rebuild a warehouse one run at a time.
    included_projects, excluded_projects: project filters for scoped jobs.
    pilot_projects: the narrower project list that was loaded before those filters applied.
    candidate_scopes: named pairs of include and exclude lists to compare.
    """

    as_of: date | None = None
    earlier_runs: Sequence[date] = ()
    included_projects: str = ""
    excluded_projects: str = ""
    pilot_projects: str = ""
    candidate_scopes: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {"all": ("", "")}
    )


_current = Defaults()


def configure(defaults: Defaults) -> None:
    """Set the defaults for the current process."""
    global _current
    _current = defaults


def resolve_setting(name: str, given: Any = None) -> Any:
    """Return `given`, or the configured default for `name` if `given` is None."""
    return getattr(_current, name) if given is None else given


def run_day(given: date | None = None) -> date:
    """Return the run date: `given`, else the configured `as_of`, else today in UTC."""
    return resolve_setting("as_of", given) or datetime.now(UTC).date()


def resolve_previous_run(given: date | None, as_of: date) -> date:
    """Return the previous run date: `given`, else the latest of `earlier_runs`, else `as_of`."""
    return given or max(_current.earlier_runs, default=as_of)
