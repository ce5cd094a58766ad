"""Configuration options for a refresh."""

from dataclasses import dataclass, field
from datetime import date

from issuetrail import defaults
from issuetrail.operators.hierarchy import Scope

# Limits for frequent small runs that must keep the load on the source low.
SMALL_RUN_LIMITS = {
    "max_issues": 150,
    "max_changes": 900,
    "max_days": 10,
    "chunk_size": 300,
}


@dataclass(frozen=True)
class SyncOptions:
    """The cutoff, scope and limits of one refresh.

    as_of: the run date, in UTC. Rows created before it are loaded.
    include_projects, exclude_projects: see `Scope`. They filter issues and the snapshot but not
        the change log, so they do not provide access control.
    max_issues, max_changes: rows to load. max_days: snapshot days to add after the first.
        None means the whole backlog; 0 or less skips the stage.
    chunk_size: change rows per commit; None commits them all at once.
    keep_nulls: leave unset attributes null instead of falling back to another known value.
    arrived_before: ignore rows that reached the tracker on or after this day, to replay a past run.
    """

    as_of: date = field(default_factory=defaults.run_day)
    include_projects: str = ""
    exclude_projects: str = ""
    max_issues: int | None = None
    max_changes: int | None = None
    max_days: int | None = None
    chunk_size: int | None = None
    keep_nulls: bool = False
    arrived_before: date | None = None

    def __post_init__(self) -> None:
        if type(self.as_of) is not date:
            raise TypeError(f"as_of must be a date, not {self.as_of!r}")
        for name in ("max_issues", "max_changes", "max_days", "chunk_size"):
            limit = getattr(self, name)
            if limit is not None and type(limit) is not int:
                raise TypeError(f"{name} must be an integer or None, not {limit!r}")
        if is_disabled(self.chunk_size):
            raise ValueError("chunk_size must be positive")

    @property
    def scope(self) -> Scope:
        """The included and excluded projects as a `Scope`."""
        return Scope(self.include_projects, self.exclude_projects)


def is_disabled(limit: int | None) -> bool:
    """Return whether a limit disables its stage."""
    return limit is not None and limit <= 0
