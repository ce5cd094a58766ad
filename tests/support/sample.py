"""Run schedule and project filters for the sample and edge-case extracts."""

from datetime import date

from issuetrail.defaults import Defaults

SAMPLE = Defaults(
    as_of=date(2024, 5, 1),
    earlier_runs=(date(2024, 3, 1), date(2024, 4, 1)),
    included_projects="platform,storefront",
    excluded_projects="platform-legacy",
    pilot_projects="storefront",
    candidate_scopes={
        "all": ("", ""),
        "two_trees": ("platform,storefront", ""),
        "pruned": ("platform", "platform-legacy"),
        "all_but": ("", "platform"),
        "cancelled": ("platform", "platform"),
        "unmatched": ("no-such, storefront", ""),
    },
)
