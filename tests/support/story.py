"""A synthetic two-issue dataset, small enough to verify by hand.

Issue 1 is created on 1 January at 10:00, started on the 2nd, closed and unassigned on the 3rd and
commented on the 4th. Issue 2 is created unassigned at midnight on the 2nd and assigned a day later.
"""

from datetime import date, datetime

AS_OF = date(2024, 1, 6)


def january(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def make_issue(issue_id: int, created_on: datetime, **overrides) -> dict:
    default_ids = dict.fromkeys(
        ["tracker_id", "project_id", "priority_id", "status_id", "author_id"], 1
    )
    return {
        "id": issue_id,
        "created_on": created_on,
        "arrived_on": created_on,
        **default_ids,
        **overrides,
    }


def make_journal(
    journal_id: int, issue_id: int, created_on: datetime, **overrides
) -> dict:
    references = {"journalized_id": issue_id, "journalized_type": "Issue", "user_id": 1}
    timestamps = {"created_on": created_on, "arrived_on": created_on}
    return {"id": journal_id, **references, **timestamps, **overrides}


def make_detail(
    detail_id: int,
    journal_id: int,
    prop_key: str,
    old_value,
    new_value,
    kind: str = "attr",
) -> dict:
    change = {
        "property": kind,
        "prop_key": prop_key,
        "old_value": old_value,
        "value": new_value,
    }
    return {"id": detail_id, "journal_id": journal_id, **change}


def make_example_tables() -> dict[str, list[dict]]:
    return {
        "issues": [
            make_issue(1, january(1, 10), status_id=5),
            make_issue(2, january(2), assigned_to_id=2),
        ],
        "journals": [
            make_journal(10, 1, january(2, 9), notes=""),
            make_journal(11, 2, january(3)),
            make_journal(12, 1, january(3, 15), notes="done"),
            make_journal(13, 1, january(4, 8), notes="thanks"),
        ],
        "journal_details": [
            make_detail(1, 10, "status_id", "1", "2"),
            make_detail(2, 11, "assigned_to_id", None, "2"),
            make_detail(3, 12, "status_id", "2", "5"),
            make_detail(4, 12, "assigned_to_id", "1", None),
            make_detail(5, 12, "7", "", "Fixed", kind="cf"),
        ],
        "projects": [{"id": 1, "identifier": "core", "name": "Core"}],
        "users": [
            {"id": 1, "login": "ann", "lastname": "Annson"},
            {"id": 2, "login": "", "lastname": "Ops Team"},
        ],
        "trackers": [{"id": 1, "name": "Bug"}],
        "issue_statuses": [
            {"id": 1, "name": "New", "is_closed": False},
            {"id": 2, "name": "Doing", "is_closed": False},
            {"id": 5, "name": "Closed", "is_closed": True},
        ],
        "enumerations": [{"id": 1, "name": "Normal", "type": "IssuePriority"}],
        "custom_fields": [{"id": 7, "type": "IssueCustomField", "name": "Resolution"}],
    }
