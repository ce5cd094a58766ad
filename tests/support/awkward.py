"""Generate a random tracker dataset with a high proportion of edge cases.

All data, including the malformed text, is synthetic.
"""

from base64 import b64encode
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

HOT_ISSUE_ID = 1
HOT_USER_ID = 1
PRIVATE_TEXT = "made-up private remark"

START = datetime(2024, 1, 20)
N_DAYS = 102
BOUNDARY_TIMES = [
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31),
    datetime(2024, 4, 1),
    datetime(2024, 4, 30),
    datetime(2024, 4, 30, 0, 0, 0, 1),
    datetime(2024, 4, 30, 23, 59, 59, 999_999),
    datetime(2024, 5, 1),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    r"\N",
    'a\t"b"\r\nc\\',
    r"\\t\n",
    "señal 🙂",
    "x" * 300,
]
EDGE_CASE_IDS = [
    None,
    "",
    "x2",
    "2 ",
    " 2",
    "2\n",
    "+2",
    "-2",
    "2.0",
    "002",
    "٢",
    "999",
    "9" * 23,
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-4-1",
    "2024-04",
    "0000-01-01",
    "2024-04-01 00:00:00",
]
EDGE_CASE_TIMES = [
    "NULL",
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
]
EDGE_CASE_BASE64 = [
    "",
    "NULL",
    "QQ",
    "QQ=",
    "QUJD ",
    "Q!UJD",
    "QQ==QUJD",
    "=QUJ",
    "Q===",
    "====",
    "/w==",
]
EDGE_CASE_ESCAPES = [
    "",
    "NULL",
    r"a\tb",
    r"a\\tb",
    r"\\\n",
    r"\x",
    "end\\",
    r"\tb",
    '"quoted"',
]

STATUSES = ["New", "Doing", "Waiting", "Done", "Dropped", "Done"]
CLOSED_STATUS_IDS = (4, 5)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the extract tables in the format that `write_extract` expects."""
    random = Random(seed)
    projects = _projects()
    issues = _issues(random, [project["id"] for project in projects])
    journals, details = _random_log(
        random, issues, [project["id"] for project in projects]
    )
    logins = ["bot", "ann", "Ann", "", "", None, "NULL", "tab\there", "bo", "cy"]
    priorities = [
        ("Low", 1),
        ("Normal", 2),
        ("High", 3),
        ("High", 0),
        ("Unranked", None),
    ]
    return {
        "issues": issues,
        "journals": journals,
        "journal_details": details,
        "projects": projects,
        "users": _assign_ids({"login": login, "lastname": "Crew"} for login in logins),
        "trackers": _assign_ids({"name": name} for name in ["Bug", "Étude", ""]),
        "issue_statuses": _assign_ids(
            {"name": name, "is_closed": status_id in CLOSED_STATUS_IDS}
            for status_id, name in enumerate(STATUSES, 1)
        ),
        "enumerations": _assign_ids(
            [
                {"name": name, "type": "IssuePriority", "sort_order": rank}
                for name, rank in priorities
            ]
            + [{"name": "Low", "type": "Other", "sort_order": 9}, {"name": "Untyped"}]
        ),
        "custom_fields": [
            {"id": 7, "type": "IssueCustomField", "name": "Resolution"},
            {"id": 8, "type": "ProjectCustomField", "name": "Resolution"},
            {"id": 9, "type": "IssueCustomField", "name": "resolution"},
        ],
        "change_dump": _random_dump(random, _random_change_fields),
        "issue_dump": _random_dump(random, _random_issue_fields),
    }


def _assign_ids(rows) -> list[dict]:
    return [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def _maybe_edge_case(
    random: Random, default, edge_cases: list, probability: float = 0.15
):
    return random.choice(edge_cases) if random.random() < probability else default


def _random_timestamps(random: Random, progress: float) -> dict:
    """Return an arrival time roughly in ID order and an event time often shifted or on a boundary."""
    arrival = START + timedelta(days=progress * N_DAYS + random.uniform(0, 0.7))
    shifted = [arrival + timedelta(days=random.uniform(-40, 4)) for _ in range(4)]
    boundaries = [time for time in BOUNDARY_TIMES if time < arrival + timedelta(days=5)]
    midnight = datetime(arrival.year, arrival.month, arrival.day)
    event_time = _maybe_edge_case(
        random, arrival, [*shifted, *boundaries, midnight], 0.2
    )
    return {"created_on": event_time, "arrived_on": arrival}


def _projects() -> list[dict]:
    deep_chain = {child: parent for parent, child in pairwise([2, *range(20, 31)])}
    cycles = {6: 7, 7: 8, 8: 6, 9: 8, 10: 10}
    orphans = {11: 404, 12: 11}
    parents = {
        1: None,
        2: 1,
        3: None,
        4: 1,
        5: 3,
        13: None,
        **deep_chain,
        **cycles,
        **orphans,
    }
    identifiers = {
        1: "platform",
        2: "platform-legacy",
        3: "storefront",
        7: "storefront",
    }
    identifiers |= {11: "Platform", 13: " storefront"}
    names = ["Core", "core", "Core ", 'In\\Out\t"Bay"', "", "Büro", "Web"]
    return [
        {
            "id": key,
            "parent_id": parent,
            "identifier": identifiers.get(key),
            "name": names[key % 7],
        }
        for key, parent in parents.items()
    ]


def _issues(random: Random, project_ids: list[int]) -> list[dict]:
    ids = [-2, 0, *range(1, 400, 2), 2**40]
    issues = [
        {
            "id": issue_id,
            "tracker_id": random.randint(1, 4),
            "project_id": random.choice([*project_ids, 404]),
            "priority_id": random.randint(1, 8),
            "status_id": random.choice([1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7]),
            "assigned_to_id": random.choice([None, *range(1, 12)]),
            "author_id": random.randint(1, 11),
            "due_date": random.choice(
                [None, date(2024, 3, 15), date(2024, 4, 30), date.max]
            ),
            "start_date": date(2024, 1, 1),
            "estimated_hours": random.choice([None, 0.5, 8.0]),
            "subject": PRIVATE_TEXT,
            "description": random.choice([PRIVATE_TEXT, *EDGE_CASE_TEXTS]),
            **_random_timestamps(random, index / len(ids)),
        }
        for index, issue_id in enumerate(ids)
    ]
    issues[ids.index(HOT_ISSUE_ID)].update(project_id=1, created_on=START)
    issues[20]["created_on"] = None
    return issues


def _random_log(
    random: Random, issues: list[dict], project_ids: list[int]
) -> tuple[list, list]:
    issue_ids = [issue["id"] for issue in issues]
    journals, details = [], []

    def add_journal(progress: float, changes: list[tuple], **overrides) -> None:
        journal = {
            "journalized_id": _maybe_edge_case(
                random, random.choice([*issue_ids, 404]), [HOT_ISSUE_ID], 0.35
            ),
            "journalized_type": _maybe_edge_case(
                random, "Issue", ["Message", "issue"], 0.04
            ),
            "user_id": _maybe_edge_case(
                random, random.randint(1, 11), [HOT_USER_ID], 0.3
            ),
            "notes": random.choice([PRIVATE_TEXT, "", *EDGE_CASE_TEXTS]),
            **_random_timestamps(random, progress),
            **overrides,
            "id": 3 * len(journals) - 3 + (2**35 if progress > 0.9 else 0),
        }
        journals.append(journal)
        for change in random.sample(changes, len(changes)):
            fields = dict(zip(("property", "prop_key", "value", "old_value"), change))
            details.append({"journal_id": journal["id"], **fields})

    for index in range(2_000):
        changes = [
            _random_change(random, issue_ids, project_ids)
            for _ in range(random.randint(0, 3))
        ]
        add_journal(index / 2_000, changes)
        if index % 40 == 0:
            add_journal(
                index / 2_000,
                _maybe_edge_case(random, changes, [changes * 2], 0.3),
                **journals[-1],
            )
    open_ids = [
        issue["id"]
        for issue in issues[2:]
        if issue["status_id"] not in CLOSED_STATUS_IDS
    ]
    for source_id, target_id in pairwise(random.sample(open_ids, 40)):
        links = [
            ("relation", kind, str(target_id), None) for kind in ("blocks", "relates")
        ]
        add_journal(1, links, journalized_id=source_id)
    for issue_id in issue_ids[:12]:
        bulk_edit = [
            ("attr", "done_ratio", None, "1"),
            ("attr", "subject", PRIVATE_TEXT, None),
        ]
        add_journal(
            1,
            bulk_edit,
            journalized_id=issue_id,
            user_id=2,
            created_on=BOUNDARY_TIMES[1],
        )
    for seconds in (-1_800, 0, 1_800, 3_601):
        add_journal(
            1,
            [],
            user_id=9,
            created_on=datetime(2024, 4, 8) + timedelta(seconds=seconds),
        )
    random.shuffle(details)
    return journals, _assign_ids([*details, {**details[0], "journal_id": 1}])


def _random_change(
    random: Random, issue_ids: list[int], project_ids: list[int]
) -> tuple:
    def sample_ids(choices) -> list:
        return [
            _maybe_edge_case(random, str(random.choice(choices)), EDGE_CASE_IDS)
            for _ in range(2)
        ]

    def sample_texts(*choices: str) -> list:
        return [
            _maybe_edge_case(random, random.choice(choices), EDGE_CASE_TEXTS, 0.4)
            for _ in range(2)
        ]

    days = [
        str(START.date() + timedelta(days=random.randint(0, 120))) for _ in range(2)
    ]
    linked_id = sample_ids(issue_ids)[0]
    link = random.choice([(linked_id, None), (linked_id, None), (None, linked_id)])
    kind, key, values = random.choice(
        [
            *[("attr", "status_id", sample_ids(range(1, 8)))] * 4,
            *[("attr", "assigned_to_id", sample_ids(range(1, 12)))] * 2,
            ("attr", "tracker_id", sample_ids(range(1, 5))),
            ("attr", "project_id", sample_ids(project_ids)),
            ("attr", "priority_id", sample_ids(range(1, 9))),
            (
                "attr",
                "due_date",
                [_maybe_edge_case(random, day, EDGE_CASE_DATES, 0.3) for day in days],
            ),
            (
                "attr",
                random.choice(["status", "project", "", "author_id"]),
                sample_texts("Done", "New"),
            ),
            (
                "cf",
                random.choice(["7", "7", "07", "8", "9", "resolution"]),
                sample_texts("Fixed", "No"),
            ),
            (
                "attachment",
                random.choice(["7", "31"]),
                sample_texts("log.txt", "*Subject not imported*"),
            ),
            ("relation", random.choice(["relates", "duplicates", "blocks"]), link),
        ]
    )
    if random.random() < 0.05:
        return (
            "attr",
            random.choice(["subject", "description"]),
            *sample_texts(PRIVATE_TEXT),
        )
    return _maybe_edge_case(random, kind, ["", "cf", "attr"], 0.05), key, *values


def _random_dump(random: Random, make_fields) -> list[dict]:
    rows = []
    for batch in range(1, 21):
        written_on = _random_timestamps(random, batch / 20)["created_on"]
        for line_no in range(1, 21):
            record = "\t".join(make_fields(random))
            line = _maybe_edge_case(
                random,
                record,
                [None, "", record[:25], f"{record}\t", f"{record}\n"],
                0.1,
            )
            row = {
                "batch_id": batch**7,
                "line_no": line_no,
                "written_on": written_on,
                "line": line,
            }
            rows += [row] * _maybe_edge_case(random, 1, [2, 3])
    return rows


def _random_dump_id(random: Random) -> str:
    valid_id = str(random.randint(1, 60) + random.choice([0, 2**30]))
    return _maybe_edge_case(
        random, valid_id, ["NULL", "", "-1", "007", "9" * 18, "1" * 19], 0.05
    )


def _random_dump_time(random: Random) -> str:
    return _maybe_edge_case(
        random,
        f"{random.choice(BOUNDARY_TIMES):%Y-%m-%d %H:%M:%S}",
        EDGE_CASE_TIMES,
        0.08,
    )


def _random_change_fields(random: Random) -> list[str]:
    notes, value, old_value = (
        _maybe_edge_case(random, b64encode(text.encode()).decode(), EDGE_CASE_BASE64)
        for text in random.choices(EDGE_CASE_TEXTS[1:], k=3)
    )
    user, kind, key = random.choices(EDGE_CASE_ESCAPES, k=3)
    ids = _random_dump_id(random), _random_dump_id(random)
    return [*ids, user, notes, kind, key, value, old_value, _random_dump_time(random)]


def _random_issue_fields(random: Random) -> list[str]:
    *names, author = random.choices(EDGE_CASE_ESCAPES, k=7)
    due_date = _maybe_edge_case(
        random, random.choice(["NULL", "2024-02-29"]), EDGE_CASE_DATES[1:]
    )
    return [
        _random_dump_id(random),
        *names,
        due_date,
        author,
        _random_dump_time(random),
    ]
