"""Tracked issue attributes and their keys in the change log."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the change log's `property` column, which identifies the type of change.
BUILT_IN_FIELD = "attr"
CUSTOM_FIELD = "cf"
ATTACHMENT = "attachment"
RELATION = "relation"


@dataclass(frozen=True)
class Attribute:
    """An issue attribute.

    `name` is its column name and log key in the warehouse. `source_key` is its column name and log
    key in the tracker. Custom fields have no `source_key`, because they are logged under
    installation-specific ids.
    """

    name: str
    property: str
    source_key: str | None = None

    def is_changed(self) -> Column:
        """Return a predicate for published change log rows that change this attribute."""
        return matches_property_keys(self.property, [self.name])


TRACKER = Attribute("tracker", BUILT_IN_FIELD, "tracker_id")
PROJECT = Attribute("project", BUILT_IN_FIELD, "project_id")
PRIORITY = Attribute("priority", BUILT_IN_FIELD, "priority_id")
STATUS = Attribute("status", BUILT_IN_FIELD, "status_id")
ASSIGNEE = Attribute("assigned_to", BUILT_IN_FIELD, "assigned_to_id")
AUTHOR = Attribute("author", BUILT_IN_FIELD, "author_id")
DUE_DATE = Attribute("due_date", BUILT_IN_FIELD, "due_date")
RESOLUTION = Attribute("resolution", CUSTOM_FIELD)

# Logged as ids and published as names.
NAMED = (TRACKER, PROJECT, PRIORITY, STATUS, ASSIGNEE)
# Tracked in the daily snapshot.
TRACKED = (*NAMED, RESOLUTION)
# Stored with each issue, as of its creation.
EXPORTED = (*TRACKED, AUTHOR, DUE_DATE)


def get_column_names(attributes: Iterable[Attribute]) -> list[str]:
    """Return the warehouse column names of the given attributes."""
    return [attribute.name for attribute in attributes]


def changes_any_attribute(attributes: Iterable[Attribute]) -> Column:
    """Return a predicate for published change log rows that change any of the given attributes."""
    keys_by_property = defaultdict(list)
    for attribute in attributes:
        keys_by_property[attribute.property].append(attribute.name)
    return reduce(
        or_,
        (
            matches_property_keys(property_type, keys)
            for property_type, keys in keys_by_property.items()
        ),
    )


def matches_property_keys(property_type: str, keys: Iterable[str]) -> Column:
    """Return a predicate for raw or published log rows with this `property` and any of `keys`."""
    return (F.col("property") == property_type) & F.col("prop_key").isin(list(keys))
