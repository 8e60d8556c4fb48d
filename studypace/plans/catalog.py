"""Named query lookup for the command line."""

from studypace.plans import (
    calendars,
    days,
    incremental,
    insights,
    predictions,
    progress,
    reconciliation,
    reports,
    uploads,
)
from studypace.plans.inputs import Query

_QUERY_MODULES = (
    days,
    calendars,
    reports,
    uploads,
    progress,
    insights,
    reconciliation,
    incremental,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
