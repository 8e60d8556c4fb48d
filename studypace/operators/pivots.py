"""Wide weekly tables with columns per category."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from studypace.frames import join_null_safe
from studypace.functions.labels import category_rank
from studypace.functions.measures import achievement_rate
from studypace.operators.large_groups import with_running_total
from studypace.operators.series import weekly_periods
from studypace.operators.summaries import sum_actual_target
from studypace.sources.workspace import materialize
from studypace.vocabulary import SUBJECTS

# Categories to pivot on: a list, a mapping of category to column name, or None for all categories in the data.
Categories = Sequence[str | None] | Mapping[str | None, str] | None

_CELL_MEASURES = ("actual", "target", "rate")
_RESERVED_COLUMNS = ("period", "week", "row_no")
_MAX_NAME_LENGTH = 64
# Up to this many categories, conditional aggregation is cheaper than a second shuffle.
_MAX_SINGLE_PASS_CATEGORIES = 5


def pivot_weekly(
    activity: DataFrame, categories: Categories = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per week, with ``actual_NAME``, ``target_NAME`` and ``rate_NAME`` columns for each category.

    Weeks containing only unselected categories still get a row. A category with no rows in a week gets nulls.
    """
    column_names = _column_names(activity, categories)
    columns = (
        _cell_measure(index, measure).alias(f"{measure}_{name}")
        for measure in _CELL_MEASURES
        for index, name in enumerate(column_names.values())
    )
    return _weekly_cells(activity, list(column_names), keys).select(
        *keys, "week", *columns
    )


def interleave_actual_target(
    activity: DataFrame,
    categories: Categories = None,
    keys: Sequence[str] = (),
    rate_suffix: str = "_rate",
) -> DataFrame:
    """Return an actual row followed by a target row per week, with hours and rate columns for each category.

    Both rows have the same rates. ``row_no`` gives the display order.
    """
    column_names = _column_names(
        activity, categories, rate_suffix, reserved=[*keys, *_RESERVED_COLUMNS]
    )
    periods = _numbered_periods(_weekly_cells(activity, list(column_names), keys), keys)
    indexed_names = list(enumerate(column_names.values()))
    return periods.select(
        *keys,
        *_RESERVED_COLUMNS,
        *(_actual_or_target_hours(index).alias(name) for index, name in indexed_names),
        *(
            _cell_measure(index, "rate").alias(name + rate_suffix)
            for index, name in indexed_names
        ),
    )


def pivot_all_categories(
    activity: DataFrame, keys: Sequence[str] = (), page_cells: int | None = None
) -> DataFrame:
    """Return the rows of :func:`interleave_actual_target` for all categories in the data, regardless of cardinality.

    Categories are free text, so their cardinality grows with the log and cannot fit a fixed schema. Each row instead
    holds its week's ``cells``: an array of ``category``, ``hours`` and ``rate`` structs in display order.

    For a shared account this array is unbounded. Set ``page_cells`` to paginate it across rows with the same ``row_no``
    and consecutive 1-based ``page`` numbers, so no task holds more than one page of it at a time.
    """

    def format_cell(cell: Column) -> Column:
        hours = when(col("side") == 0, cell["sums"]["actual"]).otherwise(
            cell["sums"]["target"]
        )
        return struct(
            cell["category"].alias("category"),
            hours.alias("hours"),
            cell["sums"]["rate"].alias("rate"),
        )

    rank = coalesce(
        category_rank(), len(SUBJECTS) + 1 + col("category").isNull().cast("int")
    )
    cell = struct(
        rank.alias("rank"),
        "category",
        _measures_struct(col("actual"), col("target")).alias("sums"),
    )
    sums = sum_actual_target(activity, [*keys, "week", "category"])
    sorted_cells = sort_array(collect_list(cell)).alias("cells")
    cells = transform("cells", format_cell).alias("cells")
    if page_cells is None:
        return _numbered_periods(
            sums.groupBy(*keys, "week").agg(sorted_cells), keys
        ).select(*keys, *_RESERVED_COLUMNS, cells)
    if page_cells < 1:
        raise ValueError("A page holds at least one cell")

    week_keys = [*keys, "week"]
    sums = materialize(sums.withColumn("rank", rank), "weekly-cells")
    numbered = with_running_total(
        sums, "place", lit(1), week_keys, ["rank", "category"]
    )
    pages = numbered.groupBy(
        *week_keys, ceil(col("place") / page_cells).alias("page")
    ).agg(sorted_cells)
    periods = _numbered_periods(sums.select(*week_keys).distinct(), keys)
    return join_null_safe(pages, periods, week_keys).select(
        *keys, *_RESERVED_COLUMNS, "page", cells
    )


def most_logged_categories(activity: DataFrame, limit: int) -> list[str | None]:
    """Return up to ``limit`` categories in descending order of row count."""
    counts = activity.groupBy("category").count()
    return [
        row.category for row in counts.orderBy(desc("count"), "category").take(limit)
    ]


def _collect_categories(activity: DataFrame) -> list[str | None]:
    """They become a schema, so like Spark's own pivot this refuses more than ``spark.sql.pivotMaxValues``."""
    max_values = int(activity.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    categories = most_logged_categories(activity, max_values + 1)
    if len(categories) > max_values:
        raise ValueError(
            f"More than {max_values} categories occur: list those to show, or use pivot_all_categories"
        )
    return _sort_for_display(categories)


def _sort_for_display(categories: list[str | None]) -> list[str | None]:
    """Sort core subjects first, then other categories by code point, with null last."""
    others = sorted(set(categories) - {*SUBJECTS, None})
    return [
        category for category in (*SUBJECTS, *others, None) if category in categories
    ]


def _weekly_cells(
    activity: DataFrame, categories: list[str | None], keys: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per week, with each selected category's measures stored in ``cells`` under its index.

    A few categories use single-pass conditional aggregation. Larger sets are summed first and collected into a sparse
    map, which shuffles only populated cells. Either way, a row never holds more cells than there are output columns.
    """
    indexed = activity.withColumn("slot", _category_index(categories))
    if len(categories) <= _MAX_SINGLE_PASS_CATEGORIES:
        cells = (
            _measures_struct(
                _category_sum(index, "actual"), _category_sum(index, "target")
            )
            for index in range(len(categories))
        )
        return indexed.groupBy(*keys, "week").agg(array(*cells).alias("cells"))
    cell = when(
        col("slot").isNotNull(),
        struct("slot", _measures_struct(col("actual"), col("target"))),
    )
    sums = sum_actual_target(indexed, [*keys, "week", "slot"]).select(
        *keys, "week", cell.alias("cell")
    )
    return sums.groupBy(*keys, "week").agg(
        map_from_entries(collect_list("cell")).alias("cells")
    )


def _category_index(categories: list[str | None]) -> Column:
    """Return the index of the row's category in ``categories``, or null if it is not listed."""
    null_index = categories.index(None) if None in categories else None
    return when(col("category").isNull(), null_index).otherwise(
        category_rank(order=categories) - 1
    )


def _category_sum(index: int, hours_col: str) -> Column:
    """Sum one category's hours. The result is null if it has no rows, and 0 if all its values are null."""
    return F.sum(when(col("slot") == index, coalesce(hours_col, lit(0))))


def _measures_struct(actual: Column, target: Column) -> Column:
    values = (
        actual.cast("double"),
        target.cast("double"),
        achievement_rate(actual, target),
    )
    return struct(*(value.alias(name) for value, name in zip(values, _CELL_MEASURES)))


def _cell_measure(index: int, measure: str) -> Column:
    """Extract a cell's measure. Uses SQL since wide tables need hundreds and each Column method is a JVM call."""
    return expr(f"cells[{index}].{measure}")


def _actual_or_target_hours(index: int) -> Column:
    return expr(f"if(side = 0, cells[{index}].actual, cells[{index}].target)")


def _numbered_periods(weeks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each week into an actual row and a target row, numbered by ``row_no``."""
    week_index = row_number().over(Window.partitionBy(*keys).orderBy("week")) - 1
    periods = weekly_periods(weeks.withColumn("weeks_before", week_index))
    return periods.withColumn("row_no", col("weeks_before") * 2 + col("side") + 1)


def _column_names(
    activity: DataFrame,
    categories: Categories,
    suffix: str = "",
    reserved: Iterable[str] = (),
) -> dict[str | None, str]:
    """Map each category to a sanitized column name that Spark can resolve and write.

    Categories are free text, but Spark column names are case-insensitive and treat dots and backticks specially. Those
    characters are replaced, long names are truncated and collisions are numbered: ``MATH``, ``Math (2)``.
    """
    if isinstance(categories, Mapping):
        return dict(categories)
    used_names = {name.casefold() for name in reserved}
    column_names = {}
    for category in (
        _collect_categories(activity)
        if categories is None
        else dict.fromkeys(categories)
    ):
        base_name = (
            "(blank)"
            if category is None
            else re.sub(r"[.`]", "_", category[:_MAX_NAME_LENGTH]) or "(empty)"
        )
        for name in chain(
            [base_name], (f"{base_name} ({number})" for number in count(2))
        ):
            candidate_names = {name.casefold(), (name + suffix).casefold()}
            if used_names.isdisjoint(candidate_names):
                used_names |= candidate_names
                column_names[category] = name
                break
    return column_names
