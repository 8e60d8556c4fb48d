"""Point-in-time history of the log: entry versions (SCD Type 2) and corrections to outdated reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from studypace.frames import join_null_safe, split_by_key_bitmap, union_all
from studypace.functions.dates import month_start
from studypace.functions.measures import coalesce_zero, total
from studypace.operators.activity import (
    ENTRY_VALUE_COLUMNS,
    dated_activity,
    is_known_edit,
)
from studypace.operators.large_groups import MAX_ROWS_IN_WINDOW, with_running_total
from studypace.operators.ranges import (
    SEGMENT_COLUMNS,
    join_segments,
    split_by_active_months,
)
from studypace.operators.summaries import change_kind
from studypace.sources.workspace import Materializer, materialize

# Packs two counters into one running total: an entry's changes in the low 32 bits and its versions in the high bits.
_VERSION_UNIT = 1 << 32
_AMOUNTS = ("entries", "actual", "target")


def entry_events(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Union deliveries and edits as events: ``entry_id``, ``moment``, ``edit_id`` and ``state`` (null for a delete)."""
    events = union_all(log, edits.filter(is_known_edit()))
    state = when(
        ~col("edit_kind").eqNullSafe("delete"), struct(*ENTRY_VALUE_COLUMNS)
    ).alias("state")
    return events.select(
        "entry_id",
        coalesce("edited_at", "received_at").alias("moment"),
        "edit_id",
        state,
    )


def deduplicate_events(
    events: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Keep one event per entry and timestamp: the edit with the highest id, or the delivery if there is no edit.

    ``is_lone`` flags events known to be their entry's only event. The few remaining events are materialized, so a
    filter on that column scans either them or ``events`` without repeating the count or the deduplication.
    """
    latest = max_by(struct("edit_id", "state"), struct("edit_id")).alias("last")
    multi_events, single_events = split_by_key_bitmap(
        events,
        store(_entries_with_many_events(events), "eventful-entries"),
        ["entry_id"],
    )
    deduped = store(
        multi_events.groupBy("entry_id", "moment")
        .agg(latest)
        .select("entry_id", "moment", "last.*"),
        "decided",
    )
    return single_events.withColumn("is_lone", lit(True)).unionByName(
        deduped.withColumn("is_lone", lit(False))
    )


def entry_versions(
    events: DataFrame, store: Materializer, sorted_events: DataFrame | None = None
) -> DataFrame:
    """Build versions from :func:`deduplicate_events` output, one per maximal interval an entry existed unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version. Most entries have a single
    event that maps directly to a version, so only multi-event entries are sorted. If ``sorted_events`` is given,
    single-event entries are read from that copy, so their versions keep its file layout and sort order.
    """
    single_events = (events if sorted_events is None else sorted_events).filter(
        "is_lone AND state IS NOT NULL"
    )
    unchanged = single_events.select(
        "entry_id",
        lit(1).alias("version"),
        col("moment").alias("valid_from"),
        "state.*",
    )
    multi_events = events.filter("NOT is_lone").drop("is_lone")
    skewed_keys = _entries_with_many_events(multi_events, more_than=MAX_ROWS_IN_WINDOW)
    if skewed_keys.isEmpty():
        return union_all(_build_versions_with_window(multi_events), unchanged)
    skewed, non_skewed = split_by_key_bitmap(
        multi_events, store(skewed_keys, "flooded-entries"), ["entry_id"]
    )
    return union_all(
        _build_versions_with_window(non_skewed),
        _build_skewed_versions(store(skewed, "events"), store),
        unchanged,
    )


def _entries_with_many_events(events: DataFrame, more_than: int = 1) -> DataFrame:
    return (
        events.groupBy("entry_id")
        .count()
        .filter(col("count") > more_than)
        .drop("count")
    )


def _build_versions_with_window(events: DataFrame) -> DataFrame:
    """Build versions for entries whose events fit in one window partition, using a single shuffle and sort."""
    entry_window = Window.partitionBy("entry_id").orderBy("moment")
    is_edit = col("edit_id").isNotNull()
    has_id = col("entry_id").isNotNull()
    with_first_edit = events.withColumn(
        "first_edit", F.min(when(is_edit, col("moment"))).over(entry_window)
    )
    effective_events = with_first_edit.filter(is_edit | col("first_edit").isNull())
    # Events with a null entry id are independent: they never duplicate or supersede each other.
    effective_events = effective_events.withColumn(
        "before", when(has_id, lag("state").over(entry_window))
    )
    changes = effective_events.filter(~col("state").eqNullSafe(col("before")))
    intervals = changes.withColumn(
        "valid_to", when(has_id, lead("moment").over(entry_window))
    ).filter("state IS NOT NULL")
    # The caller has already split off skewed entries, so an empty sized_by skips the group size count.
    versions = with_running_total(
        intervals, "version", lit(1), ["entry_id"], ["moment"], sized_by=events.limit(0)
    )
    version = col("version").cast("int")
    return versions.select(
        "entry_id", version, col("moment").alias("valid_from"), "valid_to", "state.*"
    )


def _build_skewed_versions(events: DataFrame, store: Materializer) -> DataFrame:
    """Build versions with self-joins on row number instead of lag/lead, so a skewed entry is spread across tasks."""
    edits = events.filter("edit_id IS NOT NULL")
    deliveries = events.filter("edit_id IS NULL")
    first_edits = edits.groupBy("entry_id").agg(F.min("moment").alias("first_edit"))
    pre_edit_deliveries = join_null_safe(
        deliveries,
        first_edits,
        ["entry_id"],
        "left_anti",
        col("first_edit") <= col("moment"),
    )
    numbered = with_running_total(
        store(edits.union(pre_edit_deliveries), "events"),
        "step",
        lit(1),
        ["entry_id"],
        ["moment"],
    )
    previous_states = numbered.select(
        "entry_id", (col("step") + 1).alias("step"), col("state").alias("before")
    )
    changes = numbered.join(previous_states, ["entry_id", "step"], "left").filter(
        ~col("state").eqNullSafe(col("before"))
    )

    packed_increment = 1 + col("state").isNotNull().cast("long") * _VERSION_UNIT
    changes = store(changes.select("entry_id", "moment", "state"), "changes")
    changes = with_running_total(
        changes, "counts", packed_increment, ["entry_id"], ["moment"]
    )
    changes = changes.withColumn("step", col("counts") % _VERSION_UNIT)
    next_changes = changes.select(
        "entry_id", (col("step") - 1).alias("step"), col("moment").alias("valid_to")
    )
    version = (
        call_function("div", col("counts"), lit(_VERSION_UNIT))
        .cast("int")
        .alias("version")
    )
    versions = changes.join(next_changes, ["entry_id", "step"], "left").filter(
        "state IS NOT NULL"
    )
    return versions.select(
        "entry_id", version, col("moment").alias("valid_from"), "valid_to", "state.*"
    )


def report_corrections(
    requests: DataFrame, versions: DataFrame, store: Materializer
) -> DataFrame:
    """For each valid request, return the categories whose current totals differ from those as of ``requested_at``.

    Each version emits a positive delta at ``valid_from`` and a negative delta at ``valid_to``. Each distinct date range
    segment has one running total of these deltas, which a request looks up as of its timestamp, so requests are never
    joined to entries. Deltas before a segment's first request are collapsed into one row of that running total, and
    deltas after its last request are excluded from it.
    """
    endpoints = dated_activity(versions).select(
        "*", posexplode(array("valid_from", "valid_to")).alias("end", "moment")
    )
    sign = (1 - 2 * col("end")).alias("sign")
    signed = endpoints.dropna(subset="moment").select(
        "learner_id", "date", "category", "moment", sign, "actual", "target"
    )
    deltas = store(
        split_by_key_bitmap(signed, requests, ["learner_id"])[0], "moves"
    ).withColumn("entries", lit(1))

    segment_cols = ["learner_id", *SEGMENT_COLUMNS]
    group_cols = ["learner_id", *SEGMENT_COLUMNS, "category"]
    segments = split_by_active_months(requests, "first", "last", deltas, ["learner_id"])
    lookups = store(
        segments.select(
            *segment_cols, "request_id", col("requested_at").alias("moment")
        ),
        "readings",
    )
    request_bounds = lookups.groupBy(*segment_cols).agg(
        F.min("moment").alias("first_asked"), F.max("moment").alias("last_asked")
    )
    deltas, _ = split_by_key_bitmap(
        deltas.withColumn("month", month_start("date")),
        lookups,
        ["learner_id", "month"],
    )
    effective_at = when(
        col("moment") <= col("last_asked"), greatest("moment", "first_asked")
    ).alias("moment")
    net_deltas = join_segments(deltas, request_bounds, ["learner_id"]).groupBy(
        *group_cols, effective_at
    )
    net_deltas = store(
        net_deltas.agg(
            *(total(col(name) * col("sign")).alias(name) for name in _AMOUNTS)
        ),
        "steps",
    )

    new_sums = (F.sum(name).alias(f"new_{name}") for name in _AMOUNTS)
    current_totals = net_deltas.groupBy(*group_cols).agg(
        *new_sums, count("moment").alias("n_steps")
    )
    lookups = store(
        join_null_safe(lookups, current_totals, segment_cols), "readings-by-category"
    )
    timeline = union_all(net_deltas.dropna(subset="moment"), lookups.drop("n_steps"))
    group_sizes = lookups.groupBy(*group_cols).agg(
        (F.max("n_steps") + count("*")).alias("count")
    )
    running_totals = _with_running_totals(timeline, group_cols, group_sizes, store)

    sums = [
        when(F.sum(f"{side}_entries") > 0, F.sum(f"{side}_{name}")).alias(
            f"{side}_{name}"
        )
        for side in ("old", "new")
        for name in ("actual", "target")
    ]
    reports = (
        running_totals.dropna(subset="request_id")
        .groupBy("request_id", "category", "learner_id")
        .agg(*sums)
    )
    reports = reports.dropna(how="all", subset=["old_actual", "new_actual"])
    return reports.select(
        *reports.columns[:3], change_kind(), *reports.columns[3:]
    ).dropna(subset="change_kind")


def _with_running_totals(
    timeline: DataFrame,
    group_cols: list[str],
    group_sizes: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Add a running total for each amount. All amounts share one window, except in skewed groups too large for it.

    ``group_sizes`` holds each group's row ``count`` in the timeline.
    """
    order = ["moment", "request_id"]
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"old_{name}": coalesce_zero(F.sum(name).over(running_window))
        for name in _AMOUNTS
    }
    skewed_keys = store(
        group_sizes.filter(col("count") > MAX_ROWS_IN_WINDOW), "large-groups"
    )
    if skewed_keys.isEmpty():
        return timeline.withColumns(sums)
    skewed, non_skewed = split_by_key_bitmap(timeline, skewed_keys, group_cols)
    skewed_totals = skewed
    for name in _AMOUNTS:
        summed = with_running_total(
            skewed_totals,
            f"old_{name}",
            col(name),
            group_cols,
            order,
            MAX_ROWS_IN_WINDOW,
            skewed,
        )
        skewed_totals = store(summed, "running-totals")
    return non_skewed.withColumns(sums).unionByName(skewed_totals)
