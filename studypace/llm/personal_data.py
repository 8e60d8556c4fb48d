"""PII detection and masking by bootstrapped contextual extraction, using only built-in Spark functions.

Rules detect well-formed e-mail addresses, IP addresses, card numbers and phone numbers. These matches also seed the
bootstrap (Agichtein and Gravano, DL 2000): the words around each identifier form context patterns such as
``me on <number>``, and patterns and identifiers form a bipartite graph. Each round accepts the patterns that mostly
extract known identifiers of one kind, then accepts the other identifiers those patterns extract, wherever they occur.

The input requires ``doc_id`` and ``text``; other columns are ignored or passed through. Each row is processed
separately, even if its id is null or duplicated. A null text has no spans and stays null. Duplicate texts add no
evidence, because the graph's (pattern, identifier) edges are deduplicated. Long texts are not truncated, so search time
grows with text length. Empty input produces an empty result.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    format_string,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from studypace.llm.rows import document_join_key, row_struct
from studypace.llm.spans import bind, find_matches, replace_spans
from studypace.operators.large_groups import SkewedKeys
from studypace.sources.workspace import IterationState, drafts, materialize


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid_card_number(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return bind(_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(10, 15)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


class _Rule(NamedTuple):
    pattern: str
    accepts: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers do not affect the matches. They keep time and stack use linear on long inputs.
_RULES = {
    "email": _Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": _Rule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": _Rule(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": _Rule(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
KINDS = list(_RULES)

# Candidate identifiers: 6 to 19 digits with optional separators, or a single token containing a digit or an at sign.
_IDENTIFIER = (
    r"(?<![\w.%+@/-])(?:"
    r"[+(]?[0-9](?:(?:[\x20.-]|\x20?\(|\)\x20?)?[0-9]){5,18}(?![\w@]|[./-]\w)"
    r"|(?=[A-Za-z_.%+/-]*+[0-9@])[\w.%+@/-]{5}[\w.%+@/-]*[A-Za-z0-9])"
)
_CONTEXT_CHARS = 64
# Pseudo-count of unknown identifiers added to every pattern, so that a few matches cannot yield high confidence.
_CONFIDENCE_SMOOTHING = 2


class BootstrapResult(NamedTuple):
    """The output of :func:`bootstrap`.

    - ``patterns``: each trusted ``pattern`` with its ``kind`` and ``confidence``.
    - ``identifiers``: each ``identifier`` that no rule accepts, with its ``kind`` and ``confidence``.
    - ``spans``: the offsets of those identifiers, as a ``discovered`` array for each document that contains any.
    """

    patterns: DataFrame
    identifiers: DataFrame
    spans: DataFrame


def bootstrap(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int = 4,
    min_confidence: float = 0.7,
) -> BootstrapResult:
    """Learn patterns and identifiers from all documents, for ``rounds`` iterations or until convergence.

    ``seeds`` optionally supplies additional rows of ``identifier`` and ``kind``.

    A pattern's confidence for a kind is the summed confidence of its identifiers of that kind, divided by the smoothed
    count of all identifiers it extracts. An identifier inherits the confidence of its best pattern, so confidence
    decays with distance from the seeds. Ties between kinds go to the name that sorts last. A pattern or identifier may
    occur throughout the corpus, for example in a footer; the joins salt such skewed keys to spread them across tasks.
    """
    with drafts(documents.sparkSession) as materialize_temp:
        mentions = materialize_temp(_extract_mentions(documents), "mentions")
        edges = mentions.select(
            explode("patterns").alias("pattern"), "identifier", "rule_kind"
        ).distinct()
        edges = materialize_temp(edges, "edges")
        degrees = edges.groupBy("pattern").agg(count("*").alias("extracted"))
        unmatched_edges = edges.filter(col("rule_kind").isNull())
        pattern_skew = SkewedKeys(unmatched_edges, "pattern")
        identifier_skew = SkewedKeys(unmatched_edges, "identifier")
        seed_df = (
            mentions.select("identifier", col("rule_kind").alias("kind")).limit(0)
            if seeds is None
            else seeds
        )
        seed_df = _select_most_confident(
            seed_df.select("identifier", "kind", lit(1.0).alias("confidence")).dropna()
        )

        pattern_state = IterationState("patterns")
        identifier_state = IterationState("identifiers")
        identifiers, identifier_count = seed_df, seed_df.count()
        for _ in range(max(rounds, 1)):
            inferred = identifier_skew.join(
                unmatched_edges, identifiers, salt_by=["pattern"]
            )
            patterns = pattern_state.replace(
                _trusted_patterns(edges, inferred, degrees, min_confidence)
            )
            extracted = pattern_skew.join(
                unmatched_edges, patterns, salt_by=["identifier"]
            ).select(*seed_df.columns)
            identifiers = identifier_state.replace(
                _select_most_confident(extracted.union(seed_df))
            )
            previous_count, identifier_count = identifier_count, identifiers.count()
            if identifier_count == previous_count:
                break

        by_document = (
            SkewedKeys(mentions, "identifier")
            .join(mentions, identifiers, ["identity"])
            .groupBy("identity")
        )
        spans = by_document.agg(
            collect_set(_span(col("place"), col("kind"))).alias("discovered")
        )
        return BootstrapResult(
            patterns, identifiers, materialize(spans, "discovered-spans")
        )


def find_personal_data(
    documents: DataFrame, bootstrap_result: BootstrapResult
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset and kind.

    Each span has ``kind``, ``start``, ``end`` and ``by_rule``. Offsets are zero-based code point positions and ends are
    exclusive. Each rule takes its leftmost non-overlapping matches and drops those that fail validation. The bootstrap
    only adds spans, so spans of different kinds may overlap.

    Of the added spans, ``n_discovered`` counts identifiers known to the bootstrap. ``n_rescued`` counts the rest:
    well-formed identifiers that a rule missed only because its match extended into an adjacent number.
    """

    def pack_offsets(spans: Column) -> Column:
        return transform(
            spans, lambda span: shiftleft(span["start"].cast("long"), 32) + span["end"]
        )

    added_offsets = pack_offsets(F.filter("spans", lambda span: ~span["by_rule"]))
    discovered_count = size(
        array_intersect(added_offsets, pack_offsets(coalesce("discovered", array())))
    )
    counts = discovered_count.alias("n_discovered"), (
        size(added_offsets) - discovered_count
    ).alias("n_rescued")
    return _with_spans(documents, bootstrap_result).select(
        "row.doc_id", "spans", *counts
    )


def mask_personal_data(
    documents: DataFrame, bootstrap_result: BootstrapResult
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, and recompute ``n_chars`` for modified texts."""
    masked = replace_spans(
        col("row.text"), col("spans"), lambda span: format_string("[%S]", span["kind"])
    )
    masked_df = _with_spans(documents, bootstrap_result).select(
        "row", when(size("spans") > 0, masked).alias("masked")
    )
    updates = {"text": col("masked"), "n_chars": length("masked")}
    columns = {name: col("row")[name] for name in documents.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = coalesce(
            updates[name].cast(documents.schema[name].dataType), columns[name]
        )
    return masked_df.select(*(column.alias(name) for name, column in columns.items()))


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract candidate identifiers with their offsets (``place``), context ``patterns`` and ``rule_kind``, if any."""
    matches = when(
        _may_contain_identifiers(col("text")), find_matches(col("text"), _IDENTIFIER)
    )
    token_regex = lit(r"\S+")
    mentions = documents.select(document_join_key(), "text").select(
        "identity", explode(matches).alias("match")
    )
    with_context = mentions.select(
        "identity",
        struct("match.start", "match.end").alias("place"),
        col("match.value").alias("identifier"),
        regexp_extract_all(
            lower(F.right("match.before", lit(_CONTEXT_CHARS))), token_regex, 0
        ).alias("before"),
        regexp_extract_all(
            lower(F.left("match.after", lit(_CONTEXT_CHARS))), token_regex, 0
        ).alias("after"),
    )
    value = col("identifier")
    slot = (
        when(value.contains("@"), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    far_left, left = (
        concat(try_element_at("before", lit(index)), lit(" ")) for index in (-2, -1)
    )
    right, far_right = (
        concat(lit(" "), try_element_at("after", lit(index))) for index in (1, 2)
    )
    templates = (
        (left, slot),
        (far_left, left, slot),
        (left, slot, right),
        (slot, right, far_right),
    )
    patterns = array_compact(
        array(*(concat(*template) for template in templates))
    ).alias("patterns")
    return with_context.select(
        "identity", "place", value, _rule_kind(value).alias("rule_kind"), patterns
    )


def _trusted_patterns(
    edges: DataFrame, inferred: DataFrame, degrees: DataFrame, min_confidence: float
) -> DataFrame:
    seed_edges = edges.select(
        "pattern", col("rule_kind").alias("kind"), lit(1.0).alias("confidence")
    ).dropna()
    # Sum as decimals so that the result does not depend on aggregation order.
    support = (
        F.sum(col("confidence").cast("decimal(7,6)")).cast("double").alias("support")
    )
    pattern_support = (
        seed_edges.union(inferred.select(*seed_edges.columns))
        .groupBy("pattern", "kind")
        .agg(support)
    )
    confidence = col("support") / (col("extracted") + _CONFIDENCE_SMOOTHING)
    scored = pattern_support.join(degrees, "pattern").select(
        "pattern", "kind", confidence.alias("confidence")
    )
    return scored.filter(col("confidence") >= min_confidence)


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("identifier").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("identifier", "best.kind", "best.confidence")


def _with_spans(documents: DataFrame, bootstrap_result: BootstrapResult) -> DataFrame:
    joined = documents.select(document_join_key(), row_struct()).join(
        bootstrap_result.spans, "identity", "left"
    )
    text = col("row.text")
    # Recover well-formed identifiers that a rule misses when its match extends into an adjacent number.
    seed_spans = transform(
        find_matches(text, _IDENTIFIER),
        lambda match: _span(match, _rule_kind(match["value"])),
    )
    added_spans = F.filter(seed_spans, lambda span: span["kind"].isNotNull()), coalesce(
        "discovered", array()
    )
    spans = _deduplicate_and_sort_spans(
        concat(*(_rule_spans(text, kind) for kind in KINDS), *added_spans)
    )
    return joined.select(
        "row",
        "discovered",
        when(_may_contain_identifiers(text), spans).otherwise(array()).alias("spans"),
    )


def _rule_spans(text: Column, kind: str) -> Column:
    rule = _RULES[kind]
    valid_matches = F.filter(
        find_matches(text, rule.pattern), lambda match: rule.accepts(match["value"])
    )
    return transform(
        valid_matches, lambda match: _span(match, lit(kind), KINDS.index(kind))
    )


def _rule_kind(value: Column) -> Column:
    """Return the first kind whose rule matches and validates the entire value, or null if there is none."""
    checks = (
        when(value.rlike(f"^(?:{rule.pattern})$"), rule.accepts(value))
        for rule in _RULES.values()
    )
    return coalesce(*map(when, checks, KINDS))


def _span(offsets: Column, kind: Column, rule_index: int = len(KINDS)) -> Column:
    """Build a span struct with the index of the matching rule. The default index sorts added spans after all rules."""
    fields = {
        "start": offsets["start"],
        "end": offsets["end"],
        "rule": lit(rule_index),
        "kind": kind,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _deduplicate_and_sort_spans(spans: Column) -> Column:
    """Drop added spans that duplicate another span's offsets, and sort the rest by start offset and rule index."""

    def drop_duplicates(sorted_spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = get(sorted_spans, index - 1)
            is_duplicate = previous["start"].eqNullSafe(span["start"]) & previous[
                "end"
            ].eqNullSafe(span["end"])
            return (span["rule"] < len(KINDS)) | ~is_duplicate

        return F.filter(sorted_spans, should_keep)

    def select_fields(*names: str) -> Callable[[Column], Column]:
        return lambda span: struct(*(span[name].alias(name) for name in names))

    deduplicated = bind(sort_array(spans), drop_duplicates)
    ordered = sort_array(
        transform(deduplicated, select_fields("start", "rule", "end", "kind"))
    )
    to_output_span = select_fields("kind", "start", "end")
    return transform(
        ordered,
        lambda span: to_output_span(span).withField(
            "by_rule", span["rule"] < len(KINDS)
        ),
    )


def _may_contain_identifiers(text: Column) -> Column:
    """Check for a digit or an at sign. This cheap prefilter lets most prose skip the other regex searches."""
    return text.rlike("[0-9@]")
