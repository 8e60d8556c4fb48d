"""URL allowlist and blocklist filtering, with all rules compiled into one wildcard automaton."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    translate,
    url_decode,
    when,
)

from studypace.llm.wildcards import WildcardMatcher, escape
from studypace.operators.large_groups import with_partitioned_running_total
from studypace.sources.workspace import IterationState, drafts

Verdict = Literal["allow", "block"]

_OUTCOME_COLUMNS = ("rule", "verdict", "glob")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Delimits the four fields of the matcher input: raw host, raw path, canonical host and canonical path. No field can
# contain it, and every pattern also has it three times, so a wildcard cannot match across fields.
_SEPARATOR = "#"
# A rule needs at most one state per byte of host and path, plus these for its start state, dot and separators.
_FIXED_STATES = 5
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class SiteRule(NamedTuple):
    """Matches a path prefix on a host and all its subdomains. Wildcard characters are treated as literals."""

    verdict: Verdict
    host: str
    path: str = "/"

    def pattern(self) -> str:
        return _SEPARATOR.join(
            [
                f"*.{escape(self.host.translate(_LOWER_CASE))}",
                f"{escape(self.path)}*",
                "*",
                "*",
            ]
        )

    def outcome(self) -> dict[str, str]:
        return {"verdict": self.verdict, "rule": self.host + self.path}


class GlobRule(NamedTuple):
    """Matches a canonical URL if one glob matches its full host, prefixed with a dot, and the other matches its path.

    Canonicalization decodes percent escapes and lowercases ASCII letters. It strips the user info, port and trailing
    dot from the host, and resolves ``.`` and ``..`` and collapses repeated slashes in the path.
    """

    verdict: Verdict
    host: str
    path: str = "*"

    def pattern(self) -> str:
        return _SEPARATOR.join(["*", "*", self.host, self.path]).translate(_LOWER_CASE)

    def outcome(self) -> dict[str, str]:
        return {"verdict": self.verdict, "glob": f"{self.host} {self.path}"}


# Default blocklist: hosts with gambling, pharma, adult, spam or ad keywords, and paths of executables and login forms.
UNWANTED_PAGES = (
    *(
        GlobRule("block", f"*[.-]{word}[.-]*")
        for word in ("casino", "bets", "pills", "adult", "porn", "spam", "ads")
    ),
    *(
        GlobRule("block", "*", path)
        for path in ("*.exe", "*.apk", "*/wp-login.php", "*/wp-admin/*")
    ),
)


def classify_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule],
    globs: Sequence[GlobRule] = UNWANTED_PAGES,
    default: Verdict = "allow",
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``glob``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching site rule takes precedence and is reported in ``rule``; block rules win ties. Otherwise the
    first matching glob applies and is reported in ``glob``, with ``default`` as the fallback. Each row is classified
    independently and without truncating its URL, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    sorted_sites = sorted(
        sites,
        key=lambda site: (-len(site.host + site.path), site.verdict != "block", site),
    )
    return _apply_rules(_parse_urls(pages), [*sorted_sites, *globs]).fillna(
        {"verdict": default}
    )


def classify_urls_by_table(
    pages: DataFrame,
    rules: DataFrame,
    default: Verdict = "allow",
    states_at_once: int = 1 << 18,
) -> DataFrame:
    """Classify URLs like :func:`classify_urls`, using a rules table of any size.

    ``rules`` has the columns ``kind`` (``site`` or ``glob``), ``verdict``, ``host``, ``path`` and ``priority``. Globs
    are tried in ascending priority, nulls last, and block rules win ties. A null path uses the default for its kind.
    Rows with a null host or an invalid kind or verdict are ignored.

    Rules are sorted in Spark and batched into automata of about ``states_at_once`` states, one per byte. Only one
    automaton is in memory at a time, and each scans only the URLs that earlier batches did not match.
    """
    rule_types = {"site": SiteRule, "glob": GlobRule}
    is_site = col("kind") == "site"
    valid = rules.filter(
        col("kind").isin(*rule_types) & col("verdict").isin("allow", "block")
    ).dropna(subset="host")
    path = coalesce("path", when(is_site, "/").otherwise("*"))
    precedence = when(is_site, -length(concat("host", path))).otherwise(col("priority"))
    valid = valid.select(
        "kind", "verdict", "host", path.alias("path"), precedence.alias("precedence")
    ).distinct()
    order_by = [
        desc("kind"),
        asc_nulls_last("precedence"),
        desc("verdict"),
        "host",
        "path",
    ]
    num_states = octet_length(concat("host", "path")) + _FIXED_STATES

    classified = _parse_urls(pages)
    checkpoint = IterationState("verdicts")
    with drafts(rules.sparkSession) as materialize:
        sorted_rules = materialize(
            with_partitioned_running_total(valid, "end", num_states, [], order_by),
            "url-rules",
        )
        for start in range(
            0, sorted_rules.agg(F.max("end")).first()[0] or 0, states_at_once
        ):
            batch = sorted_rules.filter(
                col("end").between(start + 1, start + states_at_once)
            ).collect()
            batch.sort(key=lambda row: row.end)
            classified = checkpoint.replace(
                _apply_rules(
                    classified,
                    [
                        rule_types[row.kind](row.verdict, row.host, row.path)
                        for row in batch
                    ],
                )
            )
    return classified.fillna({"verdict": default})


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    outcome_columns = (
        lit(None).cast("string").alias(name) for name in _OUTCOME_COLUMNS
    )
    return pages.select(
        "page_id", _lower(host).alias("host"), path.alias("path"), *outcome_columns
    )


def _apply_rules(urls: DataFrame, rules: Sequence[SiteRule | GlobRule]) -> DataFrame:
    """Apply the first matching rule to each URL whose ``verdict`` is still null."""
    matcher = WildcardMatcher([rule.pattern() for rule in rules])
    outcomes = pa.array(
        [{}, *(rule.outcome() for rule in rules)],
        pa.struct(dict.fromkeys(_OUTCOME_COLUMNS, pa.string())),
    )

    @arrow_udf("rule string, verdict string, glob string")
    def match_rules(keys: pa.Array) -> pa.Array:
        needs_normalizing = pc.match_substring_regex(
            keys, f"/[/.][^{_SEPARATOR}]*$"
        ).fill_null(False)
        parts = (
            key.rpartition(_SEPARATOR)
            for key in keys.filter(needs_normalizing).to_pylist()
        )
        normalized = pa.array(
            [prefix + sep + _normalize_path(path) for prefix, sep, path in parts],
            keys.type,
        )
        return outcomes.take(
            matcher.first_match(
                pc.replace_with_mask(keys, needs_normalizing, normalized)
            )
            + 1
        )

    raw = concat(lit("."), "host"), col("path")
    canonical = concat(lit("."), _canonical_host(col("host"))), _percent_decode(
        col("path")
    )
    match_key = when(col("verdict").isNull(), concat_ws(_SEPARATOR, *raw, *canonical))
    result = urls.withColumn("outcome", match_rules(match_key))
    return result.withColumns(
        {name: coalesce(name, f"outcome.{name}") for name in _OUTCOME_COLUMNS}
    ).drop("outcome")


def _canonical_host(host: Column) -> Column:
    hostname = regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", "")
    return rtrim(_percent_decode(hostname), lit("."))


def _normalize_path(path: str) -> str:
    """Resolve ``.`` and ``..`` as a client does (RFC 3986), then drop empty segments as a server does."""
    segments, resolved = path.split("/")[1:], []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return "".join(f"/{segment}" for segment in resolved if segment) + "/" * (
        segments[-1] in ("", ".", "..")
    )


def _percent_decode(component: Column) -> Column:
    """Percent-decode and lowercase, leaving the separator encoded. Plus signs and stray percent signs are preserved."""
    escaped = replace(
        regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
    )
    return _lower(replace(url_decode(escaped), lit(_SEPARATOR), lit("%23")))


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
