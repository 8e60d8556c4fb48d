"""Tests that the automaton is equivalent to sequential glob matching and the longest site rule takes precedence.

All URLs here are synthetic.
"""

import random
from fnmatch import fnmatchcase

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studypace.llm.queries import SITE_RULES
from studypace.llm.url_filter import (
    UNWANTED_PAGES,
    GlobRule,
    SiteRule,
    classify_urls,
    classify_urls_by_table,
)
from studypace.llm.wildcards import WildcardMatcher, escape
from tests.llm.corpora import create_corpus_df, generate_words
from tests.support import create_df, sort_rows, rows_of

GLOBS = st.lists(
    st.sampled_from([*"ab*?é😀", "[a-c]", "[!a]", "[.-]"]), max_size=7
).map("".join)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("abc-é😀", max_size=7), max_size=20)
)
def test_finds_first_matching_glob(globs, texts):
    expected = [
        next((n for n, glob in enumerate(globs) if fnmatchcase(text, glob)), -1)
        for text in texts
    ]
    assert (
        WildcardMatcher(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_matches_long_patterns_with_escaped_wildcards():
    literal = "a*[b]?\\" * 30
    matcher = WildcardMatcher([escape(literal), f"*{escape(literal)}?"])
    assert matcher.first_match(
        pa.array([literal, f"xx{literal}é", literal[:-1], None])
    ).tolist() == [0, 1, -1, -1]


def test_classify_urls_returns_expected_verdicts(spark):
    long_path = "/de/" + "x" * 20_000
    cases = [
        (
            "https://WWW.Example.ORG/es/A?b#c",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/123", "example.org", "/EN/123", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://a.net/x.com/de/?u=http://com/de/",
            "a.net",
            "/x.com/de/",
            None,
            "allow",
        ),
        ("://com" + long_path, "com", long_path, "com/de/", "block"),
        ("http://Ä.com/fr/\né", "Ä.com", "/fr/\né", "com/fr/", "allow"),
        (
            "http://casino-win.example.com/en/",
            "casino-win.example.com",
            "/en/",
            None,
            "block",
        ),
        (
            "http://casino-win.example.com/fr/",
            "casino-win.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            "http://roads.example.net/a.casino.html",
            "roads.example.net",
            "/a.casino.html",
            None,
            "allow",
        ),
        ("http://example.net/setup.exe", "example.net", "/setup.exe", None, "block"),
        ("http://a.tie/bc", "a.tie", "/bc", "tie/bc", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "example.org/es/")),
    ]
    rows = [
        *((page_id, *case) for page_id, case in enumerate(cases)),
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    pages = create_corpus_df(spark, "pages", [row[:2] for row in rows])
    classified_df = classify_urls(
        pages,
        [*SITE_RULES, SiteRule("allow", "a.tie"), SiteRule("block", "tie", "/bc")],
    )
    assert rows_of(classified_df.drop("glob")) == sort_rows(
        (page_id, *expected) for page_id, _, *expected in rows
    )


def test_globs_match_normalized_urls(spark):
    blocked = [
        "http://example.net/SETUP.EXE",
        "http://example.net/100%/%zz%ff/setup.%65xe",
        "http://%43asino.example.net/",
        "http://user:pw@Files.test.:8080//./c++/a",
        "http://files.test" + "/." * 20_000 + "/c%2B+/%23",
    ]
    allowed = [
        "http://casino.fan@example.net/",
        "http://files.test@example.net/c++/",
        "http://example.net/%23.files.test%23/c++/",
        "http://files.test/c%20%20/",
        "http://%/%",
    ]
    pages = create_corpus_df(spark, "pages", enumerate(blocked + allowed))
    classified_df = classify_urls(
        pages, SITE_RULES, [*UNWANTED_PAGES, GlobRule("block", ".files.test", "/C++/*")]
    )
    assert rows_of(classified_df, "page_id", "verdict") == list(
        enumerate(["block"] * len(blocked) + ["allow"] * len(allowed))
    )


def test_resolves_dot_segments_before_matching(spark):
    blocked = [
        "/ok/../private/x",
        "/../../private/",
        "/a/%2E%2e/private/x/..",
        "/private//../x",
    ]
    blocked.append("/a/.." * 9000 + "/private/")
    allowed = ["/private/../x", "/private/..", "/ok/..a/private/x", "/a/b/../private/x"]
    pages = create_corpus_df(
        spark, "pages", enumerate(f"http://a.test{path}" for path in blocked + allowed)
    )
    classified_df = classify_urls(pages, [], [GlobRule("block", "*", "/private/*")])
    assert rows_of(classified_df, "page_id", "verdict") == list(
        enumerate(["block"] * len(blocked) + ["allow"] * len(allowed))
    )


def test_large_rule_table_matches_sequential_evaluation(spark):
    rng = random.Random(10)
    path_templates = ("/{}/{}*", "*/{}/{}", "/{}?/*{}", "/[b-g]*{}/{}")
    globs = [
        (
            rng.choice(["allow", "block"]),
            f"*.{host}.*",
            rng.choice(path_templates).format(*generate_words(rng, 2)),
        )
        for host in rng.choices("abc", k=3000)
    ]
    url_parts = [
        (f"{rng.choice('abcd')}.test", "/{}/{}".format(*generate_words(rng, 2)))
        for _ in range(1000)
    ]

    def classify_sequentially(host: str, path: str) -> tuple:
        if host == "a.test" and path.startswith("/b"):
            return "a.test/b", "block", None
        matches = (
            glob
            for glob in globs
            if fnmatchcase(f".{host}", glob[1]) and fnmatchcase(path, glob[2])
        )
        return next(
            ((None, verdict, " ".join(glob)) for verdict, *glob in matches),
            (None, "allow", None),
        )

    rows = [("glob", *glob, priority) for priority, glob in enumerate(globs)]
    rows += [
        rows[0],
        ("site", "block", "a.test", "/b", None),
        ("site", "allow", "a.test", "/b", 0),
    ]
    rows += [
        ("glob", "block", None, "*", 0),
        ("glob", None, "*", "*", 0),
        (None, "block", "*", None, None),
    ]
    rules = create_df(
        spark,
        "kind string, verdict string, host string, path string, priority int",
        reversed(rows),
    )
    pages = create_corpus_df(
        spark, "pages", enumerate(f"http://{host}{path}" for host, path in url_parts)
    )
    expected = [
        (page_id, *parts, *classify_sequentially(*parts))
        for page_id, parts in enumerate(url_parts)
    ]
    assert (
        rows_of(classify_urls_by_table(pages, rules, states_at_once=30_000)) == expected
    )
    assert any(row[-1] for row in expected)
    assert rows_of(
        classify_urls_by_table(pages, rules.limit(0), "block")
        .select("verdict")
        .distinct()
    ) == [("block",)]
