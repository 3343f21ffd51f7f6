import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macadam.llm import queries, sql
from macadam.llm.urls import GlobAutomaton, UrlRule, apply_url_rules, build_site_rules
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "a*": "a[^/]*",
    "b**": "b.*",
}
GLOB_TO_REGEX |= {r"\*": r"\*", "?*": "[^/]+"}
GLOBS = st.lists(
    st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=5), max_size=60
)


def test_verdicts_match_sql(spark, tables):
    assert_matches_sql(queries.url_verdicts(spark, tables), sql.URL_VERDICTS, tables)


@settings(deadline=None, database=None)
@given(GLOBS, st.lists(st.text("abé/*", max_size=7), max_size=30))
def test_glob_automaton_matches_equivalent_regexes(globs, texts):
    patterns = ["".join(map(GLOB_TO_REGEX.get, glob)) for glob in globs] + [".*"]
    expected = [
        next(n for n, p in enumerate(patterns) if re.fullmatch(p, text))
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(glob) for glob in globs])
    assert automaton.first_match([text.encode() for text in texts]).tolist() == expected


def test_state_bits_carry_across_machine_word_boundaries():
    globs = [f"*.site{n}.example/{'x' * (n % 150)}**" for n in range(500)]
    urls = [f".www.site{n}.example/{'x' * 100}/y".encode() for n in range(500)]
    expected = [n if n % 150 <= 100 else 500 for n in range(500)]
    assert GlobAutomaton(globs).first_match(urls).tolist() == expected


def test_handles_edge_case_urls_and_conflicting_rules(spark):
    sites = [("allow", "a.test/x"), ("block", "A.test/x")]
    sites += [("allow", "b.test"), ("allow", "c.test/*")]
    rules = [*build_site_rules(sites), UrlRule("programs", "**.exe", "allow")]
    expected = [
        (None, None, "block"),
        ("", None, "block"),
        ("x://a.test/x.exe", "A.test/x", "block"),
        ("x://b.test", "b.test", "allow"),
        ("x://b.test", "b.test", "allow"),
        ("x://b.tests/", None, "block"),
        ("x://c.test/*1", "c.test/*", "allow"),
        ("x://c.test/1", None, "block"),
        (f"x://d.test/{'long/' * 20_000}a.exe?x", "programs", "allow"),
    ]
    pages_df = with_conflicting_columns(table(spark, "url string", expected))
    assert_rows_equal(
        apply_url_rules(pages_df, rules, "block").select("url", "rule", "verdict"),
        expected,
    )
    assert_rows_equal(
        apply_url_rules(pages_df, []).select("rule", "verdict").distinct(),
        [(None, "allow")],
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, [UrlRule("typo", "**", "blok")])
