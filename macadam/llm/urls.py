"""Match URLs against allow and block rules in one pass with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from macadam.llm.arrays import counts_to_offsets
from macadam.llm.frames import (
    to_utf8_bytes,
    map_texts,
    broadcast_model,
    get_unused_column_name,
)

# The automaton uses 64 bytes per rule character, so this caps its size at 64 MiB.
MAX_RULE_CHARACTERS = 1 << 20

_URL = r"(?s)://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(rb"\*{2,}|\*|\?|\\.|.", re.DOTALL)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATE_WORDS_PER_BATCH = 1 << 16


class UrlRule(NamedTuple):
    """A glob rule matched against the full canonical URL, ``.<host><path>``.

    ``?`` matches one character and ``*`` matches zero or more, both excluding ``/``. ``**`` matches
    any sequence of characters. A backslash escapes the next character.
    """

    name: str
    glob: str
    verdict: str


def build_site_rules(verdicts: Sequence[tuple[str, str]]) -> list[UrlRule]:
    """Build rules from pairs such as ``("block", "example.org/es/")``, longest site first.

    Each rule matches its path prefix on the host and all subdomains. For sites of equal length,
    block takes precedence over allow.
    """
    rules = []
    for verdict, site in sorted(
        verdicts, key=lambda rule: (-len(rule[1]), rule[0] != "block")
    ):
        host, slash, path = re.sub(r"[*?\\]", r"\\\g<0>", site).partition("/")
        host_glob = f"*.{host.encode().lower().decode()}"
        globs = [f"{host_glob}/{path}**"] if slash else [host_glob, f"{host_glob}/**"]
        rules += [UrlRule(site, glob, verdict) for glob in globs]
    return rules


def extract_host(url: Column) -> Column:
    """Extract the host and lowercase its ASCII letters, or return an empty string if absent.

    The host is everything after the first ``://``, up to ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), _URL, 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or return an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _URL, 2)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the first matching ``rule`` and its ``verdict`` for each ``url``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null or empty URL, or
    one without ``://``, has an empty host and path. URLs are never truncated, rows are evaluated
    independently, and empty input produces empty output.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {"allow", "block"}:
        raise ValueError("a verdict is allow or block")
    if sum(len(rule.glob.encode()) + 1 for rule in rules) > MAX_RULE_CHARACTERS:
        raise ValueError(f"the rules have more than {MAX_RULE_CHARACTERS} characters")
    names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default])
    outcomes = pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])
    get_matcher = broadcast_model(
        pages.sparkSession, (GlobAutomaton([rule.glob for rule in rules]), outcomes)
    )

    def match_urls(urls: pa.Array) -> pa.Array:
        automaton, rule_outcomes = get_matcher()
        return rule_outcomes.take(automaton.first_match(to_utf8_bytes(urls)))

    outcome_col = get_unused_column_name(pages, "outcome")
    canonical_url = concat(lit("."), "host", "path")
    return (
        pages.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn(
            outcome_col,
            map_texts(match_urls, "rule string, verdict string", canonical_url),
        )
        .withColumns({name: col(outcome_col)[name] for name in ("rule", "verdict")})
        .drop(outcome_col)
    )


class GlobAutomaton:
    """Shift-And matcher that packs the states of all globs into one bit vector of 64-bit words.

    Each glob has a start bit plus one bit per literal byte or ``?``. A bit is set when the input so
    far matches that prefix of the glob. Each input byte advances bits by one where ``_enter``
    allows it, and retains those with a self-loop in ``_stay``, such as bits followed by ``*``.
    """

    def __init__(self, globs: Sequence[str]):
        codes = np.arange(256)
        no_bytes = codes < 0
        non_slash = codes != ord("/")
        continuation = (codes & 0xC0) == 0x80
        one_hot = np.eye(256, dtype=bool)
        transitions, self_loops, starts = [], [], []
        for glob in globs:
            starts.append(len(transitions))
            transitions.append(no_bytes)
            self_loops.append(no_bytes)
            for token in _GLOB_TOKEN.findall(glob.encode()):
                if token.startswith(b"*"):
                    self_loops[-1] = self_loops[-1] | non_slash | (token != b"*")
                else:
                    transitions.append(
                        non_slash & ~continuation
                        if token == b"?"
                        else one_hot[token[-1]]
                    )
                    self_loops.append(continuation if token == b"?" else no_bytes)

        self._ends = (
            np.array([*starts[1:], len(transitions)][: len(globs)], np.int64) - 1
        )
        self._n_words = len(transitions) // 64 + 1
        self._enter, self._stay = self._masks(transitions), self._masks(self_loops)
        bits = np.arange(64 * self._n_words)
        self._initial, self._final = (
            _pack_bits(np.isin(bits, indices)) for indices in (starts, self._ends)
        )

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first glob to fully match each text, or the glob count if none."""
        match_indices = np.full(len(texts), len(self._ends))
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = _STATE_WORDS_PER_BATCH // self._n_words + 1
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._run([texts[row] for row in rows]) & self._final
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            matched = accepted.any(axis=1)
            match_indices[rows[matched]] = np.searchsorted(
                self._ends, bits[matched].argmax(axis=1)
            )
        return match_indices

    def _run(self, texts: list[bytes]) -> np.ndarray:
        """Scan ``texts`` bytewise and return their final states. Input must be longest first."""
        lengths = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = counts_to_offsets(lengths)
        states = np.tile(self._initial, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._enter[byte] | state & self._stay[byte]
        return states

    def _masks(self, allowed_bytes: list[np.ndarray]) -> np.ndarray:
        """Transpose the allowed bytes per state into a packed state bitmask per byte."""
        padded = allowed_bytes + [np.zeros(256, bool)] * 64
        words = (
            np.stack(padded[64 * i : 64 * i + 64], axis=1) for i in range(self._n_words)
        )
        return np.hstack([_pack_bits(word) for word in words])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")
