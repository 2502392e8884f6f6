"""Detect secrets in text using keyword prefiltering, anchored regexes and checksum validation.

An Aho-Corasick automaton finds every candidate start offset. A rule's regular expression runs
only at those offsets, and a match must then pass the rule's length and checksum checks. Secrets
without a fixed prefix are prefiltered on a view that maps each character to its character class.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from string import ascii_uppercase
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from clickloom.llm.batches import map_texts
from clickloom.llm.checksums import has_crc32_suffix, passes_luhn, passes_mod97

# Byte translation tables for the views searched for keywords. The character class view uses "#"
# for a lowercase hex digit, "A" for an uppercase letter, " " for a space or dash, otherwise ".".
_CHAR_CLASSES = {"#": "0123456789abcdef", "A": ascii_uppercase, " ": " -"}
_CHAR_CLASS_BY_BYTE = {
    ord(char): ord(symbol) for symbol, chars in _CHAR_CLASSES.items() for char in chars
}
CHAR_CLASS_TABLE = bytes(_CHAR_CLASS_BY_BYTE.get(byte, ord(".")) for byte in range(256))
LOWER_CASE_TABLE = bytes(range(256)).lower()


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret.

    Every match starts with one of ``keywords``, and no keyword may contain another. ``min_length``
    and ``checksum`` apply to the last capture group, or to the whole match if there are no groups.
    """

    kind: str
    view: bytes
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        LOWER_CASE_TABLE,
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", LOWER_CASE_TABLE, ("akia",), r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", CHAR_CLASS_TABLE, ("#" * 32,), r"[0-9a-f]+", min_length=32),
)

# Published formats: access tokens, card and account numbers, and PEM private keys.
FORMAT_RULES = (
    SecretRule(
        "checked_token",
        LOWER_CASE_TABLE,
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "card",
        CHAR_CLASS_TABLE,
        ("#" * 15, "#### #### "),
        r"\b(?:3[47]\d{13}|[2-6]\d{3}(?:[ -]?\d{4}){3})\b",
        checksum=passes_luhn,
    ),
    SecretRule(
        "iban",
        CHAR_CLASS_TABLE,
        ("AA##",),
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        checksum=passes_mod97,
    ),
    SecretRule(
        "private_key",
        LOWER_CASE_TABLE,
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Secret scanner that compiles its rules into one Aho-Corasick automaton per view."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_idx, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start offset, then by rule."""
        findings, resume_at = [], [0] * len(self._rules)
        for rule_idx, start in self._hits(text):
            pattern = self._patterns[rule_idx]
            rule = self._rules[rule_idx]
            if start < resume_at[rule_idx] or not (match := pattern.match(text, start)):
                continue
            if rule.checksum and not (
                match := _find_longest_valid_match(match, rule.checksum)
            ):
                continue
            resume_at[rule_idx] = match.end()
            if len(match[pattern.groups]) >= rule.min_length:
                findings.append((start, rule_idx, match.end()))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(findings)
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so that offsets in each view match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for view, automaton in self._automata.items():
            for last_idx, rule_hits in automaton.iter(
                ascii_bytes.translate(view).decode("ascii")
            ):
                for rule_idx, length in rule_hits:
                    yield rule_idx, last_idx + 1 - length


def _find_longest_valid_match(
    match: re.Match, checksum: Callable[[str], bool]
) -> re.Match | None:
    """Trim trailing words until the checksum passes, since grouped numbers can overmatch."""
    while match and not checksum(match[match.re.groups]):
        last_space = match.string.rfind(" ", *match.span())
        match = (
            match.re.match(match.string, match.start(), last_space)
            if last_space > 0
            else None
        )
    return match


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and ``secrets``, an array of ``(kind, start, end)``.

    Offsets are in code points and span the whole match; secret values are not returned. Matches
    of the same kind are leftmost and non-overlapping. A match that is too short still suppresses
    matches inside it, but one that fails its checksum does not. Different kinds may overlap, with
    ties broken by the order of ``rules``. Null or empty text yields no secrets, and duplicate
    rows are preserved. No shuffle is required.
    """
    scanner = SecretScanner(rules)
    result_schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(
        docs,
        lambda texts: [[scanner.scan(text) for text in texts]],
        result_schema,
        keep,
    )
