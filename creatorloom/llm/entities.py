"""Detect PII and secrets with regular expressions and, where available, checksum validation."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

# Config keys whose values are secrets, and the prefixes of well-known access keys.
SECRET_KEYWORDS = "api[_-]?key|access[_-]?key|passwd|password|pwd|secret|token"
KEY_PREFIXES = "AKIA|ASIA|gh[pousr]_|sk-|sk_live_|xox[abp]-"

_LOCAL_NUMBER = r"[0-9]{3,4}[ -]?[0-9]{3,4})(?![\w-])"
# Each pattern's only capture group is the span to replace. Earlier patterns take priority on overlap.
_PATTERNS = (
    (
        "secret",
        rf"""(?i:{SECRET_KEYWORDS})["']?[ \t]*[=:][ \t]*["']?([^\s"',;]{{5,}}[^\s"',;.])""",
    ),
    ("secret", rf"\b(?:{KEY_PREFIXES})([0-9A-Za-z_-]{{16,}})"),
    ("email", r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)\b"),
    ("card", r"(?<![\w+])(?<![0-9]\.)([0-9]{4}(?:[ -]?[0-9]{4}){3})\b"),
    (
        "card",
        r"(?<![\w+])(?<![0-9]\.)([0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    ),
    ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    ("phone", r"(?<!\w)((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})\b"),
    (
        "phone",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9](?:\)?[ .-]?[0-9]){6,12})\b",
    ),
    (
        "phone",
        r"(?<![\w./-])((?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ /-])"
        + _LOCAL_NUMBER,
    ),
    ("phone", r"(?<![\w./-])(0[1-9](?:[ .][0-9]{2}){4})(?![\w:]|\.[0-9])"),
    ("ipv4", r"(?<![\w.])([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])"),
    (
        "ipv6",
        r"(?<![\w:])([0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})(?![\w:])",
    ),
)
# Prefilter evaluated in Arrow, which rejects most non-matching texts much faster.
PREFILTER_PATTERN = f"[0-9@]|(?i:{SECRET_KEYWORDS})|{KEY_PREFIXES}"

_COMPILED_PATTERNS = [(kind, re.compile(pattern)) for kind, pattern in _PATTERNS]
_CANDIDATE_LINE = re.compile(f"[0-9@=:]|{KEY_PREFIXES}")
_MIN_IBAN_CHARS, _MIN_NATIONAL_DIGITS = 15, 9


class Mention(NamedTuple):
    """An entity at ``text[start:end]``. ``value`` is its normalized form, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def patterned_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in ``text``, sorted by position."""
    is_covered, mentions = bytearray(len(text)), []
    for mention in _iter_pattern_matches(text):
        if is_covered.find(1, mention.start, mention.end) < 0:
            is_covered[mention.start : mention.end] = b"\1" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _iter_pattern_matches(text: str) -> Iterator[Mention]:
    offset = 0
    for line in text.split("\n"):
        for kind, pattern in _COMPILED_PATTERNS if _CANDIDATE_LINE.search(line) else ():
            for match in pattern.finditer(line):
                start = offset + match.start(1)
                raw_value = match[1]
                # The IBAN pattern can also capture short uppercase words after the account number.
                while (
                    kind == "iban"
                    and " " in raw_value
                    and not _validate_and_normalize(kind, raw_value)
                ):
                    raw_value = raw_value.rpartition(" ")[0]
                if value := _validate_and_normalize(kind, raw_value):
                    yield Mention(start, start + len(raw_value), kind, value)
        offset += len(line) + 1


def _validate_and_normalize(kind: str, raw_value: str) -> str | None:
    """Return the normalized value, or None if it fails validation for ``kind``."""
    alnum = "".join(filter(str.isalnum, raw_value))
    if kind == "card":
        # Accept 16 digits even with a bad checksum, since a mistyped number still leaks most of a card.
        return alnum if len(alnum) == 16 or luhn_checksum(alnum) == 0 else None
    if kind == "iban":
        return (
            alnum
            if len(alnum) >= _MIN_IBAN_CHARS and iban_checksum(alnum) == 1
            else None
        )
    if kind == "phone" and alnum.startswith("0") and len(alnum) < _MIN_NATIONAL_DIGITS:
        return None
    if kind in ("ipv4", "ipv6"):
        try:
            ipaddress.ip_address(raw_value)
        except ValueError:
            return None
        return raw_value.lower()
    if kind == "secret":
        return raw_value if alnum else None
    return raw_value.lower() if kind == "email" else alnum
