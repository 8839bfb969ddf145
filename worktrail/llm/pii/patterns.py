"""Regex detection of PII in standard formats, and the validators that every detected span must pass."""

import ipaddress
import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")


class Span(NamedTuple):
    """The code point range ``[start, end)`` of a text. ``learned`` is true if only the tagger found it."""

    kind: str
    start: int
    end: int
    learned: bool = False


# A match only counts if its capture group matched. The first two patterns also consume failed prefixes,
# which keeps the search linear. Each is paired with prefilter characters: a match must contain one.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        "@",
    ),
    "ip": (re.compile(r"[0-9]+(\.[0-9]++\.[0-9]++\.[0-9]+)?"), "0123456789"),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), "0123456789"),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), "+"),
}
_SPELLED_AT = re.compile(r" ?[(\[{]at[)\]}] ?| at | @ ", re.IGNORECASE)
_SPELLED_DOT = re.compile(r" ?[(\[{](?:dot|\.)[)\]}] ?| dot ", re.IGNORECASE)
_ADDRESS = re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+")
_SECRET = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[\w+/=-]{16,}", re.ASCII)


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def luhn_remainder(digits: list[int]) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the final check digit is valid."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def _is_email(text: str) -> bool:
    return bool(_ADDRESS.fullmatch(_SPELLED_DOT.sub(".", _SPELLED_AT.sub("@", text))))


def _is_ip(text: str) -> bool:
    if ":" in text:
        try:
            return not ipaddress.IPv6Address(text).is_unspecified
        except ValueError:
            return False
    octets = _SPELLED_DOT.sub(".", text).split(".")
    matches = [re.fullmatch("0*([0-9]{1,3})", octet) for octet in octets]
    return len(matches) == 4 and all(
        match and int(match[1]) <= 255 for match in matches
    )


def _is_card(text: str) -> bool:
    return (
        13 <= len(digits := _extract_digits(text)) <= 19 and luhn_remainder(digits) == 0
    )


def _is_phone(text: str) -> bool:
    is_formatted = not text.isdigit() and re.fullmatch(r"[+(0-9][ ()./0-9-]+", text)
    return bool(is_formatted) and 9 <= len(_extract_digits(text)) <= 15


_VALIDATORS = {
    "email": _is_email,
    "ip": _is_ip,
    "card": _is_card,
    "phone": _is_phone,
    "secret": _SECRET.fullmatch,
}


def is_valid(kind: str, text: str) -> bool:
    """Return whether ``text``, in any format, passes the range, length and checksum rules for ``kind``."""
    return bool(_VALIDATORS[kind](text))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that are valid, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, prefilter_chars) in _PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if match.lastindex and is_valid(kind, match[0])
    ]
