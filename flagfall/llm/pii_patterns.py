"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind prevents the search from restarting at every character of a long non-matching run.
EMAIL_AT_BOUNDARY = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every mention contains one of these patterns, so texts without any can be skipped.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){13}|\+[0-9]"


class Mention(NamedTuple):
    """An entity mention with its code point offsets (end exclusive) and normalized value."""

    kind: str
    start: int
    end: int
    value: str


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping those that fail validation."""
    position = 0 if "@" in text else len(text)
    while match := EMAIL.match(text, position) or EMAIL_AT_BOUNDARY.search(
        text, position
    ):
        yield Mention("email", *match.span(), match[0].lower())
        position = match.end()
    for match in IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Mention("ip", *match.span(), ".".join(octets))
    for match in CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Mention("card", *match.span(), digits)
    for match in PHONE.finditer(text):
        if 10 <= len(digits := _extract_digits(match[0])) <= 15:
            yield Mention("phone", *match.span(), digits)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0
