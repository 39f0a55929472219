"""Regex detection of email addresses, IP addresses, card and phone numbers in standard formats."""

from __future__ import annotations

import re
from collections.abc import Iterator

# If a pattern ends in an optional group, only matches that capture it count. Consuming the others
# keeps the search linear on long runs of letters or digits.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
KINDS = tuple(_PATTERNS)
# A text can only match if it contains one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost matches that pass :func:`is_plausible`."""
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            if match[1] and is_plausible(kind, match[0]):
                yield kind, *match.span()


def is_plausible(kind: str, value: str) -> bool:
    """Check that ``value`` has the components or digits of ``kind``, regardless of separators."""
    if kind == "email":
        separators = " ".join(re.findall(r"\b(?:at|dot)\b|\.\b", value.lower()))
        return (
            "@" in value
            or separators.count("at") == 1
            and not separators.endswith("at")
        )
    numbers = re.findall("[0-9]+", value)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(part.lstrip("0")[:4] or 0) <= 255 for part in numbers
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10
