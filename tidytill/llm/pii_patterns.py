"""Regex-based detection of the four PII kinds that need no model."""

import re
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds restrict searches to the start of a run of the leading character class. This gives the
# same matches and keeps the search linear on very long words and numbers.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def is_ip(text: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    """Return whether the text has 9 to 15 digits."""
    return 9 <= len(extract_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _NEXT_EMAIL.search(text, end):
        yield match
        end = match.end()


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each valid leftmost match. Different kinds may overlap."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    for kind, pattern, is_valid in (
        ("ip", _IP, is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
