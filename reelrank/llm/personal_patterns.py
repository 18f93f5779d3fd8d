"""Detect personal data with regex patterns and checksums. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points.
Span = tuple[str, int, int]

PATTERN_KINDS = ["email", "ip", "card", "phone"]
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every valid numeric match falls within a single run of these characters.
NUMERIC_RUN = re.compile(r"[+0-9][ ().+0-9-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = str.maketrans("", "", " ().+-")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Spans of different kinds may overlap."""
    spans = list(_find_emails(text))
    for run in NUMERIC_RUN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", IP, _is_ip),
            ("card", CARD, _is_card),
            ("phone", PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text, *run.span())
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend left over the local part, never past the previous address or at sign."""
    min_start = 0
    for domain in AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = found.translate(NOT_DIGITS)
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 9 <= len(found.translate(NOT_DIGITS)) <= 15
