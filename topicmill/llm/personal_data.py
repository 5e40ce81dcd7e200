"""Detect personal data (PII) in a text: numbers and addresses by format, and people by name."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

FEMALE, MALE = "female", "male"
GIVEN_NAME, SURNAME = "given_name", "surname"

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "alice amelia anna barbara camille carmen charlotte chloé claire elena elizabeth emily "
        "emma fatima hannah isabel jane jennifer jessica julia karen katrin laura linda lucía "
        "margaret maria marie mary monika olivia patricia priya sabine sarah sofia sophie susan"
    ).split(),
    ("LATIN", MALE): (
        "ahmed andrew antonio carlos charles daniel david diego françois george hans henry jacques "
        "james javier john josé joseph juan jürgen klaus louis manuel matthew michael miguel "
        "mohammed pablo paul peter pierre rahul richard robert stefan steven thomas william"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил сергей".split(),
    ("GREEK", FEMALE): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία".split(),
    ("GREEK", MALE): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}
# Honorifics mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Sir Herr Monsieur Sr Señor Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof".split(), None),
}
# Feminine surname suffixes in Russian and Greek, mapped to their masculine equivalents.
FEMININE_ENDINGS = {"ова": "ов", "ева": "ев", "ина": "ин", "ская": "ский", "ου": "ος"}
GROUP_BY_GIVEN_NAME = {
    name: group for group, names in GIVEN_NAMES.items() for name in names
}

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ALONE = r"(?<![\w+]|[0-9][.-])"
_ENDS = r"(?!\w|[.-][0-9])"
# Maps each kind to a cheap prefilter and the full pattern. Text before \K is not part of the mention.
_PII_FORMATS = {
    "email": ("@", r"(?<![\w.%+-])\w[\w.%+-]*+@(?:[\w-]++\.)+\p{L}{2,}"),
    "secret": (
        "[0-9]",
        r"""(?:(?i:token|secret|password|api[_-]?key)["']?\s?[:=]\s?["']?|\b(?:AKIA|ghp_|sk-))"""
        r"\K[A-Za-z0-9_+/-]{8,}",
    ),
    "iban": (
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    "card": (
        "[0-9]",
        rf"(?=[0-9]){_ALONE}[0-9]{{4}}([ -]?)(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}"
        rf"|[0-9]{{6}}\1[0-9]{{5}}){_ENDS}",
    ),
    "ssn": ("[0-9]", rf"(?=[0-8]){_ALONE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_ENDS}"),
    "ipv4": ("[0-9]", rf"(?=[0-9]){_ALONE}(?:{_OCTET}\.){{3}}{_OCTET}{_ENDS}"),
    "ipv6": (":", r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){2,7}(?<!:)(?![\w:])"),
    "phone": (
        "[0-9]",
        rf"(?=[+(0-9]){_ALONE}"
        r"(?:\+[0-9]{1,3}[ .-]\K\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}"
        r"|\+[0-9]\K[0-9]{7,14}"
        r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})" + _ENDS,
    ),
}
_HINTS = {hint: regex.compile(hint) for hint, _ in _PII_FORMATS.values()}
_PATTERNS = {
    kind: (hint, regex.compile(pattern))
    for kind, (hint, pattern) in _PII_FORMATS.items()
}
_NAME = r"\p{Lu}[\p{L}\p{M}]*(?:['’-]\p{Lu}[\p{L}\p{M}]*)*(?<=\w\w)(?![\w@])"
_CAPITALISED = regex.compile(r"\p{Lu}(?<!\w.)[\p{L}\p{M}]+")
_ANY_NAME = regex.compile(rf"(?<!\w){_NAME}")
_AFTER_TITLE = regex.compile(rf"\.? (?:({_NAME}) )?(?:\p{{Lu}}\. )?({_NAME})")
_AFTER_GIVEN_NAME = regex.compile(rf" (?:\p{{Lu}}\. )?({_NAME})")
_NAME_TRIGGERS = {
    *TITLES,
    *(
        to_case(name)
        for name in GROUP_BY_GIVEN_NAME
        for to_case in (str.title, str.upper)
    ),
}


class Mention(NamedTuple):
    """A text span that refers to an entity. Mentions of the same entity share a kind and value."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(number: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in number[4:] + number[:4])) % 97


def _canonicalise(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a matched value, or None if it is not valid for ``kind``."""
    normalised = "".join(filter(str.isalnum, raw_value)).lower()
    match kind:
        case "secret" | "ipv4":
            return raw_value if any(map(str.isdigit, raw_value)) else None
        case "email":
            return raw_value.lower()
        case "ipv6":
            try:
                address = ipaddress.IPv6Address(raw_value)
            except ValueError:
                return None
            return (
                address.packed.hex(":", 2)
                if address.ipv4_mapped
                else address.compressed
            )
        case "iban":
            return normalised if iban_remainder(normalised) == 1 else None
        case "card":
            # Skip the Luhn check for 16-digit numbers: a mistyped card number is still sensitive.
            return (
                normalised
                if len(normalised) == 16 or not luhn_remainder(normalised)
                else None
            )
    return normalised if len(normalised) >= 7 else None


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    matched_hints = {hint for hint, pattern in _HINTS.items() if pattern.search(text)}
    for kind, (hint, pattern) in _PATTERNS.items():
        for match in pattern.finditer(text) if hint in matched_hints else ():
            if value := _canonicalise(kind, match[0]):
                yield Mention(*match.span(), kind, value)


def _make_name_mention(
    text: str, span: tuple[int, int], kind: str, gender: str | None
) -> Mention:
    value = text[slice(*span)].lower()
    if kind == SURNAME and gender == FEMALE:
        for feminine, masculine in FEMININE_ENDINGS.items():
            if value.endswith(feminine):
                value = value.removesuffix(feminine) + masculine
    return Mention(*span, kind, value, gender)


def _find_introduced_names(text: str) -> Iterator[Mention]:
    """Yield names that follow a title, and known given names with the surname that follows them."""
    if _NAME_TRIGGERS.isdisjoint(_CAPITALISED.findall(text)):
        return
    for trigger in _CAPITALISED.finditer(text):
        if trigger[0] in TITLES and (match := _AFTER_TITLE.match(text, trigger.end())):
            _, gender = GROUP_BY_GIVEN_NAME.get(
                (match[1] or "").lower(), (None, TITLES[trigger[0]])
            )
            if match[1] and match[1] not in TITLES:
                yield _make_name_mention(text, match.span(1), GIVEN_NAME, gender)
            if match[2] not in TITLES:
                yield _make_name_mention(text, match.span(2), SURNAME, gender)
        elif trigger[0].lower() in GROUP_BY_GIVEN_NAME:
            if match := _AFTER_GIVEN_NAME.match(text, trigger.end()):
                _, gender = GROUP_BY_GIVEN_NAME[trigger[0].lower()]
                yield _make_name_mention(text, trigger.span(), GIVEN_NAME, gender)
                yield _make_name_mention(text, match.span(1), SURNAME, gender)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield names introduced by a title or known given name, then all their occurrences in the text."""
    introduced = list(_find_introduced_names(text))
    yield from introduced
    mentions_by_name = {
        text[mention.start : mention.end].lower(): mention
        for mention in reversed(introduced)
    }
    for match in _ANY_NAME.finditer(text) if mentions_by_name else ():
        if mention := mentions_by_name.get(match[0].lower()):
            yield mention._replace(start=match.start(), end=match.end())


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions: list[Mention] = []
    candidates = [*_find_pattern_mentions(text), *_find_name_mentions(text)]
    for mention in sorted(
        candidates, key=lambda candidate: (candidate.start, -candidate.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
