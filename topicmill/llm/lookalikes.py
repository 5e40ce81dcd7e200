"""Format-preserving surrogate values, derived deterministically from a secret key."""

from __future__ import annotations

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence
from itertools import count
from typing import TypeVar

from topicmill.llm.personal_data import (
    FEMALE,
    FEMININE_ENDINGS,
    GIVEN_NAME,
    GIVEN_NAMES,
    GROUP_BY_GIVEN_NAME,
    MALE,
    SURNAME,
    iban_remainder,
    luhn_remainder,
)

Option = TypeVar("Option")

# After this many collisions, treat the format's value space as exhausted and widen it.
ATTEMPTS_PER_WIDTH = 64

# Vowels, consonants and synthetic name suffixes for each script.
_LETTERS = {
    "LATIN": ("aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстф"),
    "GREEK": ("αεηιο", "βγδζθκλμνπρτφχ"),
}
_ENDINGS = {
    "LATIN": {FEMALE: "a", MALE: "o", None: "en", SURNAME: "er"},
    "CYRILLIC": {FEMALE: "ия", MALE: "ий", None: "я", SURNAME: "ов"},
    "GREEK": {FEMALE: "ία", MALE: "ης", None: "ι", SURNAME: "ος"},
}


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, *context: object) -> None:
        self._seed = hmac.digest(key, repr(context).encode(), "sha256")
        self._throws = count()

    def pick(self, options: Sequence[Option]) -> Option:
        """Return a pseudorandom element of ``options``."""
        digest = hmac.digest(self._seed, next(self._throws).to_bytes(8), "sha256")
        return options[int.from_bytes(digest[:8]) % len(options)]

    def like(self, text: str) -> str:
        """Randomise digits and letters, preserving character class, script and case."""
        is_hex = set(text) <= set(string.hexdigits + ":") and not text.isalpha()
        sampled = (
            self.pick(_same_class_characters(char.lower()[0], is_hex)) for char in text
        )
        return "".join(
            new.upper() if old.isupper() else new for old, new in zip(text, sampled)
        )


def get_script(text: str) -> str:
    """Return the script of the first character, taken from its Unicode name."""
    return unicodedata.name(text[0], "").partition(" ")[0]


def _same_class_characters(char: str, is_hex: bool) -> Sequence[str]:
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    if is_hex:
        return "abcdef"
    if letters := _LETTERS.get(get_script(char)):
        return letters[unicodedata.normalize("NFD", char)[0] not in letters[0]]
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    char_class = get_script(char), unicodedata.category(char)
    return [c for c in block if (get_script(c), unicodedata.category(c)) == char_class]


def _generate_name(
    key: bytes, rng: _KeyedRandom, value: str, suffix_type: str | None, extra_width: int
) -> str:
    if suffix_type != SURNAME and value in GROUP_BY_GIVEN_NAME:
        # Map known names through a keyed cyclic permutation, so their surrogates never collide.
        names = GIVEN_NAMES[GROUP_BY_GIVEN_NAME[value]]
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        return shuffled[shuffled.index(value) - 1]
    if (script := get_script(value)) not in _LETTERS:
        return rng.like(value + value[-1] * extra_width)
    vowels, consonants = _LETTERS[script]
    while True:
        syllables = [
            rng.pick(consonants) + rng.pick(vowels) for _ in range(2 + extra_width)
        ]
        name = "".join(
            [*syllables, rng.pick(consonants), _ENDINGS[script][suffix_type]]
        )
        if name not in GROUP_BY_GIVEN_NAME:
            return name


def _generate_octet(rng: _KeyedRandom, octet: str, any_width: bool) -> str:
    same_width_values = range(
        max(1, 10 ** (len(octet) - 1)), min(10 ** len(octet), 224)
    )
    return str(rng.pick(range(256) if any_width else same_width_values))


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate the candidate surrogate for one attempt, in the canonical format for ``kind``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    if kind in (GIVEN_NAME, SURNAME):
        return _generate_name(
            key, rng, value, SURNAME if kind == SURNAME else gender, extra_width
        )
    match kind:
        case "email":
            user, _, domain = value.rpartition("@")
            site, _, tld = domain.rpartition(".")
            return f"{rng.like(user + '00' * extra_width)}@{_KeyedRandom(key, domain).like(site)}.{tld}"
        case "ipv4":
            return ".".join(
                _generate_octet(rng, octet, extra_width > 0)
                for octet in value.split(".")
            )
        case "ipv6":
            return ipaddress.IPv6Address(rng.like(value)).compressed
        case "card":
            digits = value[0] + rng.like(value[1:-1])
            return digits + str(-luhn_remainder(digits + "0") % 10)
        case "iban":
            account = rng.like(value[4:])
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "ssn":
            area, group, serial = (
                rng.pick(range(1, end)) for end in (666, 100, 10_000)
            )
            return f"{area:03d}{group:02d}{serial:04d}{rng.like('0' * extra_width)}"
        case "phone":
            first_digit = "0" if value[0] == "0" else rng.pick("23456789")
            return first_digit + rng.like(value[1:] + "0" * extra_width)
    return rng.like(value + "0" * extra_width)


def format_surrogate(
    surrogate: str, kind: str, mention: str, gender: str | None
) -> str:
    """Format a surrogate to match the case, separators and gender of the original mention."""
    if kind in (GIVEN_NAME, SURNAME):
        if kind == SURNAME and gender == FEMALE:
            for feminine, masculine in FEMININE_ENDINGS.items():
                if surrogate.endswith(masculine):
                    surrogate = surrogate.removesuffix(masculine) + feminine
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind in ("email", "ipv6"):
        pairs = zip(mention.ljust(len(surrogate)), surrogate)
        cased = (new.upper() if old.isupper() else new for old, new in pairs)
        return surrogate.upper() if mention.isupper() else "".join(cased)
    new_chars = iter(surrogate.upper())
    return "".join(
        [*(next(new_chars) if char.isalnum() else char for char in mention), *new_chars]
    )
