"""PII candidate extraction and noisy labeling functions for weak supervision.

Candidate extraction favours recall. Each labeling function votes 1 (PII), -1 (not PII) or 0
(abstain) based on a pattern, a gazetteer or the preceding context. None is reliable on its own.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidytill.llm.pii_patterns import is_card, is_ip, is_phone

_CONTEXT_CHARACTERS = 40

# Gazetteers: common English, German, French and Spanish names, and non-person entity keywords.
GIVEN_NAMES = frozenset(
    """Alexander Alice Amanda Andrew Anna Anthony Antonio Barbara Bob Brian Camille Carlos Carmen
    Carol Catherine Charles Charlotte Christopher Claire Daniel David Diego Elizabeth Emily Emma
    Francisco François Frank George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John
    Jorge José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Louis Lucía Luis Lukas
    Manuel Margaret Maria María Marie Mark Martin Mary Matthew Michael Michel Miguel Monika Nancy
    Nathalie Nicolas Oliver Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard
    Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """Adams Allen Anderson Baker Bauer Becker Bernard Brown Campbell Chen Clark Davis Díaz Doe
    Dubois Dupont Durand Evans Fernández Fischer Garcia García Gómez González Harris Hernández
    Hoffmann Jackson Johnson Jones Kim Koch Laurent Lee Lefebvre Leroy Lewis Lopez López Martin
    Martinez Martínez Meyer Miller Moore Moreau Müller Nelson Nguyen Patel Pérez Petit Richter
    Roberts Robinson Rodriguez Rodríguez Sánchez Schmidt Schneider Schulz Scott Singh Smith Taylor
    Thompson Wagner Walker Wang Weber White Williams Wilson Wright Young""".split()
)
NON_PERSON_WORDS = frozenset(
    """Agency Airport Association Avenue Bank Center City College Company Corporation County
    Department Foundation Group Hospital Hotel Inc Institute Lake Library Licence License Ltd Museum
    Park Public River Road School Software Station Street University Version""".split()
)
_TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora"
)
_STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Place|Square|Way"
)
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|sk_live_|sk-"
_SECRET_WORDS = "password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key"
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"

_TECHNICAL_CONTEXT = re.compile(
    r"(?i)\b(?:version|release|build|isbn|order|invoice|serial|sku|ticket|tracking|section)"
    r"(?: number| no| id)?\W*\Z"
)
_PLACEHOLDER = re.compile(
    r"(?i)\W*(\w)(?:\1|\W)*+|\W+|changeme|redacted|required|example|your[_-].*|[$<{\[].*"
    r"|127\.0\.0\.1"
)


def _is_ip_address(text: str) -> bool:
    if ":" not in text:
        return is_ip(text)
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_social_security_number(text: str) -> bool:
    return not re.match("000|666|9|.{4}00|.{7}0000", text)


def _looks_like_secret(text: str) -> bool | None:
    """Return True if the text contains a digit, False for an ordinary word, and None otherwise."""
    if any(map(str.isdigit, text)):
        return True
    return False if re.fullmatch(r"[A-Za-z][a-z]{1,14}\.?", text) else None


def _could_be_phone(text: str) -> bool | None:
    """Return False for an invalid digit count, else None: many non-phone numbers also pass."""
    return None if is_phone(text) else False


@dataclass(frozen=True)
class PiiKind:
    """Candidate extraction and labeling rules for one kind of PII.

    ``gate`` is a prefilter that matches every text with a candidate and is much cheaper than
    ``pattern``. The pattern's first capture group, if any, is the candidate. ``typical`` matches
    distinctive formats, ``listed`` matches a known prefix or word, and ``cues`` matches keywords
    in the preceding context.
    """

    gate: str
    pattern: str
    cues: str
    is_valid: Callable[[str], bool | None] | None = None
    typical: str | None = None
    listed: str | None = None


_DIGIT = "[0-9]"
KINDS = {
    "email": PiiKind(
        gate=r"@|[\[(]at[\])]",
        pattern=r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        cues="e-?mail|mailto|contact|write to|correo|courriel",
        typical=r"(?i).*\W[a-z]{2,}",
        listed=r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    ),
    "ip": PiiKind(
        gate=_DIGIT,
        pattern=r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
        r"|[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:]|\.[0-9])",
        cues="ip|ipv[46]|address|host|server|client",
        is_valid=_is_ip_address,
        typical=r"[0-9.]+|(?i:[23f][0-9a-f]{3}):.*",
    ),
    "card": PiiKind(
        gate=_DIGIT,
        pattern=r"(?<![\w+])(?=([0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}"
        r"|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})\b)",
        cues="card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        is_valid=is_card,
        listed="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    ),
    "phone": PiiKind(
        gate=_DIGIT,
        pattern=r"(?<![\w+.-])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{3,4}|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{6,8}"
        r"|\+?[0-9]{10,12})(?!\w|[.-][0-9])",
        cues="phone|telephone|tel|mobile|cell|fax|call|telefon|téléphone|teléfono",
        is_valid=_could_be_phone,
        typical=r"\+.*|\([0-9]+\).*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
        listed=r"^\+[1-9]|^\(?[2-9][0-9]{2}\W+[2-9][0-9]{2}\W[0-9]{4}$|^0[1-7][ .]",
    ),
    "ssn": PiiKind(
        gate=_DIGIT,
        pattern=r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])",
        cues="ssn|social security",
        is_valid=_is_social_security_number,
        typical="...-..-....",
    ),
    "iban": PiiKind(
        gate=_DIGIT,
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="iban|account|konto|compte|cuenta",
        is_valid=_is_iban,
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    "birth_date": PiiKind(
        gate=_DIGIT,
        pattern=r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="born|birth|birthday|dob|geboren|née? le|nacimiento",
    ),
    "address": PiiKind(
        gate=_DIGIT,
        pattern=rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b",
        cues="address|lives?|living|resides?|ship to|adresse|dirección",
        typical=rf"[0-9]+(?: \w+){{1,2}} (?:{_STREET_SUFFIXES})",
        listed=rf" (?:{_STREET_SUFFIXES})\b",
    ),
    "secret": PiiKind(
        gate=rf"[=:]|{_KEY_PREFIXES}",
        pattern=rf"""(?i:{_SECRET_WORDS})["']? ?[=:] ?["']?([^\s"',;]{{6,}}+)"""
        rf"|\b(?:{_KEY_PREFIXES})[\w-]{{16,}}+",
        cues=_SECRET_WORDS,
        is_valid=_looks_like_secret,
        typical=r"A[KS]IA[A-Z0-9]{16}|(?=\D*\d)\S{16,}",
        listed=f"^(?:{_KEY_PREFIXES})",
    ),
    "name": PiiKind(
        gate=rf"{_CAPITALISED} {_CAPITALISED}|\b(?:{_TITLES})\. ",
        pattern=rf"\b(?:{_TITLES})\.? ({_CAPITALISED}(?: {_CAPITALISED})?)\b"
        rf"|\b(?=({_CAPITALISED} {_CAPITALISED})\b)(?!(\w+) \3\b)",
        cues=f"{_TITLES}|name|dear|signed|regards|sincerely|patient|contact|nombre",
    ),
}


class Candidate(NamedTuple):
    """A text span that may be PII, with its preceding context."""

    kind: str
    start: int
    end: int
    text: str
    before: str


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(row index, candidate)`` for every candidate in an array of non-null texts."""
    for prefilter in dict.fromkeys(kind.gate for kind in KINDS.values()):
        patterns = {
            name: kind.pattern for name, kind in KINDS.items() if kind.gate == prefilter
        }
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist():
            text = texts[row].as_py()
            for name, pattern in patterns.items():
                for match in re.finditer(pattern, text):
                    start, end = match.span(match.lastindex or 0)
                    context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                    yield row, Candidate(name, start, end, text[start:end], context)


def passes_check(candidate: Candidate) -> int:
    is_valid = KINDS[candidate.kind].is_valid
    return {True: 1, False: -1, None: 0}[is_valid and is_valid(candidate.text)]


def has_typical_spelling(candidate: Candidate) -> int:
    pattern = KINDS[candidate.kind].typical
    return 1 if pattern and re.fullmatch(pattern, candidate.text) else 0


def is_placeholder(candidate: Candidate) -> int:
    return -1 if _PLACEHOLDER.fullmatch(candidate.text) else 0


def has_listed_part(candidate: Candidate) -> int:
    pattern = KINDS[candidate.kind].listed
    return 1 if pattern and re.search(pattern, candidate.text) else 0


def has_given_name(candidate: Candidate) -> int:
    return 1 if candidate.text.partition(" ")[0] in GIVEN_NAMES else 0


def has_family_name(candidate: Candidate) -> int:
    return (
        1
        if candidate.kind == "name" and candidate.text.split()[-1] in FAMILY_NAMES
        else 0
    )


def names_a_thing(candidate: Candidate) -> int:
    return (
        -1
        if candidate.kind == "name" and NON_PERSON_WORDS & set(candidate.text.split())
        else 0
    )


def has_cue_nearby(candidate: Candidate) -> int:
    pattern = rf"(?i)(?<![^\W_])(?:{KINDS[candidate.kind].cues})\b"
    return 1 if re.search(pattern, candidate.before) else 0


def is_announced(candidate: Candidate) -> int:
    pattern = rf"(?i)(?<![^\W_])(?:{KINDS[candidate.kind].cues})(?: number| me| us| is| at| on)*\W*\Z"
    return 1 if re.search(pattern, candidate.before) else 0


def has_technical_context(candidate: Candidate) -> int:
    return -1 if _TECHNICAL_CONTEXT.search(candidate.before) else 0


PATTERN_LABELERS = (passes_check, has_typical_spelling, is_placeholder)
GAZETTEER_LABELERS = (has_listed_part, has_given_name, has_family_name, names_a_thing)
CONTEXT_LABELERS = (has_cue_nearby, is_announced, has_technical_context)
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)

# Features not used by any labeling function, which let the classifier generalize beyond the votes.
BINARY_FEATURES = (
    lambda candidate: len(candidate.text) >= 12,
    lambda candidate: len(candidate.text) >= 24,
    lambda candidate: " " in candidate.text,
    lambda candidate: "-" in candidate.text,
    lambda candidate: candidate.before.rstrip(" ")[-1:] in ("", "\n", ".", "!", "?"),
    lambda candidate: candidate.before.rstrip(" \"'")[-1:] in (":", "="),
)


def extract_features(candidate: Candidate) -> tuple[int, ...]:
    """Return the votes of all :data:`LABELERS`, followed by :data:`BINARY_FEATURES` as 0 or 1."""
    return tuple(
        int(feature_fn(candidate)) for feature_fn in (*LABELERS, *BINARY_FEATURES)
    )
