"""PII candidate patterns and weak labeling functions, implemented as column expressions.

A candidate is a struct with its ``kind``, its ``value``, and the text ``before`` and ``after`` it. A labeler
votes 1 (PII), -1 (not PII) or 0 (abstain).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substring,
    transform,
    when,
    xxhash64,
)

# Gazetteers: common given names and surnames, street suffixes, mail providers, and access key prefixes.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia Karen Klaus
    Laura Linda Louis Lucía Lukas Manuel Maria María Marie Mark Mary Michael Mohammed Nathalie Nicolas Olivia
    Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William
""".split()
SURNAMES = """
    Becker Bernard Brown Chen Davis Doe Dubois Durand Fernández Fischer García González Johnson Jones Khan Kim Lee
    López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Petit Rodríguez Sánchez Schmidt Schneider Singh
    Smith Taylor Wagner Wang Weber Williams Wilson
""".split()
STREET_SUFFIXES = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
ORGANISATION_WORDS = """
    Airport Bank Church City College Company Corporation Foundation Group Hospital Hotel Inc Institute Library Ltd
    Museum New Park River School Station United University
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()
KEY_PREFIXES = "AKIA ASIA ghp_ gho_ sk_live_ xoxb- xoxp-".split()
# Titles and salutations that precede a name but are not part of it.
TITLES = "Attn Contact Dear Don Doña Dr Frau Hello Herr Hi Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora".split()

_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
# Filler allowed between a context cue and its candidate, as in "card number is: ".
_FILLER_PATTERN = r"(?:[^\p{L}\n]{1,4}(?:number|no|is|on|me|at))*[^\p{L}\p{N}]{0,6}"
_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api[_-]?key)"


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class PiiPattern:
    """A regex that generates PII candidates. Texts that don't match the cheap ``needs`` prefilter are skipped.

    Well-formed matches of a ``base`` pattern are treated as PII regardless of the classifier score.
    """

    kind: str
    regex: str
    needs: str
    base: bool = False


# Possessive quantifiers and lookbehinds don't change the matches, but keep Java's regex engine linear and stack-safe.
PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    PiiPattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", base=True),
    PiiPattern("card", r"[0-9](?:[ -]?[0-9]){12,}+", "[0-9]", base=True),
    PiiPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", base=True),
    PiiPattern(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        "[0-9]",
    ),
    PiiPattern(
        "phone",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    PiiPattern(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]"
    ),
    PiiPattern(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{1,2}[./]){2}[0-9]{4}|(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}",
        "[0-9]",
    ),
    PiiPattern(
        "address",
        rf"(?<![\w.,])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}+",
        "[0-9]",
    ),
    PiiPattern("secret", r"(?<![\w-])(?=[\w-]{0,63}[0-9])[\w-]{16,}+", "[0-9]"),
    PiiPattern(
        "secret",
        rf"""(?<=[=:"' ])(?<={_SECRET_NAME_PATTERN} ?[=:] ?["']?)[^\s"']{{6,}}+""",
        "[=:]",
    ),
    PiiPattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(TITLES)}\b){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}+",
        " ",
    ),
)
PII_KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))

# Keywords just before a candidate: positive cues for each kind, and negative cues for any number or code.
CONTEXT_CUES = {
    "email": "e-?mail|contact|write to|courriel|correo",
    "ip": "ip|address|host|client|logged in",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "call|phone|tel|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "address": "lives? at|address|ship to|deliver to",
    "secret": "password|passwd|secret|token|key|api_key|bearer",
    "name": "|".join(
        [*TITLES, "name", "name is", "signed", "regards", "sincerely", "patient"]
    ),
}
NEGATIVE_CONTEXT_CUES = "version|release|build|isbn|order|invoice|part|sku|serial|commit|checksum|sha[0-9]*|md5|chapter"


def _by_kind(candidate: Column, checks: Mapping[str, Column]) -> Column:
    """Return the result of the check for the candidate's kind, or null if that kind has none."""
    return coalesce(
        *[when(candidate["kind"] == kind, check) for kind, check in checks.items()]
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = reverse(lpad(digits, 19, "0"))
    values = [
        F.ascii(substring(reversed_digits, i + 1, 1)) - ord("0") for i in range(19)
    ]
    terms = [
        (value * 2 + (value >= 5).cast("int")) % 10 if i % 2 else value
        for i, value in enumerate(values)
    ]
    return reduce(operator.add, terms) % 10 == 0


def well_formed(candidate: Column) -> Column:
    """Return whether a candidate passes its kind's format check or checksum, or null if that kind has none."""
    value = candidate["value"]
    digits = regexp_replace(value, "[^0-9]+", "")
    return _by_kind(
        candidate,
        {
            "email": lit(True),
            "ip": value.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
            "card": length(digits).between(13, 19) & _passes_luhn(digits),
            "phone": length(digits).between(9, 15),
            "national_id": ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        },
    )


def votes(candidate: Column) -> dict[str, Column]:
    """Return each labeler's vote, keyed by labeler name. The candidate must have a ``well_formed`` field."""
    kind, value, before, after, is_valid = (
        candidate[f] for f in ("kind", "value", "before", "after", "well_formed")
    )

    def vote(condition: Column, sign: int) -> Column:
        return when(condition, sign).otherwise(0)

    def preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){_FILLER_PATTERN}\z")

    gazetteer_checks = {
        "email": value.rlike(rf"@{_any_of(MAIL_PROVIDERS)}\."),
        "address": value.rlike(f" {_any_of(STREET_SUFFIXES)}(?: |$)"),
        "secret": value.rlike(f"^{_any_of(KEY_PREFIXES)}"),
        "name": value.rlike(f"^{_any_of(GIVEN_NAMES)} "),
    }
    is_name_or_address = kind.isin("name", "address")
    return {
        "format": when(is_valid, 1).when(~is_valid, -1).otherwise(0),
        "placeholder": vote(
            value.rlike(
                r"^(\p{L}+) \1(?: |$)|^\W*(\w)(?:\W?\2){5,}+\W*$|(?i:xxxx|changeme)"
            ),
            -1,
        ),
        "known_value": vote(_by_kind(candidate, gazetteer_checks), 1),
        "known_surname": vote(
            (kind == "name") & value.rlike(f" {_any_of(SURNAMES)}$"), 1
        ),
        "organisation": vote(
            is_name_or_address & value.rlike(rf"\b{_any_of(ORGANISATION_WORDS)}\b"), -1
        ),
        "cue": vote(
            _by_kind(
                candidate,
                {name: preceded_by(cues) for name, cues in CONTEXT_CUES.items()},
            ),
            1,
        ),
        "counter_cue": vote(
            ~is_name_or_address & preceded_by(NEGATIVE_CONTEXT_CUES), -1
        ),
        "inside_code": vote(
            before.rlike(r"[\p{L}\p{N}/_]\z") | after.rlike(r"\A[\p{L}\p{N}/_]"), -1
        ),
        "inside_number": vote(
            (kind == "phone")
            & (before.rlike(r"[0-9][ -]\z") | after.rlike(r"\A[ -][0-9]")),
            -1,
        ),
    }


def terms(candidate: Column) -> dict[str, Column]:
    """Return hashed terms for the learned gazetteers: the words in a name or address, and a span's context bigrams."""
    kind = candidate["kind"]
    span_words = when(
        kind.isin("name", "address"),
        regexp_extract_all(candidate["value"], lit(_CAPITALISED_WORD_PATTERN), 0),
    )
    bigram_pattern = r"\p{L}++[^\p{L}\n]{1,3}+\p{L}++"
    before = regexp_extract_all(
        candidate["before"],
        lit(rf"(?<!\p{{L}}){bigram_pattern}[^\p{{L}}\n]{{1,3}}\z"),
        0,
    )
    after = regexp_extract_all(
        candidate["after"], lit(rf"\A[^\p{{L}}\n]{{1,3}}{bigram_pattern}"), 0
    )
    views = {
        "learned_word": coalesce(span_words, array()),
        "learned_context": concat(before, after),
    }
    return {
        name: transform(view_terms, lambda term: F.hex(xxhash64(kind, term)))
        for name, view_terms in views.items()
    }


def shape_features(candidate: Column) -> dict[str, Column]:
    """Return binary features that no labeler uses, so the classifier can generalise beyond the labelers."""
    value = candidate["value"]
    conditions = {
        "assigned": candidate["before"].rlike(r"""[=:] ?["']?\z"""),
        "letters_and_digits": value.rlike("[0-9]") & value.rlike(r"\p{L}"),
        "long": length(value) >= 20,
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}
