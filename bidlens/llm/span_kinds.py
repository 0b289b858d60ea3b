"""Kinds of personal data (PII), with the patterns, gazetteers and cue words used by their labelers.

Patterns use Java regex syntax. They are possessive and anchored wherever that does not affect the matches,
so a very long run of letters or digits is scanned in linear time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)


@dataclass(frozen=True)
class SpanKind:
    """Rules for extracting and labelling candidate spans of one kind.

    ``pattern`` extracts candidates and runs only on texts that match the ``needs`` prefilter, which every
    candidate must match. ``is_well_formed`` strictly validates a candidate. ``known`` and ``impersonal`` are
    gazetteer patterns searched within it, and ``cues`` are context words that precede it. For a ``certain``
    kind, a candidate is reported if and only if it is well-formed, regardless of the model's score.
    """

    name: str
    pattern: str
    needs: str = ""
    is_well_formed: Callable[[Column], Column] | None = None
    known: str | None = None
    impersonal: str | None = None
    cues: str = ""
    certain: bool = False


def any_word_pattern(words: str) -> str:
    """Build a case-insensitive regex matching any of the given words. Underscores count as word boundaries."""
    return (
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words.split())})(?![\p{{L}}\p{{N}}])"
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(f"^(?:{pattern})$")


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_digits(value)), ""), to_luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_digits(value)).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    """Check that the value has a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+(?:[-'’]?\p{Lu}\p{Ll}{1,24}+)?+"

# Honorifics, salutations and other words that precede a name.
_NAME_PREFIXES = """Author Contact Dear Don Doña Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Name Named
    Patient Prof Regards Señor Señora Signed Sincerely Sr Sra"""

# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = """Alice Ana Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria María Marie Mark Mary Michael Michel
    Monika Nathalie Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang"""
_FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Hoffmann Johnson Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Rodríguez
    Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"""

# Words indicating that a capitalised phrase names an organisation, place or other non-person entity.
_NON_PERSON_WORDS = """Agency Association Avenue Bank City Company Corporation County Department Foundation Group Inc
    Institute Lake License Ltd Ministry New North Press River Road School South States Street The United University
    Version"""

_STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_MONTHS = "January February March April May June July August September October November December"

# Words indicating that the number or code after them is not personal data.
IMPERSONAL_CUES = "build checksum commit digest hash invoice isbn md5 model order release sha sha1 sha256 sku version"

_MAIL_CUES = "contact correo courriel e-mail email mail mailto reach write"
_PHONE_CUES = "call cell fax handy llame mobile móvil phone tel telefon telephone teléfono téléphone"

# This order breaks ties between spans with the same start offset.
KINDS = (
    SpanKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_well_formed=lambda value: lit(True),
        known=r"(?i)\.(?:com|de|edu|es|fr|net|org|uk)$",
        impersonal=r"(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        cues=_MAIL_CUES,
        certain=True,
    ),
    SpanKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        is_well_formed=_matches(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        cues="address client from host ip",
        certain=True,
    ),
    SpanKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        is_well_formed=_is_card,
        known="^(?:3[47]|4|5[1-5]|6011)(?:[ -]?[0-9]){11}",
        cues="amex card carte credit debit kreditkarte mastercard tarjeta visa",
        certain=True,
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        is_well_formed=lambda value: length(_digits(value)).between(9, 15),
        known=r"^\+(?:1|3[1-49]|4[1-9]|5[2-7]|61|8[126]|91)",
        cues=_PHONE_CUES,
        certain=True,
    ),
    SpanKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9]{2,4}[ .-]){0,3}[0-9]{2,8}(?![\w-])",
        needs="[0-9]",
        is_well_formed=_matches(
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\(?0(?:\D{0,2}[0-9]){8,11}"
        ),
        known=r"^(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2}-[2-9][0-9]{2}-)",
        impersonal=r"^\(?0?8(?:00|33|44|55|66|77|88)\D",
        cues=_PHONE_CUES,
    ),
    SpanKind(
        "masked_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:(?:{_DOT}|\.)[\w-]{{1,63}}+){{1,4}}",
        needs=r"[ \[(](?:dot |dot[\])]|at[\])])",
        is_well_formed=lambda value: value.rlike(rf"{_DOT}|[\[(]at"),
        known=rf"(?:{_DOT}|[\[(]at.*\.)(?:com|de|edu|es|fr|net|org|uk)$",
        cues=_MAIL_CUES,
    ),
    SpanKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        is_well_formed=_matches("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        known="^(?!000|666)[0-7]",
        cues="insurance security social ssn tax",
    ),
    SpanKind(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        is_well_formed=_is_iban,
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        cues="account compte cuenta iban konto",
    ),
    SpanKind(
        "credential",
        r"(?<![\w+/-])(?=[\w+/-]{8})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++",
        needs="[0-9]",
        is_well_formed=lambda value: when(
            length(value) >= 16, ~value.rlike("[a-z]{4}[/-][a-z]{4}")
        ),
        known="^(?:AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-)",
        cues="apikey bearer contraseña key passe passwd password passwort pwd secret token",
    ),
    SpanKind(
        "street_address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD}){{1,3}} (?:{'|'.join(_STREET_WORDS.split())})(?!\p{{L}})",
        needs="[0-9]",
        is_well_formed=_matches("[1-9].*"),
        known=any_word_pattern(
            "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street"
        ),
        impersonal=any_word_pattern(_MONTHS),
        cues="address deliver lives living resides ship",
    ),
    SpanKind(
        "person",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{'|'.join(_NAME_PREFIXES.split())})[ .])"
        rf"{_CAPITALISED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}(?![\p{{L}}\p{{N}}])",
        is_well_formed=lambda value: when(
            value.rlike(rf"{any_word_pattern(_FAMILY_NAMES)}$"), True
        ),
        known=any_word_pattern(_GIVEN_NAMES),
        impersonal=any_word_pattern(_NON_PERSON_WORDS),
        cues=_NAME_PREFIXES,
    ),
)
