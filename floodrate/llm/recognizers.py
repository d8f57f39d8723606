"""PII recognizers: the regex pattern, validator and context words for each entity type.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching time linear and stack depth
constant on arbitrarily long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


@dataclass(frozen=True)
class Recognizer:
    """A PII rule. Matches of ``pattern`` that pass ``is_valid`` get a base ``score``, boosted by nearby ``cues``.

    If ``certain`` is set, spans are reported regardless of their score.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    certain: bool = False


def passes_luhn(digits: Column) -> Column:
    """Check the Luhn checksum: after doubling every second digit from the right, the digit sum must be 0 mod 10."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _array_sum(transform(_base36_values(reverse(digits)), luhn_value)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check the IBAN checksum: with the first four characters moved last and A-Z as 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(_base36_values(rotated), lit(0), update_remainder) == 1


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda total, value: total + value)


def _base36_values(text: Column) -> Column:
    return transform(
        split(text, ""), lambda character: conv(character, 36, 10).cast("int")
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _accept_any_match(match: Column) -> Column:
    return match.isNotNull()


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: length(_extract_digits(match)).between(
        min_digits, max_digits
    ) & passes_luhn(_extract_digits(match))


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(match: Column) -> Column:
    weighted = transform(
        _base36_values(match), lambda digit, index: digit * lit([3, 7, 1])[index % 3]
    )
    return _array_sum(weighted) % 10 == 0


_CARD_CUES = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _accept_any_match,
        score=0.9,
        cues=("email", "mail", "contact", "courriel", "correo"),
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        score=0.6,
        cues=("ip", "address", "host", "client", "login"),
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        score=0.7,
        cues=_CARD_CUES,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        score=0.6,
        cues=_PHONE_CUES,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        score=0.8,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # Catches a card number next to other digits (e.g. an expiry date), which "card" matches as one number and rejects.
    Recognizer(
        "adjoining_card",
        r"[2-6](?<![0-9]{2})[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _make_card_validator(16, 16),
        score=0.6,
        cues=_CARD_CUES,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        score=0.4,
        cues=_CARD_CUES,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([2-9][0-9]{2}\) ?|[2-9](?<![0-9]{2})[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _accept_any_match,
        score=0.4,
        cues=_PHONE_CUES,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        score=0.4,
        cues=("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![0-9]{2})[0-9]{8}(?![0-9])",
        _is_routing_number,
        score=0.3,
        cues=("routing", "aba", "bank"),
    ),
)

# Context words indicating that the number after them is a false positive.
NEGATIVE_CUES = (
    "version",
    "release",
    "build",
    "isbn",
    "serial",
    "order",
    "invoice",
    "tracking",
    "section",
)
