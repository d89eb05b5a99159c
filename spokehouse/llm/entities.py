"""Column expressions that detect PII and credentials in text.

A *mention* is a single match. It consists of a sensitive ``value`` between a non-identifying prefix
(``lead``) and suffix (``tail``), such as ``password=`` or ``com``. Its ``identity`` is the value
normalized by lowercasing and removing separators, so that differently formatted mentions resolve
to the same entity.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    inline,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Catherine Chloé Claire Claudia
        Elena Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda
        Lisa Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Petra Sabine Sarah
        Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward François
        George Hans Henry Jacques James Javier John José Joseph Juan Klaus Louis Luis Manuel Matthew
        Michael Miguel Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas
        William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics that precede a name, and family name suffixes that indicate gender.
_TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
_GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης η".split()

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

_WORD_START = rf"(?<!{LETTER_OR_DIGIT})"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}\p{L}*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_TITLE_PATTERN = rf"(?:{'|'.join(_TITLES)})\.? "
_GIVEN_NAME_PATTERN = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
)
_FULL_NAME_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?:(?:{_TITLE_PATTERN}){{1,3}}|{_GIVEN_NAME_PATTERN} ){_CAPITALIZED_WORD}(?:[ -]{_CAPITALIZED_WORD})?"


class EntityPattern(NamedTuple):
    """Java regexes for the prefix, value and suffix of one format of an entity type."""

    kind: str
    value: str
    lead: str = ""
    tail: str = ""

    @property
    def pattern(self) -> str:
        return f"({self.lead})({self.value})({self.tail})"


_ENTITY_PATTERNS = [
    EntityPattern(
        "email",
        LETTER_OR_DIGIT + r"[\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        tail=r"\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        rf"""(?=[^\s"']{{0,8}}{LETTER_OR_DIGIT})[^\s"']{{6,}}+""",
        lead=r"""(?i:passw(?:or)?d|secret|token|(?:access|api)[_-]?key)["']? ?[=:] ?["']?""",
    ),
    EntityPattern(
        "secret", r"[A-Za-z0-9][\w-]{15,}+", lead=r"AKIA|ASIA|gh[oprsu]_|sk-|xox[abp]-"
    ),
    EntityPattern(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){1,6}(?: ?\d[A-Z\d]{0,2})?",
    ),
    EntityPattern(
        "card", r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)"
    ),
    EntityPattern("ssn", r"\d{3}-\d\d-\d{4}(?!\d)"),
    EntityPattern("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    EntityPattern(
        "ipv6",
        rf"{_HEX_GROUP}:(?:(?:{_HEX_GROUP}:){{6}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{1,5}}(?::{_HEX_GROUP}){{1,5}})",
    ),
    EntityPattern(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", lead=r"\+1[ .-]?|"
    ),
    EntityPattern(
        "phone", r"\d(?:[ .-]?\d){5,11}(?!\d)", lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
    ),
]

# Used only for parsing. Name tokens are detected from the full names in each text, not by a
# fixed pattern.
_NAME_PATTERNS = [
    EntityPattern("given_name", _GIVEN_NAME_PATTERN),
    EntityPattern(
        "family_name", r"\p{Lu}\p{L}+?", tail="|".join([*_GENDERED_ENDINGS, ""])
    ),
]

_ANY_ENTITY_PATTERN = "|".join(
    f"(?:{entity.lead})(?:{entity.value})(?:{entity.tail})"
    for entity in _ENTITY_PATTERNS
)
_ANY_ENTITY_PATTERN = _ANY_ENTITY_PATTERN.replace("(?:)", "")


def has_mention(text: Column) -> Column:
    """Return whether the text matches any entity or name pattern; false for null."""
    return coalesce(
        text.rlike(f"{_WORD_START}(?:{_ANY_ENTITY_PATTERN}|{_FULL_NAME_PATTERN})"),
        lit(False),
    )


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every mention in the text.

    A full name is a known given name or a title followed by capitalized words. Each name token is
    then matched anywhere in the text, so ``Schmidt`` alone is detected if ``Anna Schmidt`` appears.
    """
    names = regexp_extract_all(text, lit(_WORD_START + _FULL_NAME_PATTERN), 0)
    names = transform(
        names, lambda name: regexp_replace(name, f"^(?:{_TITLE_PATTERN})+", "")
    )
    tokens = transform(names, lambda name: split(name, "[ -]"))
    alternation = array_join(array_append(array_distinct(flatten(tokens)), "(?!)"), "|")
    prefix = rf"{_WORD_START}(?:{_ANY_ENTITY_PATTERN}|(?=\p{{Lu}})(?:"
    suffix = rf")(?!{LETTER_OR_DIGIT}))"
    return concat(lit(prefix), alternation, lit(suffix))


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Parse ``mention`` into ``kind``, ``lead``, ``value``, ``tail`` and ``identity`` columns.

    ``kind`` is null for a value that matches the card or IBAN format but fails its checksum.
    """

    def extract_fields(entity: EntityPattern) -> Column:
        anchored_pattern = rf"^{entity.pattern}\z"
        groups = enumerate(("lead", "value", "tail"), start=1)
        fields = (
            regexp_extract("mention", anchored_pattern, group).alias(name)
            for group, name in groups
        )
        mention_struct = struct(lit(entity.kind).alias("kind"), *fields)
        return when(col("mention").rlike(anchored_pattern), mention_struct)

    parsed = mentions.select(
        "*",
        inline(
            array(coalesce(*map(extract_fields, _ENTITY_PATTERNS + _NAME_PATTERNS)))
        ),
    )
    kind, identity = col("kind"), col("identity")
    normalized = regexp_replace(lower("value"), r"[^\p{L}\p{N}]", "")
    fails_checksum = (
        when(kind == "card", identity != with_luhn_check_digit(identity))
        .when(kind == "iban", identity != with_iban_check_digits(identity))
        .otherwise(False)
    )
    parsed = parsed.withColumn(
        "identity", when(kind == "ipv4", col("value")).otherwise(normalized)
    )
    return parsed.withColumn("kind", when(~fails_checksum, kind))


def with_luhn_check_digit(card_number: Column) -> Column:
    """Return the card number with its last digit replaced by the correct Luhn check digit."""
    payload = left(card_number, length(card_number) - 1)

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (2 - index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)))


def with_iban_check_digits(iban: Column) -> Column:
    """Recompute the ISO 7064 mod 97 check digits (characters 3 and 4) of a lowercase IBAN."""
    country_code = left(iban, lit(2))
    bban = substr(iban, lit(5))

    def update_remainder(acc: Column, char: Column) -> Column:
        digit_value = F.ascii(char) - ord("0")
        letter_value = F.ascii(char) - ord("a") + 10
        return (
            when(char <= "9", acc * 10 + digit_value).otherwise(
                acc * 100 + letter_value
            )
            % 97
        )

    remainder = aggregate(
        split(concat(bban, country_code, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country_code, format_string("%02d", 98 - remainder), bban)
