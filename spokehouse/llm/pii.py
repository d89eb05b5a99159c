"""Pseudonymize PII and credentials with realistic, format-preserving surrogates.

Each surrogate is derived from a keyed hash of its entity, so all mentions of an entity get the same
one across documents, and a guess cannot be verified without the key. Surrogates preserve the entity
type, format, case and script, the gender of names, and checksum validity. A candidate that collides
with a real entity in the corpus or with another surrogate is regenerated, so distinct entities stay
distinct.

There are too few given names for that approach, so they are mapped through a keyed cyclic
permutation within each gender and script. No Python code runs on the executors.
"""

from __future__ import annotations

import hashlib
import hmac
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    initcap,
    left,
    lit,
    map_keys,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spokehouse.llm import entities
from spokehouse.llm.frames import nest_columns, unnest_columns
from spokehouse.operators.joins import union_all
from spokehouse.operators.lookups import SkewAwareLookup
from spokehouse.scratch import ScratchDirectory, materialize

# Lengthen a surrogate by one character after this many collisions: its format is nearly exhausted.
_ATTEMPTS_PER_LENGTH = 8
_MAX_ATTEMPTS = 128


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each script. Other scripts fall back to Latin.
_ALPHABETS = {
    "Arabic": _char_range("ب", "غ"),
    "Cyrillic": _char_range("а", "я"),
    "Devanagari": _char_range("क", "न"),
    "Greek": _char_range("α", "ρ") + _char_range("σ", "ω"),
    "Han": _char_range("一", "仿"),
    "Hangul": _char_range("가", "곿"),
    "Hebrew": _char_range("א", "ת"),
    "Hiragana": _char_range("あ", "ん"),
    "Katakana": _char_range("ア", "ン"),
}

# Synthetic family names alternate between these consonants and vowels.
_CONSONANTS_AND_VOWELS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειοω"),
    "Latin": ("bdfgklmnprstvz", "aeiou"),
}


def replace_entities(
    docs: DataFrame, key: str, *, text_column: str = "text"
) -> DataFrame:
    """Replace PII in each row's text and add ``n_entities``, the number of mentions replaced.

    Email and IP addresses, phone, card, account and social security numbers, credentials and names
    are replaced at any position in a text of any length. All other content is unchanged, as are
    null and empty texts. No other column is inspected, duplicate rows are preserved, and empty
    input gives empty output. Texts with mentions are written to the shared checkpoint directory,
    and values derived from ``key`` appear in query plans, so treat both as being as sensitive as
    the input.
    """
    nested_df = nest_columns(docs)
    text = col("row")[text_column]
    with ScratchDirectory(docs.sparkSession) as scratch:
        row_id = monotonically_increasing_id()
        pii_df = nested_df.filter(entities.has_mention(text)).withColumn(
            "number", row_id
        )
        pii_df = scratch.materialize(pii_df)
        pattern = entities.build_mention_pattern(text)
        matches = posexplode(regexp_extract_all(text, pattern, 0)).alias(
            "place", "mention"
        )
        replacements_df = _build_replacements(
            pii_df.select("number", matches), key, scratch
        )

        gaps = split(text, pattern)
        segments = zip_with(
            gaps, "written", lambda gap, mention: concat_ws("", gap, mention)
        )
        output_columns = {
            text_column: array_join(segments, ""),
            "n_entities": col("n_entities"),
        }
        rewritten_df = materialize(
            unnest_columns(pii_df.join(replacements_df, "number"), **output_columns)
        )
    clean_df = unnest_columns(
        nested_df.filter(~entities.has_mention(text)), n_entities=lit(0).cast("long")
    )
    return clean_df.union(rewritten_df)


def _build_replacements(
    mentions_df: DataFrame, key: str, scratch: ScratchDirectory
) -> DataFrame:
    """Collect the replacements for each row ID (``number``) into ``written``, in mention order."""
    entity_hash = _hmac_sha256(key, concat("kind", lit(" "), "identity"))
    mentions_df = scratch.materialize(
        entities.parse_mentions(mentions_df).withColumn("entity", entity_hash)
    )
    valid_df = mentions_df.filter("kind IS NOT NULL")
    return (
        _resolve_collisions(valid_df, key, scratch)
        .join(valid_df)
        .withColumn("surrogate", _generate_candidate(key))
        .withColumn("mention", concat("lead", _format_surrogate(), "tail"))
        .select(*mentions_df.columns)
        .unionByName(mentions_df.filter("kind IS NULL"))
        .groupBy("number")
        .agg(
            expr("sort_array(collect_list((place, mention))).mention AS written"),
            count("kind").alias("n_entities"),
        )
    )


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104), keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _resolve_collisions(
    mentions_df: DataFrame, key: str, scratch: ScratchDirectory
) -> SkewAwareLookup:
    """Build a lookup from each ``entity`` to its first ``attempt`` with no collision.

    If several entities generate the same unused candidate in one attempt, the lowest hash wins.
    """
    entities_df = mentions_df.groupBy("entity", "kind", "identity").agg(
        count("*").alias("uses")
    )
    entities_df = scratch.materialize(entities_df)
    single_row_df = mentions_df.sparkSession.range(1, numPartitions=1)
    reserved_dfs = [
        entities_df.select("identity"),
        single_row_df.select(explode(map_keys(_build_given_name_map(key)))),
    ]
    resolved_dfs = [
        entities_df.filter("kind = 'given_name'").selectExpr(
            "entity", "uses", "0 AS attempt"
        )
    ]
    pending_df = entities_df.filter("kind <> 'given_name'")

    candidate = _generate_candidate(key)
    for attempt in range(_MAX_ATTEMPTS):
        candidates_df = pending_df.withColumn("attempt", lit(attempt)).withColumn(
            "candidate", candidate
        )
        candidates_df = scratch.materialize(candidates_df)
        claims = [
            df.toDF("candidate").withColumn("entity", lit(b"")) for df in reserved_dfs
        ]
        claims = union_all([*claims, candidates_df.select("candidate", "entity")])
        holders_df = claims.groupBy("candidate").agg(F.min("entity").alias("holder"))
        joined_df, metrics = scratch.measure(
            candidates_df.join(holders_df, "candidate"),
            collisions=count_if(expr("entity <> holder")),
        )
        accepted_df = joined_df.filter("entity = holder")
        resolved_dfs.append(accepted_df.select("entity", "uses", "attempt"))
        if not metrics.collisions:
            return SkewAwareLookup(union_all(resolved_dfs), ["entity"], scratch)
        reserved_dfs.append(accepted_df.select("candidate"))
        pending_df = joined_df.filter("entity <> holder").select(*entities_df.columns)
    raise RuntimeError(f"{metrics.collisions} entities found no free surrogate")


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one of the same gender and script, in keyed-hash order."""

    def hash_name(name: str) -> bytes:
        return hmac.digest(key.encode(), name.encode(), "sha256")

    cycles = (
        sorted(map(str.lower, names), key=hash_name)
        for names in entities.GIVEN_NAMES.values()
    )
    pairs = (pair for cycle in cycles for pair in zip(cycle, cycle[1:] + cycle[:1]))
    return str_to_map(lit(",".join(map(":".join, pairs))))


def _draw_index(position: Column | int, num_choices: Column | int) -> Column:
    """Hash the entity, attempt and ``position`` to an index in ``[0, num_choices)``."""
    return pmod(xxhash64("entity", "attempt", lit(position)), lit(num_choices)).cast(
        "int"
    )


def _draw_char(position: Column | int, alphabet: Column) -> Column:
    return substr(alphabet, _draw_index(position, F.length(alphabet)) + 1, lit(1))


def _lookup_by_script(
    text: Column, values_by_script: dict[str, str], default: str
) -> Column:
    cases = (
        when(text.rlike(rf"^\p{{Is{script}}}"), values_by_script[script])
        for script in values_by_script
    )
    return coalesce(*cases, lit(default))


def _generate_candidate(key: str) -> Column:
    """Generate the candidate surrogate for an entity and attempt, normalized like ``identity``."""
    kind, identity = col("kind"), col("identity")
    extra_length = floor(col("attempt") / _ATTEMPTS_PER_LENGTH).cast("int")
    octets = [
        _draw_index(0, 223) + 1,
        _draw_index(1, 256),
        _draw_index(2, 256),
        _draw_index(3, 254) + 1,
    ]
    padded = concat(identity, repeat(lit("0"), extra_length))
    randomized = _randomize_chars(padded, string.ascii_lowercase)

    def with_prefix(prefix: Column) -> Column:
        return overlay(randomized, prefix, 1)

    return (
        when(kind == "given_name", _build_given_name_map(key)[identity])
        .when(
            kind == "family_name",
            _generate_family_name(greatest(F.length(padded), 5 + extra_length)),
        )
        .when(kind == "ipv4", concat_ws(".", *octets))
        .when(
            kind == "card",
            entities.with_luhn_check_digit(with_prefix(left(identity, lit(1)))),
        )
        .when(
            kind == "iban",
            entities.with_iban_check_digits(with_prefix(left(identity, lit(2)))),
        )
        .when(kind.isin("phone", "ssn"), with_prefix(_draw_char(0, lit("2345678"))))
        .when(identity.rlike(r"^\p{XDigit}+$"), _randomize_chars(padded, "abcdef"))
        .otherwise(randomized)
    )


def _randomize_chars(chars: Column, latin_alphabet: str) -> Column:
    """Replace each digit with a pseudorandom digit, and each letter with one of the same script."""

    def replace_char(char: Column, position: Column) -> Column:
        ascii_alphabet = when(char <= "9", string.digits).when(
            char <= "z", latin_alphabet
        )
        return _draw_char(
            position,
            ascii_alphabet.otherwise(
                _lookup_by_script(char, _ALPHABETS, latin_alphabet)
            ),
        )

    return array_join(transform(split(chars, ""), replace_char), "")


def _generate_family_name(length: Column) -> Column:
    """Generate a pronounceable stem in the name's script, ending in a consonant so any suffix fits."""
    consonants, vowels = (
        _lookup_by_script(
            col("identity"),
            dict(zip(_CONSONANTS_AND_VOWELS, alphabets)),
            latin_alphabet,
        )
        for alphabets, latin_alphabet in zip(
            zip(*_CONSONANTS_AND_VOWELS.values()), _CONSONANTS_AND_VOWELS["Latin"]
        )
    )

    def draw_letter(position: Column) -> Column:
        return _draw_char(
            position, when(position % 2 == 1, consonants).otherwise(vowels)
        )

    return array_join(transform(sequence(length, lit(1)), draw_letter), "")


def _format_surrogate() -> Column:
    """Format ``surrogate`` with the case and separators of the mention's original ``value``."""
    char_pattern = entities.LETTER_OR_DIGIT
    aligned_chars = arrays_zip(
        split("value", char_pattern).alias("gap"),
        regexp_extract_all("value", lit(char_pattern), 0).alias("old"),
        split("surrogate", "").alias("new"),
    )

    def format_char(char: Column) -> Column:
        cased = when(char.old.rlike(r"\p{Lu}"), upper(char.new)).otherwise(char.new)
        return concat_ws("", char.gap, cased)

    return (
        when(col("kind").endswith("_name"), initcap("surrogate"))
        .when(col("kind") == "ipv4", col("surrogate"))
        .otherwise(array_join(transform(aligned_chars, format_char), ""))
    )
