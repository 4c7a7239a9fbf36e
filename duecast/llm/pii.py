"""Detect PII using regex matching, checksum validation and context-based scoring.

Detection is a single expression of built-in functions, so it runs in the scan stage with no shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    flatten,
    forall,
    get,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from duecast.llm.columns import let

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)

# Country codes by IBAN length, for the Single Euro Payments Area and a few other large countries.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "BR EG UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regular expression whose matches must each contain a character from the
    character class ``trigger``. A match validated by ``confirm`` gets ``score`` as its base score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    trigger: str = "0-9"


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return _array_sum(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return when(
            F.length(digits).between(min_digits, max_digits), passes_luhn(digits)
        ).otherwise(False)

    return lambda value: let(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(patterns)})\b"


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# Lookbehinds and possessive quantifiers keep matching linear and avoid JVM stack overflows on very
# long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.8,
        ("contact", "correo", "courriel", "email", "mail", "write"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        ("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"(?![.-]?[0-9])",
        lambda value: _extract_digits(value).rlike("^[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``pii`` column of spans scoring at least ``min_score``, ordered by recognizer and start.

    A span has ``kind``, ``start``, ``end`` (0-based code points, end exclusive), ``value`` and
    ``score``. Each recognizer takes its leftmost non-overlapping matches, and substrings of a match
    that fails validation are not retried; spans of different kinds may overlap. Context words
    within ``CONTEXT_CHARS`` on either side, up to the adjacent match of the same kind, raise or
    lower the score. By default, emails, IP addresses, long card numbers, international phone
    numbers and IBANs are reported regardless of context; other kinds need a supporting word.

    Null or empty text has no spans, and texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    """
    text = col(text_col)
    triggers = "".join(dict.fromkeys(recognizer.trigger for recognizer in recognizers))
    candidates = concat(*(_find_spans(text, recognizer) for recognizer in recognizers))
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    return docs.withColumn("pii", _spans_if(text.rlike(f"[{triggers}]"), accepted))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return spans with offsets derived from match and gap lengths; invalid matches score null."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = get(matches, index)
            score = _score(recognizer, get(gaps, index), get(gaps, index + 1))
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                when(recognizer.confirm(value), score).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda value, i: F.length(get(gaps, i)) + F.length(value)
        )
        return transform(let(offset_deltas, _running_sums), build_span)

    def build_spans_if_any_valid(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return _spans_if(exists(matches, recognizer.confirm), spans)

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_any_valid
    )


def _spans_if(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(SPANS_TYPE))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws("\n", right(before, context_chars), left(after, context_chars))

    def contains_any(words: Sequence[str]) -> Column:
        word_pattern = "|".join(map(re.escape, words)) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{word_pattern})(?!\p{{L}})").cast(
            "int"
        )

    has_positive = contains_any(recognizer.supporting_words)
    has_negative = contains_any(NEGATIVE_CONTEXT_WORDS)
    adjusted_score = (
        recognizer.score + CONTEXT_BONUS * has_positive - CONTEXT_PENALTY * has_negative
    )
    return F.round(least(adjusted_score, lit(1.0)), 6)


def _running_sums(steps: Column) -> Column:
    """Compute prefix sums of a non-empty array in blocks, because every append copies its array."""

    def prefix_sums(values: Column, offset: Column) -> Column:
        return aggregate(
            values,
            array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(transform(blocks, _array_sum), lit(0)), 1, size(blocks)
        )
        return zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(prefix_sums(block, offset), 2, block_size),
        )

    block_size = ceil(sqrt(size(steps))).cast("int")
    block_starts = sequence(lit(1), size(steps), block_size)
    return flatten(
        let(
            transform(block_starts, lambda start: F.slice(steps, start, block_size)),
            scan_blocks,
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
