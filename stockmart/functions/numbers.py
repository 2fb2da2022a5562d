"""Numeric and boolean parsers for text columns.

Malformed text never raises: ``try_cast`` turns it into NULL and the
column's own NULL rule (keep, fill or drop) decides what happens next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from stockmart.functions.text import null_tokens, text_lower

MONEY = "decimal(15,2)"

# English cardinal words and their values, in natural order.
NUMBER_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5,
    "six": 6, "seven": 7, "eight": 8, "nine": 9, "ten": 10, "eleven": 11,
    "twelve": 12, "thirteen": 13, "fourteen": 14, "fifteen": 15,
    "sixteen": 16, "seventeen": 17, "eighteen": 18, "nineteen": 19,
    "twenty": 20, "thirty": 30, "forty": 40, "fifty": 50, "sixty": 60,
    "seventy": 70, "eighty": 80, "ninety": 90,
}
# Multipliers that close a group ("thousand") or scale the current one ("hundred").
SCALE_WORDS = {"hundred": 100, "thousand": 1_000, "million": 1_000_000, "billion": 1_000_000_000}

_INT_MAX = 2_147_483_647
_LONG_MAX = 2**63 - 1


def parse_boolean(c: Column) -> Column:
    """Text to boolean by Spark's rules (true/t/yes/y/1, false/f/no/n/0); else NULL."""
    return F.lower(F.trim(c)).try_cast("boolean")


def parse_flag(c: Column) -> Column:
    """Like ``parse_boolean``, but anything that is not true becomes false."""
    return F.coalesce(parse_boolean(text_lower(c)), F.lit(False))


def parse_decimal(c: Column, type_name: str = MONEY) -> Column:
    """Every comma to a dot, then a decimal rounded half up.

    There are no thousands separators: '1.234,56' and '12 EUR' give NULL,
    '1e3' gives 1000.00 and '1.005' gives 1.01. Null tokens are no numbers, so
    they give NULL without being looked for.
    """
    return F.translate(F.trim(c), ",", ".").try_cast(type_name)


def _word_map() -> Column:
    pairs = []
    for word, value in {**NUMBER_WORDS, **SCALE_WORDS}.items():
        pairs += [F.lit(word), F.lit(value).cast("long")]
    return F.create_map(*pairs)


#: Which number word may come next: any, only one to nine (after "twenty"), or none (after "five").
_ANY, _DIGIT, _NONE = 2, 1, 0


def number_words(c: Column, largest: int = _INT_MAX) -> Column:
    """English cardinal words to a whole number, without a Python UDF.

    Accepts any case, spaces, hyphens and 'and' ("one hundred and five" is 105,
    "twenty-one" is 21). NULL comes of any other word, an empty text, a value above
    ``largest``, and an impossible order: numbers side by side ("five five", "twenty
    twenty-five"), a second 'hundred' before the next scale word, or scale words that
    do not get smaller ("five thousand million").
    """
    words = _word_map()
    tokens = F.filter(
        F.split(F.regexp_replace(F.lower(F.trim(c)), r"-", " "), r"\s+"),
        lambda t: (t != F.lit("")) & (t != F.lit("and")),
    )
    zero = F.lit(0).cast("long")
    start = F.struct(
        zero.alias("total"),
        zero.alias("current"),
        F.lit(max(SCALE_WORDS.values()) + 1).cast("long").alias("scale"),
        F.lit(_ANY).alias("room"),
        F.lit(True).alias("ok"),
    )

    def step(acc: Column, token: Column) -> Column:
        value = F.try_element_at(words, token)
        current, room = acc["current"], acc["room"]
        base = F.when(current == 0, F.lit(1).cast("long")).otherwise(current)
        is_hundred = token == F.lit("hundred")
        is_big = token.isin("thousand", "million", "billion")
        scalable = (current > 0) | (room == _ANY)  # not after "zero"
        alone = (value > 0) | ((current == 0) & (acc["total"] == 0))  # "zero" follows no other word
        fits = ((room == _ANY) & alone) | ((room == _DIGIT) & value.between(1, 9))
        possible = F.when(is_big, (value < acc["scale"]) & scalable).when(is_hundred, (current < 100) & scalable).otherwise(fits & value.isNotNull())
        grown = F.when(is_hundred, base * 100).otherwise(current + F.coalesce(value, zero))
        return F.struct(
            F.when(is_big & possible, acc["total"] + base * value).otherwise(acc["total"]).alias("total"),
            F.when(is_big, zero).otherwise(grown).alias("current"),
            F.when(is_big, value).otherwise(acc["scale"]).alias("scale"),
            F.when(is_big | is_hundred, F.lit(_ANY)).when(value >= 20, F.lit(_DIGIT)).otherwise(F.lit(_NONE)).alias("room"),
            (acc["ok"] & possible).alias("ok"),
        )

    folded = F.aggregate(tokens, start, step)
    result = folded["total"] + folded["current"]
    return F.when((F.size(tokens) > 0) & folded["ok"] & (result <= F.lit(largest)), result)


def parse_integer(c: Column) -> Column:
    """Null tokens to NULL, commas to dots, then an unsigned digit string or
    English number words to ``int``. Signs, fractions and junk give NULL."""
    text = F.translate(null_tokens(c), ",", ".")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int")).otherwise(number_words(text).cast("int"))


def parse_id(c: Column, source_type: DataType) -> Column:
    """An identifier as ``bigint``. Integer columns pass through; text is parsed
    like ``parse_integer`` (digits or number words), in the range of ``bigint``."""
    if isinstance(source_type, StringType):
        text = F.translate(null_tokens(c), ",", ".")
        return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long")).otherwise(
            number_words(text, _LONG_MAX)
        )
    return c.cast("long")
