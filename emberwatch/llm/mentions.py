"""Regex-based extraction of identifier mentions, with their offsets and surrounding context."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.operators.frames import stack, with_column_once

CANDIDATE = "identifier"

_CONTEXT_CHARACTERS = 64
_MIN_CANDIDATE_LENGTH = 6
# Every mention contains at least one of these characters.
_CANDIDATE_HINT_PATTERN = "[0-9@_]"
_IP_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class _Recognizer:
    """A regex pattern, a cheap text prefilter with no false negatives, and a match validator."""

    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
_RECOGNIZERS = {
    "email": _Recognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: F.lit(True),
    ),
    "ip": _Recognizer(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.contains("."),
        lambda value: value.rlike(
            rf"^(?>{_IP_OCTET_PATTERN}\.){{3}}{_IP_OCTET_PATTERN}$"
        ),
    ),
    "card": _Recognizer(
        r"[0-9](?:[ -]?[0-9]){13,}+", lambda text: F.lit(True), _is_valid_card_number
    ),
    "phone": _Recognizer(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # A word containing a digit, @ or _. Allows internal punctuation, and spaces between digits.
    CANDIDATE: _Recognizer(
        r"[\w@](?<![\w@].)(?<![\w@][./-].)(?<!\p{L}.)(?:(?<=[0-9@_])|(?=[A-Za-z./-]{0,64}+[0-9@_]))"
        r"(?:\w|[.@/-](?=\w)|(?<=[0-9])[ :](?=[0-9]))*+",
        lambda text: F.lit(True),
        lambda value: (F.length(value) >= _MIN_CANDIDATE_LENGTH)
        & value.rlike(_CANDIDATE_HINT_PATTERN),
    ),
}

KINDS = tuple(_RECOGNIZERS)
SEED_KINDS = tuple(kind for kind in KINDS if kind != CANDIDATE)


def context_words(text: Column) -> Column:
    """Tokenize text into lowercase, letter-only words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def find_mentions(texts_df: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention. ``text_key`` must uniquely identify ``text``.

    Output columns: ``text_key``, ``kind``, ``start`` and ``end`` (code point offsets), ``value``,
    and the two context words ``before`` and ``after`` it, nearest first. Matches of the same kind
    are leftmost and non-overlapping. Matches that fail validation are dropped without rescanning,
    as are candidates that overlap a seed. Only matches are shuffled, never the full texts.
    """
    text_window = Window.partitionBy("text_key")
    matches_df = _matches(texts_df).repartition("text_key").distinct()
    kind_window = Window.partitionBy("text_key", "kind").orderBy("match_no")
    end = F.sum(F.col("gap") + F.length("value")).over(kind_window)
    kind, value = F.col("kind"), F.col("value")
    is_valid = F.coalesce(
        *(F.when(kind == k, r.is_valid(value)) for k, r in _RECOGNIZERS.items())
    )
    valid_df = matches_df.withColumns(
        {"end": end, "start": end - F.length(value)}
    ).filter(is_valid)

    is_seed = kind != CANDIDATE
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    mentions_df = valid_df.withColumn("meets_seed", overlaps_seed).filter(
        is_seed | ~F.col("meets_seed")
    )
    before = F.slice(F.reverse(context_words(F.col("before"))), 1, 2).alias("before")
    after = F.slice(context_words(F.col("after")), 1, 2).alias("after")
    return mentions_df.select(
        "text_key", "kind", "start", "end", "value", before, after
    )


def _matches(texts_df: DataFrame) -> DataFrame:
    """Extract all regex matches. ``gap`` is the distance from the previous match of the same kind."""
    text = F.col("text")
    matches_by_kind = F.struct(
        *(
            F.when(
                recognizer.may_occur(text),
                F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
            ).alias(kind)
            for kind, recognizer in _RECOGNIZERS.items()
        )
    )
    extracted_df = with_column_once(
        texts_df.filter(text.rlike(_CANDIDATE_HINT_PATTERN)), "found", matches_by_kind
    )
    unpivoted = stack(
        {
            "kind": F.lit(kind),
            "value": F.col("found")[kind],
            "gap": F.when(
                F.size(F.col("found")[kind]) > 0, F.split(text, recognizer.pattern)
            ),
        }
        for kind, recognizer in _RECOGNIZERS.items()
    )
    following_gaps = F.slice("gap", 2, F.size("gap")).alias("following")
    exploded = F.posexplode(F.arrays_zip("value", "gap", following_gaps)).alias(
        "match_no", "match"
    )
    matches_df = extracted_df.select("text_key", unpivoted).select(
        "text_key", "kind", exploded
    )
    return matches_df.filter(F.col("match.value").isNotNull()).select(
        "text_key",
        "kind",
        "match_no",
        "match.value",
        F.length("match.gap").alias("gap"),
        F.right(F.col("match.gap"), F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left(F.col("match.following"), F.lit(_CONTEXT_CHARACTERS)).alias("after"),
    )
