"""Detect and mask personal data (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower their score. Everything is a single row-level expression, so there is no shuffle. The patterns are possessive and
anchored to the start of a run, so a megabyte of letters or digits is scanned in linear time without a stack overflow.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.functions.arrays import bind_once, struct_of

CONTEXT_CHARS = 40

# Scores are percentages. A supporting context word adds SUPPORT, and a negative context word subtracts DOUBT.
SUPPORT, DOUBT = 30, 20
NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|order|invoice|serial|isbn|tracking|example|sample|dummy"
)


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 13616 checksum: move the first four characters to the end, map A-Z to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    compact = F.replace(match, F.lit(" "))
    return F.length(compact).between(15, 34) & passes_mod_97(compact)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _is_ipv6(match: Column) -> Column:
    n_groups, n_double_colons = (
        F.regexp_count(match, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return ~match.rlike(":::|^:[^:]|[^:]:$") & F.when(
        n_double_colons == 0, n_groups == 8
    ).otherwise((n_double_colons == 1) & (n_groups > 1))


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one `kind` of personal data. Every match must contain `marker`, or a digit if none is set."""

    kind: str
    pattern: str
    score: int
    supporting_words: str
    confirms: Callable[[Column], Column] = F.isnotnull
    marker: str | None = None


_PHONE_CONTEXT_WORDS = "phone|telephone|tel|mobile|cell|fax|call"
_IP_CONTEXT_WORDS = "ip|address|host|server|client|login"

RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        80,
        "email|mail|mailto|contact|write",
        marker="@",
    ),
    Recogniser(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 60, _IP_CONTEXT_WORDS, _is_ip
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        70,
        "card|credit|debit|visa|mastercard|amex|payment",
        _is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        60,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
        marker="+",
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        80,
        "iban|account|bank|transfer",
        _is_iban,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        50,
        _IP_CONTEXT_WORDS,
        _is_ipv6,
    ),
    # These have no checksum and are prone to false positives, so they need a supporting context word to be reported.
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        30,
        "ssn|social security",
        _is_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w(+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        30,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    text: Column, min_score: int = 40, recognisers: Sequence[Recogniser] = RECOGNISERS
) -> Column:
    """Return an array of structs with `start`, `end`, `kind` and a percentage `score`, sorted by start and recogniser.

    Offsets are zero-based code points, and `end` is exclusive. Each kind yields its leftmost non-overlapping matches; a
    match that fails validation is dropped and its substrings are not retried. Spans of different kinds may overlap. At
    the default `min_score`, negative context words never suppress an email address, IPv4 address, card number, IBAN or
    international phone number.

    Null or empty text yields no spans. There is no length limit.
    """

    def find_all(has_digit: Column) -> Column:
        span_arrays = []
        for rank, recogniser in enumerate(recognisers):
            may_match = (
                text.contains(recogniser.marker) if recogniser.marker else has_digit
            )
            span_arrays.append(
                F.when(may_match, _find_match_spans(text, recogniser, rank)).otherwise(
                    F.array()
                )
            )
        return F.concat(*span_arrays)

    accepted_spans = F.filter(
        bind_once(text.rlike("[0-9]"), find_all), lambda span: span.score >= min_score
    )
    return F.transform(
        F.sort_array(accepted_spans), lambda span: span.dropFields("rank")
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each detected span in the text with a placeholder for its kind, such as `<EMAIL>`. Null stays null."""

    def build_masked_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(inputs.wide, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def mask_segment(span: Column, index: Column) -> Column:
            placeholder = F.when(
                span.end > F.get(inputs.covered, index),
                F.concat(F.lit("<"), F.upper(span.kind), F.lit(">")),
            )
            return F.concat(
                slice_text(F.get(inputs.covered, index), span.start), placeholder
            )

        suffix = slice_text(F.element_at(inputs.covered, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(inputs.spans, mask_segment), ""), suffix
        )

    def apply_masks(detected_spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be extracted without scanning the text before it.
        running_max_end = _prefix_scan(
            F.array_prepend(detected_spans.end, 0), F.greatest
        )
        inputs = struct_of(
            {
                "wide": F.encode(text, "UTF-32"),
                "spans": detected_spans,
                "covered": running_max_end,
            }
        )
        return F.when(
            F.size(detected_spans) > 0, bind_once(inputs, build_masked_text)
        ).otherwise(text)

    return bind_once(spans, apply_masks)


def _find_match_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return the recogniser's matches as spans, deriving offsets from the lengths of matches and the gaps between."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = F.get(matches, index)
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(F.get(gaps, index), context_chars),
                F.left(F.get(gaps, index + 1), context_chars),
            )
            score = F.when(recogniser.confirms(match), _score(recogniser, context))
            start = end - F.length(match)
            return struct_of(
                dict(
                    start=start,
                    rank=F.lit(rank),
                    end=end,
                    kind=F.lit(recogniser.kind),
                    score=score,
                )
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.transform(_prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recogniser.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_matches
    )


def _score(recogniser: Recogniser, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjusted = (
        recogniser.score
        + SUPPORT * contains_any(recogniser.supporting_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.least(adjusted, F.lit(100))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array.cast("array<int>"), scan_step)

    return bind_once(values, scan)
