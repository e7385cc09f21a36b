"""PII detection and redaction using built-in Spark functions, in one pass without a shuffle.

A regex finds candidate spans, a validator checks them, and context words raise or lower their
scores. Offsets are zero-based and measured in code points; end offsets are exclusive.

Patterns use possessive quantifiers and match only from the start of a character run. Otherwise
Java would need a stack frame per digit of a long number, and quadratic time for a long word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from starsieve.llm.batches import text_or_empty

MIN_SCORE = 0.4

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15

# Words indicating that the number after them is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Process long arrays in blocks, because appending to an array copies it and taking a substring
# scans the string from the start.
BLOCK_SIZE = 128

# Countries whose IBANs end in a full group of four characters, keyed by IBAN length. The length is
# the only way to separate such an IBAN from a following uppercase word, such as BIC.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    32: "LC",
}

SECRET_WORDS = (
    "authorization",
    "bearer",
    "credential",
    "key",
    "password",
    "secret",
    "token",
)

# Values assigned to names such as db_password: any quoted word, or an unquoted one with a digit.
_SECRET_NAME = "(?i:passw(?:or)?d|secret|token|(?:api|access|secret)[_-]?key)"
_ASSIGNMENT = _SECRET_NAME + """["']? {0,3}[:=] {0,3}"""
_ASSIGNED_SECRET = (
    rf"""(?<=["'])(?<={_ASSIGNMENT}.)[^\s"']{{6,}}+(?=["'])"""
    rf"""|(?<=[:=] ?)(?<={_ASSIGNMENT})(?=[^\s"',;&0-9]{{0,64}}+[0-9])[^\s"',;&]{{8,}}+"""
)

# Credentials with a known format: private key blocks and keys with common service prefixes.
_ACCESS_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}KEY-----"
    r"|(?=[Agsx])(?<![A-Za-z0-9])(?:AKIA|gh[pousr]_|sk_live_|xox[abp]-)[A-Za-z0-9-]{16,}+"
)
_LONG_CODE = "(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{24,}+={0,2}"

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), body)[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Check whether a payment card number has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(_extract_digits(match)), ""), weight_digit)
    total = aggregate(values, lit(0), lambda acc, value: acc + value)
    return F.length(_extract_digits(match)).between(13, 19) & (total % 10 == 0)


def passes_mod_97(match: Column) -> Column:
    """Check whether an IBAN has a valid length and mod-97 checksum."""
    iban = replace(match, lit(" "))
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(iban).between(15, 34) & (
        aggregate(values, lit(0), update_remainder) == 1
    )


def _iban_pattern() -> str:
    """Build the IBAN regex, using the country's length if known and generic groups otherwise."""
    group = "(?: ?[A-Z0-9]{4})"
    country_patterns = "|".join(
        f"(?<=(?:{countries.replace(' ', '|')})..){group}{{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBANS.items()
    )
    account = f"(?:{country_patterns}|{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?)"
    return "[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}" + account + "(?![A-Za-z0-9])"


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def _looks_random(match: Column) -> Column:
    """Distinguish generated tokens from long names by counting letter-to-digit transitions."""
    return regexp_count(match, lit("[A-Za-z][0-9]")) >= 3


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of PII.

    A ``pattern`` match that passes the ``confirms`` validator gets ``score``, plus `CONTEXT_BONUS`
    if a ``context`` word is nearby. Texts that lack the substring ``clue`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirms: Callable[[Column], Column] | None = None
    clue: str = ""


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        context=("contact", "email", "mail", "mailto", "write"),
        clue="@",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context=("address", "client", "host", "ip", "login", "server"),
        confirms=_has_valid_octets,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        context=("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
        confirms=passes_luhn,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.65,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        confirms=_has_phone_length,
        clue="+",
    ),
    Detector(
        "iban",
        _iban_pattern(),
        score=0.8,
        context=("account", "bank", "bic", "iban", "swift", "transfer"),
        confirms=passes_mod_97,
    ),
    Detector("secret", _ASSIGNED_SECRET, score=0.6, context=SECRET_WORDS),
    Detector("access_key", _ACCESS_KEY, score=0.85, context=SECRET_WORDS),
    # The remaining kinds have no checksum and resemble other identifiers, so they require context.
    Detector(
        "token", _LONG_CODE, score=0.25, context=SECRET_WORDS, confirms=_looks_random
    ),
    Detector(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.25,
        context=("social security", "ssn", "taxpayer"),
        confirms=_is_valid_ssn,
        clue="-",
    ),
    Detector(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}-[0-9]{4}"
        r"(?![0-9])",
        score=0.25,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        clue="-",
    ),
)

# Any text in which `DETECTORS` find a span also matches this pattern.
PREFILTER_PATTERN = "[0-9@:=_]|-----|AKIA|xox"


def _split_into_blocks(items: Column) -> Column:
    starts = sequence(lit(1), greatest(size(items), lit(1)), lit(BLOCK_SIZE))
    return transform(starts, lambda start: F.slice(items, start, BLOCK_SIZE))


def _running_totals(numbers: Column) -> Column:
    def accumulate(base: Column, values: Column) -> Column:
        return aggregate(
            values,
            array(base).cast("array<int>"),
            lambda totals, number: array_append(
                totals, element_at(totals, -1) + number
            ),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        bases = F.slice(accumulate(lit(0), sums), 1, size(blocks))
        return flatten(
            zip_with(
                bases,
                blocks,
                lambda base, block: F.slice(accumulate(base, block), 2, BLOCK_SIZE),
            )
        )

    return _let(_let(numbers, _split_into_blocks), accumulate_blocks)


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Return 1 if the text contains any of the words (case-insensitive), otherwise 0."""
    alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return text.rlike(rf"(?iu)\b(?:{alternation})\b").cast("int")


def _score_match(
    detector: Detector, match: Column, before: Column, after: Column
) -> Column:
    """Score a match using its context, or return null if it fails validation.

    ``before`` and ``after`` hold the text between this match and the adjacent matches.
    """
    before = right(before, lit(CONTEXT_CHARACTERS))
    context = concat_ws(" ", before, left(after, lit(CONTEXT_CHARACTERS)))
    score = (
        detector.score
        + CONTEXT_BONUS * _contains_any_word(context, detector.context)
        - NEGATIVE_CONTEXT_PENALTY * _contains_any_word(before, NEGATIVE_CONTEXT_WORDS)
    )
    is_valid = detector.confirms(match) if detector.confirms else lit(True)
    return when(is_valid, least(F.round(score, 4), lit(1.0)))


def _find_candidate_spans(text: Column, detector: Detector) -> Column:
    """Locate and score all matches, deriving offsets from cumulative match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                lit(detector.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_match(
                    detector, matches[index], gaps[index], gaps[index + 1]
                ).alias("score"),
            )

        lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return transform(_running_totals(lengths), build_span)

    def locate_if_nonempty(matches: Column) -> Column:
        located = _let(
            split(text, detector.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, located)

    spans = _let(regexp_extract_all(text, lit(detector.pattern), 0), locate_if_nonempty)
    return coalesce(when(text.contains(detector.clue), spans), array().cast(SPANS_TYPE))


def find_pii_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Spans are ordered by detector, then by start offset. Each detector's matches are leftmost and
    non-overlapping, and substrings of a rejected match are not retried. Spans of different kinds
    may overlap.
    """
    candidates = concat(
        *(_find_candidate_spans(text, detector) for detector in detectors)
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    may_have_pii = (
        text.rlike(PREFILTER_PATTERN)
        if set(detectors) <= set(DETECTORS)
        else text.isNotNull()
    )
    return when(may_have_pii, accepted).otherwise(array().cast(SPANS_TYPE))


def find_personal_data(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from `find_pii_spans` for every row.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and null
    ids are preserved. Other columns are ignored, and an empty input produces an empty result.
    """
    spans = find_pii_spans(text_or_empty(), detectors, min_score)
    return documents.select("doc_id", spans.alias("spans"))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. ``spans`` must be non-empty and sorted by start offset."""

    def find_gaps(ends: Column) -> Column:
        # With starts and ends sorted independently, a span begins a new merged interval unless the
        # previous end is greater than its start.
        def get_preceding_gap(span: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return struct(
                start.alias("start"),
                span["start"].alias("end"),
                placeholder.alias("mark"),
            )

        return F.filter(
            transform(spans, get_preceding_gap), lambda gap: gap["start"] <= gap["end"]
        )

    def redact_block(block: Column) -> Column:
        block_start = block[0]["start"]
        block_end = element_at(block, -1)["end"]

        def render_gap(chunk: Column, gap: Column) -> Column:
            length = gap["end"] - gap["start"]
            return concat(
                substr(chunk, gap["start"] - block_start + 1, length), gap["mark"]
            )

        return _let(
            substr(text, block_start + 1, block_end - block_start),
            lambda chunk: array_join(
                transform(block, lambda gap: render_gap(chunk, gap)), ""
            ),
        )

    blocks = _let(_let(sort_array(spans["end"]), find_gaps), _split_into_blocks)
    suffix = substr(text, array_max(spans["end"]) + 1)
    return concat(array_join(transform(blocks, redact_block), ""), suffix)


def redact_personal_data(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, keeping every row.

    Overlapping spans are merged and use the first span's placeholder, with ties broken by shorter
    span and then by kind. Null texts, texts without PII and all other columns are unchanged.
    """
    text = col("text")

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)

    spans = sort_array(
        transform(find_pii_spans(text, detectors, min_score), to_sort_key)
    )
    return documents.withColumn("text", _let(spans, redact))
