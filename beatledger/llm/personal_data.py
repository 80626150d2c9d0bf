"""Detect and redact personal data (PII) using only built-in column expressions.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms
them, and nearby keywords raise or lower their scores. All processing is row-local, so there is no
shuffle. The patterns are possessive and match only from the start of a run, so long runs of letters
or digits take linear time and cannot overflow the stack.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    get,
    greatest,
    least,
    left,
    length,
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
    sqrt,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from beatledger.llm.corpus import select_texts

THRESHOLD = 0.5
CONTEXT_WEIGHT = 0.3
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]+", "")


def _passes_luhn(found: Column) -> Column:
    """Check that the digit sum is 0 mod 10 after doubling every second digit from the right."""
    digits = split(reverse(_extract_digits(found)), "")
    terms = transform(digits, lambda digit, i: digit.cast("int") * (1 + i % 2))
    checksum = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return checksum % 10 == 0


def _is_card(found: Column) -> Column:
    return when(length(_extract_digits(found)) <= 19, _passes_luhn(found)).otherwise(
        False
    )


def _is_iban(found: Column) -> Column:
    """Validate an IBAN: move four characters to the end, map A-Z to 10-35, expect 1 mod 97."""

    def mod97_step(acc: Column, char: Column) -> Column:
        as_letter = acc * 100 + F.ascii(char) - 55
        as_digit = acc * 10 + F.ascii(char) - 48
        return when(char > "9", as_letter).otherwise(as_digit) % 97

    rotated = replace(concat(substr(found, lit(5)), left(found, lit(4))), lit(" "))
    return (length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), mod97_step) == 1
    )


def _is_ipv4(found: Column) -> Column:
    octets = split(found, "[.]")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_ipv6(found: Column) -> Column:
    n_gaps = regexp_count(found, lit("(?=::)"))
    n_groups = regexp_count(found, lit("[^:]+"))
    return (
        when(n_gaps == 0, n_groups == 8)
        .when(n_gaps == 1, n_groups.between(3, 7))
        .otherwise(False)
    )


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of sensitive data.

    ``valid`` validates the matched text, or is None if the pattern is sufficient. ``signs`` and
    ``doubts`` are context keywords that raise and lower the score, respectively. Spans from a
    ``base`` recognizer are reported regardless of score. Every match contains a character from the
    class ``marks``, which serves as a cheap prefilter to skip most texts.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None
    score: float
    signs: str
    doubts: str = "order|invoice|serial|sku|isbn|tracking"
    base: bool = False
    marks: str = "0-9@"


_IP_KEYWORDS = "ip|ipv4|ipv6|address|host|server|client|gateway"
_CARD_KEYWORDS = (
    "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
)
_PHONE_KEYWORDS = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid=None,
        score=0.7,
        signs="email|mail|contact|write|kontakt|courriel|correo",
        doubts="git|ssh|scp",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid=_is_ipv4,
        score=0.6,
        signs=_IP_KEYWORDS,
        doubts="version|release|build|section",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        valid=_is_card,
        score=0.7,
        signs=_CARD_KEYWORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=lambda found: length(_extract_digits(found)).between(9, 15),
        score=0.6,
        signs=_PHONE_KEYWORDS,
        base=True,
    ),
    # A card number next to other numbers, which the base pattern matches as one overlong run.
    Recognizer(
        "card",
        r"[2-6](?<![0-9A-Za-z.].)(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        valid=_passes_luhn,
        score=0.6,
        signs=_CARD_KEYWORDS,
    ),
    # An area code in parentheses, with an optional country code.
    Recognizer(
        "phone",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        valid=None,
        score=0.55,
        signs=_PHONE_KEYWORDS,
    ),
    # Plain digit groups, which reach the default threshold only near a context keyword.
    Recognizer(
        "phone",
        r"[0-9](?<![0-9A-Za-z+].)[0-9]{1,4}+(?:[ ./-][0-9]{2,8}+){1,4}+(?![0-9A-Za-z])",
        valid=lambda found: length(_extract_digits(found)).between(9, 12),
        score=0.3,
        signs=_PHONE_KEYWORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![0-9A-Za-z].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?![0-9A-Za-z])",
        valid=_is_iban,
        score=0.8,
        signs="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid=lambda found: ~found.rlike("^(000|666|9)|-00-|0000$"),
        score=0.4,
        signs="ssn|social security|taxpayer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![0-9A-Za-z:])",
        valid=_is_ipv6,
        score=0.6,
        signs=_IP_KEYWORDS,
    ),
)

_SECRET_KEYWORDS = "key|token|secret|password|bearer|credentials"

# Optional credential recognizers, which can be combined with the defaults for redaction.
CREDENTIAL_RECOGNIZERS = (
    Recognizer(
        "secret",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]{6,}+""",
        valid=None,
        score=0.8,
        signs=_SECRET_KEYWORDS,
        marks=":=",
    ),
    Recognizer(
        "secret",
        r"AKIA[A-Z0-9]{16,}+",
        None,
        score=0.8,
        signs=_SECRET_KEYWORDS,
        marks="K",
    ),
    Recognizer(
        "secret",
        r"[0-9a-f]{24,}+",
        valid=lambda found: found.rlike("[0-9]") & found.rlike("[a-f]"),
        score=0.6,
        signs=_SECRET_KEYWORDS,
        doubts="commit|checksum|digest|hash|md5|sha",
    ),
)


def _prefix_scan(counts: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array of counts using ``combine``.

    Appending to an array copies it, so the scan runs in blocks of about sqrt(n) elements.
    """

    def append_total(acc: Column, item: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), item)))

    def scan(items: Column) -> Column:
        return aggregate(items, array(lit(0)), append_total)

    def scan_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), size(values), block_size)
        return transform(starts, lambda start: scan(F.slice(values, start, block_size)))

    def apply_carry(block: Column, carry: Column) -> Column:
        return transform(F.slice(block, 2, size(block)), lambda x: combine(carry, x))

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(carries, 1, size(blocks)), apply_carry))

    return _let(_let(counts, scan_blocks), merge_blocks)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a match from its context, using decimals so that threshold comparisons are exact."""
    context = concat(
        right(before, lit(CONTEXT_BEFORE)), lit(" "), left(after, lit(CONTEXT_AFTER))
    )
    boost, penalty = (
        context.rlike(f"(?iu)(?<![a-z])(?:{words})(?![a-z])").cast("int")
        for words in (recognizer.signs, recognizer.doubts)
    )
    score = (boost - penalty) * Decimal(str(CONTEXT_WEIGHT)) + Decimal(
        str(recognizer.score)
    )
    return greatest(lit(0), least(lit(1), score)).cast("double")


def _find_matches(recognizer: Recognizer) -> Column:
    """Return each match's length, end offset from the previous match, and score (null if invalid).

    Splitting on the pattern yields the text between matches, which gives both offsets and context.
    """

    def build_hit(found: Column, before: Column, after: Column) -> Column:
        score = _score_match(recognizer, before, after)
        if recognizer.valid:
            score = when(recognizer.valid(found), score)
        return struct(
            length(found).alias("length"),
            (length(before) + length(found)).alias("step"),
            score.alias("score"),
        )

    def build_hits(candidates: Column) -> Column:
        hits = _let(
            split("text", recognizer.pattern),
            lambda gaps: transform(
                candidates, lambda found, i: build_hit(found, gaps[i], gaps[i + 1])
            ),
        )
        return when(size(candidates) > 0, hits)

    return _let(regexp_extract_all("text", lit(recognizer.pattern), 0), build_hits)


def _to_spans(finding: Column) -> Column:
    """Convert one recognizer's matches to span structs that sort in output order."""
    hits = finding["hits"]
    ends = _prefix_scan(hits["step"], lambda acc, step: acc + step)
    return zip_with(
        hits,
        ends,
        lambda hit, end: struct(
            (end - hit["length"]).alias("start"),
            finding["rank"].alias("rank"),
            (~finding["base"]).alias("added"),
            end.alias("end"),
            finding["kind"].alias("kind"),
            hit["score"].alias("score"),
        ),
    )


def _drop_nested_spans(ordered: Column) -> Column:
    """Drop each non-base span that is contained in the previous span and has the same kind."""

    def should_keep(span: Column, i: Column) -> Column:
        previous = get(ordered, i - 1)
        is_nested = (previous["kind"] == span["kind"]) & (
            previous["end"] >= span["end"]
        )
        return ~(span["added"] & (i > 0) & is_nested)

    def to_output_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end", "score")]
        return struct(*fields, (~span["added"]).alias("base"))

    return transform(F.filter(ordered, should_keep), to_output_span)


def _spans(recognizers: Sequence[Recognizer], threshold: float) -> Column:
    """Return the spans in the ``text`` column, sorted by start, then kind in recognizer order."""
    kinds = [recognizer.kind for recognizer in recognizers]
    findings = [
        struct(
            lit(recognizer.kind).alias("kind"),
            lit(kinds.index(recognizer.kind)).alias("rank"),
            lit(recognizer.base).alias("base"),
            _find_matches(recognizer).alias("hits"),
        )
        for recognizer in recognizers
    ]
    with_hits = F.filter(array(*findings), lambda finding: finding["hits"].isNotNull())
    accepted_spans = F.filter(
        flatten(transform(with_hits, _to_spans)),
        lambda span: span["score"] >= when(span["added"], threshold).otherwise(0),
    )
    spans = _let(sort_array(accepted_spans), _drop_nested_spans)
    prefilter_chars = "".join(
        dict.fromkeys(recognizer.marks for recognizer in recognizers)
    )
    return when(col("text").rlike(f"[{prefilter_chars}]"), spans).otherwise(array())


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end, score, base)``, per row.

    Offsets are zero-based code point positions with an exclusive end. A match that fails validation
    is dropped without retrying its substrings. Spans of different kinds may overlap. With the
    default recognizers, texts without a digit or an ``@``, including null and empty texts, have no
    spans. Duplicate rows are preserved, and other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", _spans(recognizers, threshold).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each span in ``text`` with a tag such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged into one tag, named after the first span. Texts without spans,
    including nulls, are unchanged.
    """

    # UTF-32 is fixed-width, so offset lookups are O(1). The decoder strips one byte order mark.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

    def replace_spans(utf32: Column, spans: Column, max_ends: Column) -> Column:
        def tag_span(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = slice_text(utf32, previous_end, span["start"])
            tagged = concat(prefix, lit("<"), upper(span["kind"]), lit(">"))
            return when(span["start"] < previous_end, "").otherwise(tagged)

        suffix = slice_text(
            utf32, element_at(max_ends, -1), (length(utf32) / 4).cast("int")
        )
        return concat(array_join(transform(spans, tag_span), ""), suffix)

    def redact(spans: Column) -> Column:
        redacted = _let(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: _let(
                encode("text", "UTF-32"),
                lambda utf32: replace_spans(utf32, spans, max_ends),
            ),
        )
        return when(size(spans) == 0, col("text")).otherwise(redacted)

    return docs.withColumn("text", _let(_spans(recognizers, threshold), redact))
