"""Finding and masking secrets in texts, in SQL functions alone and without a shuffle.

Three patterns find secrets of known forms. Besides those, every long run of the characters that
keys are written in is scored by a ``RandomnessModel``, and is a secret if it looks random.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    explode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from playmart.llm.batches import select_id_and_text, named
from playmart.llm.randomness import RandomnessModel

MASK = "[SECRET]"
MIN_BITS_PER_CHARACTER = 0.5


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret. Its value is a group that ends the match, and has a least length."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_STRING_PATTERN = SecretPattern(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
)

_ALL_PATTERNS = (*KNOWN_PATTERNS, RANDOM_STRING_PATTERN)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_bits: float = MIN_BITS_PER_CHARACTER,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every row: ``doc_id`` and ``spans``, a list of ``kind``, ``start``, ``end`` and
    ``value_start``.

    Positions are code points from 0, the end is exclusive, and the list is in order of start and
    then of kind. Matches of one kind are leftmost and don't overlap; known kinds may overlap each
    other. A random run is listed only if it reaches beyond the spans before it. A null or empty
    text has an empty list, texts are scanned whole, a repeated row is scanned each time, and other
    columns are ignored.
    """
    kinds = array(*(lit(form.kind) for form in _ALL_PATTERNS))
    spans = transform(
        _find_secret_spans(coalesce("text", lit("")), model, min_bits, F.length),
        lambda span: struct(
            get(kinds, span.form).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "value_start")),
        ),
    )
    # A generator's output is never copied into the expressions that use it, so it is computed once.
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select("doc_id", explode(array(spans)).alias("spans"))


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_bits: float = MIN_BITS_PER_CHARACTER,
    text_column: str = "text",
) -> DataFrame:
    """All rows and columns, with the value of each secret in the text replaced by ``MASK``.

    The name in an assignment stays, values that overlap share a mask, and a null text stays null.
    """

    def masked(text: Column) -> Column:
        values = transform(
            _find_secret_spans(text, model, min_bits, octet_length),
            lambda span: struct(span.value_start.alias("start"), span.end.alias("end")),
        )
        return _let(
            sort_array(values), lambda found: _mask_spans(text.cast("binary"), found)
        )

    return docs.withColumn(
        text_column, _let(make_valid_utf8(named(text_column)), masked)
    )


def _find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_bits: float,
    measure: Callable[[Column], Column],
) -> Column:
    """All spans in order, at positions that count what ``measure`` counts."""

    def accepts(form: SecretPattern, value: Column) -> Column:
        if form is RANDOM_STRING_PATTERN:
            return model.bits_per_character(value) >= min_bits
        return F.length(value) >= form.min_length

    def of_form(form: SecretPattern) -> Column:
        values = regexp_extract_all(text, lit(form.pattern), form.value_group)
        lengths = transform(
            values, lambda value: when(accepts(form, value), F.length(value))
        )
        return _let(
            lengths, lambda accepted: _find_match_spans(text, form, accepted, measure)
        )

    def news(spans: Column, reach: Column) -> Column:
        return F.filter(
            spans,
            lambda span, n: (span.form < len(KNOWN_PATTERNS))
            | (span.end > _array_lag(reach, n)),
        )

    return _let(
        sort_array(concat(*map(of_form, _ALL_PATTERNS))),
        lambda spans: _let(
            _prefix_scan(spans.end, greatest), lambda reach: news(spans, reach)
        ),
    )


def _find_match_spans(
    text: Column,
    form: SecretPattern,
    accepted: Column,
    measure: Callable[[Column], Column],
) -> Column:
    """The spans of the matches for which ``accepted`` holds the length of a value.

    SQL gives no positions of matches. The text is therefore cut after each match, and the running
    length of the cuts is where they end. Texts without an accepted match skip that.
    """

    def span(end: Column, match: Column, length: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(_ALL_PATTERNS.index(form)).alias("form"),
            end.alias("end"),
            (end - length).alias("value_start"),
        )

    source = when(array_max(accepted).isNotNull(), text).otherwise("")
    cuts = regexp_extract_all(source, lit(rf"\G(?s:.*?){form.pattern}"), 0)
    spans = _let(
        _prefix_scan(
            transform(cuts, lambda cut: measure(cut).cast("bigint")), lambda a, b: a + b
        ),
        lambda ends: transform(
            regexp_extract_all(source, lit(form.pattern), 0),
            lambda match, n: span(get(ends, n), match, get(accepted, n)),
        ),
    )
    return F.filter(spans, lambda found: found.value_start.isNotNull())


def _mask_spans(utf8: Column, values: Column) -> Column:
    """The text with a mask in place of each stretch of bytes that the ordered ``values`` cover."""

    def between(start: Column, end: Column) -> Column:
        return substring(utf8, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    def joined(reach: Column) -> Column:
        def up_to(value: Column, n: Column) -> Column:
            done = _array_lag(reach, n)
            return when(
                value.start >= done, concat(between(done, value.start), lit(MASK))
            )

        rest = between(_array_lag(reach, size(reach)), octet_length(utf8))
        return concat(array_join(transform(values, up_to), ""), rest)

    return _let(_prefix_scan(values.end, greatest), joined)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_lag(values: Column, n: Column, steps: Column | int = 1) -> Column:
    return coalesce(get(values, n - steps), lit(0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of numbers from zero up. Each pass doubles their reach."""

    def double(so_far: Column, done: Column) -> Column:
        steps = call_function("shiftleft", lit(1), done)
        return transform(
            so_far, lambda value, n: combine(value, _array_lag(so_far, n, steps))
        )

    def all_passes(start: Column) -> Column:
        passes = F.length(F.bin(greatest(size(start), lit(0))))
        return aggregate(sequence(lit(0), passes - 1), start, double)

    return _let(values, all_passes)
