"""Credential detection in text, using only built-in column expressions.

Three regexes match secrets with a recognizable format. Every other long run of base64 symbols
is a candidate, and is reported as ``random`` if it passes the tests in ``randomness``, with the
false discovery rate controlled per document. A document's findings therefore depend only on
its own text, and no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    concat,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from rillstat.llm.batches import sanitized_text
from rillstat.llm.expressions import let, find_match_spans, prefix_scan
from rillstat.llm.randomness import (
    run_randomness_tests,
    filter_by_fdr,
    ordinary_text_p_value,
)

# Patterns for assignments to credential-like names, cloud access key IDs and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERN_KINDS, RANDOM_KIND)
MIN_RANDOM_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.05


def _find_assignments(text: Column) -> Column:
    def has_min_length(span: Column) -> Column:
        return (
            F.length(regexp_extract(span["match"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    has_operator = text.contains("=") | text.contains(":")
    return when(
        has_operator,
        F.filter(find_match_spans(text, ASSIGNMENT_PATTERN), has_min_length),
    ).otherwise(array())


def _find_random_strings(text: Column, min_length: int, fdr: float) -> Column:
    """Find random-looking spans. Segments between separators are also tested, to detect keys inside paths."""

    def with_segments(span: Column) -> Column:
        def to_absolute_span(segment: Column) -> Column:
            return struct(
                segment["match"].alias("match"),
                *(
                    (span["start"] + segment[field]).alias(field)
                    for field in ("start", "end")
                ),
            )

        segments = find_match_spans(
            span["match"], f"[A-Za-z0-9]{{{min_length},}}={{0,2}}"
        )
        return array_prepend(
            transform(
                F.filter(segments, lambda s: s["match"] != span["match"]),
                to_absolute_span,
            ),
            span,
        )

    def score_span(span: Column) -> Column:
        length = F.length(rtrim(span["match"], lit("=")))
        p_value = let(
            run_randomness_tests(span["match"])["departure"],
            lambda departure: ordinary_text_p_value(departure, length),
        )
        return struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            length.alias("length"),
            p_value.alias("chance"),
        )

    spans = find_match_spans(text, f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
    return let(
        transform(flatten(transform(spans, with_segments)), score_span),
        lambda scored: filter_by_fdr(scored, fdr),
    )


def find_secret_spans(
    text: Column, min_length: int = MIN_RANDOM_LENGTH, fdr: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return the secrets in a non-null text as ``kind, start, end``, sorted by start, then ``SECRET_KINDS`` order."""
    if min_length < 3:
        raise ValueError("the randomness tests need at least three symbols")

    def to_sort_keys(matches: Column, rank: int) -> Column:
        """Build keys that sort each span after all spans that contain it."""
        return transform(
            matches,
            lambda span: struct(
                span["start"].alias("start"),
                (-span["end"]).alias("back"),
                lit(rank).alias("rank"),
            ),
        )

    def drop_nested_random_spans(spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return (span["rank"] < len(PATTERN_KINDS)) | (
                    -span["back"] > zeroifnull(get(running_max_end, index - 1))
                )

            return F.filter(spans, should_keep)

        return let(
            prefix_scan(transform(spans, lambda span: -span["back"]), greatest),
            filter_spans,
        )

    def to_finding(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span[1]].alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        )

    access_keys = when(
        text.contains("AKIA"), find_match_spans(text, ACCESS_KEY_PATTERN)
    ).otherwise(array())
    by_kind = (
        _find_assignments(text),
        access_keys,
        find_match_spans(text, HEX_STRING_PATTERN),
        _find_random_strings(text, min_length, fdr),
    )
    spans = let(
        sort_array(
            concat(
                *(to_sort_keys(matches, rank) for rank, matches in enumerate(by_kind))
            )
        ),
        drop_nested_random_spans,
    )
    return transform(
        sort_array(
            transform(spans, lambda s: array(s["start"], s["rank"], -s["back"]))
        ),
        to_finding,
    )


def scan_secrets(
    docs: DataFrame,
    min_length: int = MIN_RANDOM_LENGTH,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row's full text. Offsets are in code points, end-exclusive.

    Matches of one pattern never overlap. Overlapping matches of different kinds are all kept, except
    for ``random`` spans inside another span. Spans with the same start follow ``SECRET_KINDS`` order.
    An assignment's span runs from its name to the end of its value. Null or empty text has no
    secrets. Null and duplicate IDs pass through, and empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        let(
            sanitized_text(), lambda text: find_secret_spans(text, min_length, fdr)
        ).alias("secrets"),
    )
