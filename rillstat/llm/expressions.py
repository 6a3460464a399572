"""Column expressions that process all regex matches in a text without exploding the row."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def sum_over(items: Column, func: Callable[..., Column]) -> Column:
    """Sum ``func(item)`` or ``func(item, index)`` over an array, as a double."""
    return aggregate(transform(items, func), lit(0.0), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative, with 0 as its identity.

    The stride doubles on each pass, so this takes O(n log n) steps where repeated appends would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - stride))),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return let(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern."""
    return regexp_extract_all(text, lit(pattern), 0)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Like ``find_matches``, but return ``match, start, end`` with 0-based, end-exclusive code point offsets."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            match.alias("match"), (end - length(match)).alias("start"), end.alias("end")
        )

    return let(find_matches(text, pattern), locate_matches)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match in the text with the n-th replacement."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda gap, new: concat_ws("", gap, new.cast("string")),
    )
    return array_join(segments, "")


def select_non_overlapping_spans(spans: Column) -> Column:
    """Greedily select non-overlapping spans, left to right, from ``start, end`` structs with increasing ``start``.

    Each span points to the next one that does not overlap it. Pointer jumping doubles the known path
    on each pass, so this takes O(n log n) steps.
    """

    def select_spans(candidates: Column) -> Column:
        def find_successor(span: Column, index: Column) -> Column:
            window = F.slice(candidates, index + 1, span["end"] - span["start"])
            return index + size(
                F.filter(window, lambda other: other["start"] < span["end"])
            )

        def double_path(state: Column, _: Column) -> Column:
            extension, next_jump = (
                transform(state[name], lambda i: state["jump"][i])
                for name in ("path", "jump")
            )
            return struct(
                concat(state["path"], extension).alias("path"), next_jump.alias("jump")
            )

        count = size(candidates)
        initial_state = struct(
            lit([0]).alias("path"),
            array_append(transform(candidates, find_successor), count).alias("jump"),
        )
        path = aggregate(
            sequence(lit(0), floor(log2(count + 1))), initial_state, double_path
        )["path"]
        return transform(F.filter(path, lambda i: i < count), lambda i: candidates[i])

    return let(spans, select_spans)


def replace_valid_matches(
    text: Column, pattern: str, validate: Callable[[Column], Column]
) -> Column:
    """Return a struct of the rewritten ``text`` and the applied ``verdicts``, or null if nothing was replaced.

    ``validate`` receives the match at every matching position, so a rejected match cannot mask another.
    It returns null to reject a match, or a struct with the ``old`` prefix to replace and its ``new`` text.
    If accepted prefixes overlap, the leftmost is replaced. The pattern must not contain capturing groups.
    """
    # Consume only one character so that the next match can start inside this one.
    overlapping_pattern = f"(?=({pattern}))(?s:.)"

    def rewrite(matches: Column) -> Column:
        first_chars = array_prepend(
            transform(matches, lambda match: left(match, lit(1))), ""
        )
        pieces = zip_with(
            first_chars,
            split(text, overlapping_pattern),
            lambda char, rest: concat(char, rest),
        )
        return when(
            size(matches) > 0,
            let(
                pieces,
                lambda parts: let(
                    select_valid_spans(matches, parts),
                    partial(_splice_replacements, parts),
                ),
            ),
        )

    def select_valid_spans(matches: Column, pieces: Column) -> Column:
        def build_valid_spans(starts: Column) -> Column:
            def build_span(verdict: Column, index: Column) -> Column:
                end = (starts[index] + length(verdict["old"])).alias("end")
                return struct(
                    verdict.alias("verdict"),
                    (index + 1).alias("piece"),
                    starts[index].alias("start"),
                    end,
                )

            return F.filter(
                transform(transform(matches, validate), build_span),
                lambda span: span["verdict"].isNotNull(),
            )

        lengths = transform(pieces, lambda piece: length(piece))
        return select_non_overlapping_spans(
            let(prefix_scan(lengths, lambda a, b: a + b), build_valid_spans)
        )

    return let(regexp_extract_all(text, lit(overlapping_pattern), 1), rewrite)


def _splice_replacements(pieces: Column, spans: Column) -> Column:
    """Concatenate the pieces, replacing the old text that starts at each span's ``piece`` with its new text."""

    def rewrite_segment(span: Column, index: Column) -> Column:
        stop = coalesce(get(spans, index + 1)["piece"], size(pieces))
        segment = array_join(
            F.slice(pieces, span["piece"] + 1, stop - span["piece"]), ""
        )
        return concat(
            span["verdict"]["new"], substr(segment, span["end"] - span["start"] + 1)
        )

    text = concat_ws(
        "", F.slice(pieces, 1, spans[0]["piece"]), transform(spans, rewrite_segment)
    )
    return when(
        size(spans) > 0, struct(text.alias("text"), spans["verdict"].alias("verdicts"))
    )
