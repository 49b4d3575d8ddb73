"""SQL expressions that find, filter and redact spans within a row, without a shuffle.

A span is a struct that starts with ``start``, ``end`` (code points, end exclusive) and ``kind``.
The expressions run in roughly linear time, even for texts with many spans.
"""

from watchmill.functions.sql import literal

SCAN_BLOCK = 64
CONTEXT_CHARS = 40


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named ``bindings``, each evaluated once. Later ones can use earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(numbers: str, merge_expr: str) -> str:
    """Build an inclusive scan of ``merge_expr`` (e.g. ``a + b``) over non-negative integers.

    Uses a two-level blocked scan because appending to an array would copy it at every step.
    """

    def fold(array: str, first: str, last: str, initial: str) -> str:
        items = (
            f"transform(sequence({first}, {last}), k -> coalesce(get({array}, k), 0))"
        )
        return f"aggregate({items}, {initial}, (a, b) -> {merge_expr})"

    block_total = fold(
        "addends", f"n * {SCAN_BLOCK}", f"least((n + 1) * {SCAN_BLOCK} - 1, items)", "0"
    )
    running_total = fold(
        "addends", f"n - n % {SCAN_BLOCK}", "n", f"carried[int(n / {SCAN_BLOCK})]"
    )
    return let(
        f"transform(addends, (unused, n) -> {running_total})",
        addends=numbers,
        items="size(addends)",
        blocks=f"transform(sequence(0, int(items / {SCAN_BLOCK})), n -> {block_total})",
        carried=f"transform(blocks, (unused, n) -> {fold('blocks', '-1', 'n - 1', '0')})",
    )


def matches(text: str, kind: str, pattern: str) -> str:
    """Extract leftmost non-overlapping matches as spans with ``value`` and surrounding context."""
    spans_expr = let(
        f"""transform(found, (hit, i) -> named_struct(
            'start', ends[i] - length(hit), 'end', ends[i], 'kind', {literal(kind)}, 'value', hit,
            'before', substring(gaps[i], -{CONTEXT_CHARS}),
            'after', substring(gaps[i + 1], 1, {CONTEXT_CHARS})))""",
        gaps=f"split({text}, {literal(pattern)})",
        ends=prefix_scan(
            "transform(found, (hit, i) -> length(gaps[i]) + length(hit))", "a + b"
        ),
    )
    matches_expr = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let(f"IF(size(found) = 0, array(), {spans_expr})", found=matches_expr)


def outermost_spans(spans: str) -> str:
    """Drop nested spans and sort the rest by start. For identical ranges, keep the first span."""
    sort_struct = (
        "named_struct('start', s.start, 'shortness', -s.end, 'place', i, 'span', s)"
    )
    return let(
        "filter(ordered, (s, i) -> s.end > coalesce(get(reached, i - 1), 0))",
        ordered=f"sort_array(transform({spans}, (s, i) -> {sort_struct})).span",
        reached=prefix_scan("ordered.end", "greatest(a, b)"),
    )


def redact_spans(text: str, spans: str) -> str:
    """Replace each span in column ``text`` with ``[KIND]``. Expects the output of ``outermost_spans``."""

    def slice_text(start: str, end: str) -> str:
        return (
            f"array_join(slice(letters, {start} + 1, greatest({end} - {start}, 0)), '')"
        )

    gap = slice_text(f"coalesce(get({spans}, i - 1).end, 0)", "s.start")
    parts = f"transform({spans}, (s, i) -> concat({gap}, '[', upper(s.kind), ']'))"
    suffix = slice_text(f"element_at({spans}, -1).end", "size(letters)")
    redacted = let(
        f"concat(array_join({parts}, ''), {suffix})", letters=f"split({text}, '')"
    )
    return f"IF(size({spans}) = 0, {text}, {redacted})"
