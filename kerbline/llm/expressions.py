"""SQL expressions over the spans of a single text that scale near-linearly with text length."""

from __future__ import annotations

_SCAN_CHUNK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def exclusive_scan(numbers: str, combine: str) -> str:
    """Return SQL for an exclusive prefix scan over an array of non-negative ``numbers``.

    ``combine`` is a SQL expression in ``a`` and ``b``. Appending to an array copies it, so each
    chunk is scanned separately, seeded by a scan of the chunk totals.
    """

    def scan(values: str, seed: str) -> str:
        step = let("a", "element_at(so_far, -1)", combine)
        merge = f"(so_far, b) -> concat(so_far, array({step}))"
        return f"aggregate({values}, array({seed}), {merge}, r -> slice(r, 1, size(r) - 1))"

    starts = f"sequence(1, size(numbers) + 1, {_SCAN_CHUNK_SIZE})"
    chunks = let(
        "numbers",
        numbers,
        f"transform({starts}, n -> slice(numbers, n, {_SCAN_CHUNK_SIZE}))",
    )
    totals = f"transform(chunks, chunk -> aggregate(chunk, 0L, (a, b) -> {combine}))"
    scanned = f"zip_with(chunks, {scan(totals, '0L')}, (chunk, seed) -> {scan('chunk', 'seed')})"
    return let("chunks", chunks, f"flatten({scanned})")


def with_excerpts(text: str, body: str) -> str:
    """Bind ``text`` as fixed-width UTF-32 so ``excerpt`` expressions in ``body`` can slice it."""
    return let("fixed_width", f"encode({text}, 'UTF-32')", body)


def excerpt(start: str, end: str) -> str:
    """Return SQL that extracts the code points in ``[start, end)`` without scanning the prefix.

    A byte order mark is prepended so the decoder does not strip one at the start of the substring.
    """
    content = (
        f"substr(fixed_width, int(4 * ({start}) + 1), int(4 * (({end}) - ({start}))))"
    )
    return f"decode(concat(X'0000FEFF', {content}), 'UTF-32')"
