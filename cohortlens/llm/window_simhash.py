"""Sliding-window SimHash fingerprints, written as bitwise SQL so that Spark codegen applies.

A window's 64 per-bit counters are stored as bit planes: plane ``j`` is a long holding bit ``j`` of
every counter. Each carry-save addition adds two word hashes to all counters. Windows that start at
the same word share their counters, so each additional width costs only one comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# The JVM does not JIT-compile methods over 8,000 bytes, so split generated code at this interval.
_WORDS_PER_METHOD = 16
# Coalescing to this many partitions moves no data but forces a whole-stage codegen boundary.
_ALL_PARTITIONS = 2**30


def window_fingerprints(
    df: DataFrame, keys: Sequence[str], widths: Sequence[int], stride: int
) -> DataFrame:
    """Return ``keys, start, width, fingerprint`` for sliding windows over each ``hashes`` array.

    ``widths`` must be even and ascending. A window of each width starts at every multiple of
    ``stride`` where it fits. A fingerprint bit is set if over half of the window's hashes set it.
    """
    starts_expr = f"sequence(0, greatest(size(hashes) - {widths[0]}, 0), {stride})"
    windows = df.selectExpr(
        *keys, "hashes", f"explode({starts_expr}) AS start"
    ).selectExpr(*keys, "start", f"slice(hashes, start + 1, {widths[-1]}) AS hashes")
    passthrough_cols, planes = [*keys, "start", "hashes"], []
    for count in range(2, widths[-1] + 1, 2):
        pair = (
            f"coalesce(get(hashes, {index}), 0L)" for index in (count - 2, count - 1)
        )
        sums = _add_pair(planes, *pair)[: count.bit_length()]
        planes = [f"plane_{bit}_of_{count}" for bit in range(len(sums))]
        windows = windows.selectExpr(
            *passthrough_cols, *(f"{s} AS {name}" for s, name in zip(sums, planes))
        )
        if count in widths:
            windows = windows.selectExpr(
                "*", f"{_exceeds(planes, count // 2)} AS print_{count}"
            )
            passthrough_cols.append(f"print_{count}")
        if count % _WORDS_PER_METHOD == 0 or count == widths[-1]:
            windows = windows.coalesce(_ALL_PARTITIONS)
    fingerprint_cols = ", ".join(f"print_{width}" for width in widths)
    width_expr = f"array({', '.join(map(str, widths))})[size_class]"
    return (
        windows.selectExpr("*", "size(hashes) AS room")
        .selectExpr(
            "*", f"posexplode(array({fingerprint_cols})) AS (size_class, fingerprint)"
        )
        .filter(f"{width_expr} <= room")
        .selectExpr(*keys, "start", f"{width_expr} AS width", "fingerprint")
    )


def _add_pair(planes: list[str], first: str, second: str) -> list[str]:
    low_plane, *higher_planes = planes or ["0L"]
    sums = [f"({low_plane} ^ {first} ^ {second})"]
    carry = f"(({first} & {second}) | ({low_plane} & ({first} | {second})))"
    for plane in higher_planes:
        sums.append(f"({plane} ^ {carry})")
        carry = f"({plane} & {carry})"
    return [*sums, carry]


def _exceeds(planes: list[str], threshold: int) -> str:
    """Build a SQL expression for the bitmask of counters greater than ``threshold``."""
    mask_expr = "0L"
    for bit, plane in enumerate(planes):
        mask_expr = f"({plane} {'&' if threshold >> bit & 1 else '|'} {mask_expr})"
    return mask_expr
