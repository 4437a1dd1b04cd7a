"""Hilbert curve indexing: map each point to a single sort key that preserves spatial locality.

Any contiguous index range covers a compact area. In a table sorted by the index, Parquet's min/max coordinate
statistics for each file, row group and page therefore form small nested bounding boxes, like a spatial index.
"""

from itertools import product

# The grid has 2**24 cells per axis, each about two metres wide at the equator.
CURVE_BITS = 24

_BITS_PER_STEP = 3


def hilbert_index_sql(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Build SQL for a point's Hilbert index, or null if a coordinate is null. Out-of-range degrees are clamped."""
    grid_size = 1 << CURVE_BITS
    step_bits = _BITS_PER_STEP

    def cell_bits_sql(degrees: str) -> str:
        cell_sql = f"int(least(greatest(({degrees} / 360 + 0.5D) * {grid_size}, 0), {grid_size - 1}))"
        return f"(shiftright({cell_sql}, shift) % {1 << step_bits})"

    # The two low bits of the ``so_far`` accumulator encode the curve's orientation in the current square.
    lookup_index = f"int(so_far % 4) * {4**step_bits} + {cell_bits_sql(longitude)} * {2**step_bits} + {cell_bits_sql(latitude)}"
    lookup_table = ", ".join(
        str(_encode_hilbert_step(*args))
        for args in product(range(4), range(1 << step_bits), range(1 << step_bits))
    )
    shifts = ", ".join(map(str, range(CURVE_BITS - step_bits, -1, -step_bits)))
    aggregate_sql = f"aggregate(array({shifts}), 0L, (so_far, shift) -> so_far div 4 * {4 * 4**step_bits} + array({lookup_table})[{lookup_index}])"
    return f"nvl2({latitude} + {longitude}, {aggregate_sql} div 4, NULL)"


def _encode_hilbert_step(orientation: int, x: int, y: int) -> int:
    """Encode a cell's index in a square of the given orientation, with the cell's orientation in the two low bits."""
    (mirrored, swapped), index = divmod(orientation, 2), 0
    for bit in reversed(range(_BITS_PER_STEP)):
        right, upper = (
            (value >> bit & 1) ^ mirrored for value in ((y, x) if swapped else (x, y))
        )
        index = 4 * index + (3 * right ^ upper)
        if not upper:
            mirrored, swapped = mirrored ^ right, swapped ^ 1
    return 4 * index + 2 * mirrored + swapped
