"""Exact tests on GeoJSON polygons.

Coordinates are read as written and compared as fractions, so a gap of one unit
in the last digit still keeps two shapes apart.
"""

from __future__ import annotations

import json
from fractions import Fraction

import numpy as np

Point = tuple[Fraction, Fraction]
Ring = list[Point]
Polygon = list[Ring]


def polygons_of(geometry: str | None) -> list[Polygon] | None:
    """The polygons of a GeoJSON polygon or multipolygon, each a list of rings;
    None for anything else, and for text that can't be read."""
    try:
        shape = json.loads(geometry or "", parse_float=Fraction, parse_int=Fraction)
        parts = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}[shape["type"]](shape["coordinates"])
        found = [[[(p[0] + 0, p[1] + 0) for p in ring] for ring in part] for part in parts]
        points = [x for part in found for ring in part for p in ring for x in p]
    except (ValueError, KeyError, TypeError, IndexError):
        return None
    if not points or not all(isinstance(x, Fraction) for x in points):
        return None
    return [[ring for ring in part if ring] for part in found if part and part[0]] or None


def bounds(polygons: list[Polygon]) -> tuple[float, float, float, float]:
    """West, south, east and north end.  Rounding to doubles keeps their
    order, so shapes that touch have bounds that touch."""
    x, y = zip(*[p for part in polygons for ring in part for p in ring], strict=True)
    return float(min(x)), float(min(y)), float(max(x)), float(max(y))


def edges(polygons: list[Polygon]) -> tuple[list[tuple[Point, Point]], np.ndarray]:
    """All edges, each ring closed, and their bounds (west, south, east, north)."""
    found = [
        (ring[i - 1], ring[i]) for part in polygons for ring in part for i in range(len(ring))
    ]
    flat = np.array([[*a, *b] for a, b in found], float).reshape(-1, 2, 2)
    return found, np.hstack([flat.min(1), flat.max(1)])


def side(a: Point, b: Point, p: Point) -> int:
    """Whether ``p`` lies left (1) or right (-1) of the line from a to b, or on it."""
    turn = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return (turn > 0) - (turn < 0)


def within(a: Point, b: Point, p: Point) -> bool:
    """Whether ``p`` lies in the box spanned by a and b."""
    return all(min(a[k], b[k]) <= p[k] <= max(a[k], b[k]) for k in (0, 1))


def meet(a: Point, b: Point, c: Point, d: Point) -> bool:
    """Whether two edges share a point."""
    turns = side(a, b, c), side(a, b, d), side(c, d, a), side(c, d, b)
    if turns[0] * turns[1] < 0 and turns[2] * turns[3] < 0:
        return True
    ends = ((a, b, c), (a, b, d), (c, d, a), (c, d, b))
    return any(t == 0 and within(*e) for t, e in zip(turns, ends, strict=True))


def inside(p: Point, polygons: list[Polygon]) -> bool:
    """Whether a point that is on no edge lies inside: a ray to the east then
    crosses an odd number of a polygon's edges, holes included."""
    for part in polygons:
        crossed = 0
        for a, b in edges([part])[0]:
            if (a[1] > p[1]) != (b[1] > p[1]):
                low, high = (a, b) if a[1] < b[1] else (b, a)
                crossed += side(low, high, p) > 0
        if crossed % 2:
            return True
    return False


def touch(one: list[Polygon], other: list[Polygon]) -> bool:
    """Whether two shapes share at least one point."""
    (a, a_box), (b, b_box) = edges(one), edges(other)
    for (start, end), (west, south, east, north) in zip(a, a_box, strict=True):
        near = (b_box[:, 0] <= east) & (b_box[:, 2] >= west)
        near &= (b_box[:, 1] <= north) & (b_box[:, 3] >= south)
        if any(meet(start, end, *b[i]) for i in np.flatnonzero(near)):
            return True
    return any(inside(part[0][0], other) for part in one) or any(
        inside(part[0][0], one) for part in other
    )
