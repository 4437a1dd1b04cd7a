"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Hashable, Iterable
from decimal import Decimal

import numpy as np

FIELD_COUNTS_BY_KIND = {"empresa": 7, "estabelecimento": 30, "cnae": 2, "municipio": 2}


def get_file_kind(path: str) -> str | None:
    file_name = path.rpartition("/")[2].lower()
    return next(
        (
            kind
            for kind in FIELD_COUNTS_BY_KIND
            if kind in file_name and file_name.endswith(".zip")
        ),
        None,
    )


def parse_records(text: str) -> list[list[str]]:
    """Parse a monthly file with the standard library's CSV reader, masking embedded carriage returns while parsing."""
    cr_placeholder = "\N{SYMBOL FOR CARRIAGE RETURN}"
    lines = [
        line.rstrip("\r").replace("\r", cr_placeholder) for line in text.split("\n")
    ]
    return [
        [field.replace(cr_placeholder, "\r") for field in fields]
        for fields in csv.reader(lines, delimiter=";")
        if fields
    ]


def read_first_member(content: bytes) -> str | None:
    """Return the text of an archive's first member, '' if the archive is empty, or None if it is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return b"".join(map(archive.read, archive.infolist()[:1])).decode("latin-1")
    except (zipfile.BadZipFile, zlib.error):
        return None


def landed(archives: list[dict]) -> list[dict]:
    return [
        {
            "file_path": path,
            "src_line": line_number,
            "kind": kind,
            "fields": fields,
            "is_short": len(fields) < FIELD_COUNTS_BY_KIND[kind],
        }
        for archive in archives
        if (kind := get_file_kind(path := archive["file_path"]))
        for line_number, fields in enumerate(
            parse_records(read_first_member(archive["content"]) or ""), 1
        )
    ]


def parse_json_object(text: str) -> dict:
    try:
        # NaN and Infinity are not valid JSON, and int raises ValueError for both.
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def plain(number: float) -> str:
    return format(Decimal(repr(number + 0.0)).normalize(), "f")


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component using breadth-first search."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            visited, frontier = set(), {node}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbors[member] for member in frontier)) - visited
                )
            component_by_node.update(dict.fromkeys(visited, visited))
    return component_by_node


def compute_geodesic_endpoint(
    latitude: float,
    longitude: float,
    azimuth: float,
    distance_m: float,
    steps: int = 2000,
) -> tuple[float, float]:
    """Return the endpoint of a WGS84 geodesic by RK4 integration of a free particle constrained to the ellipsoid."""
    semi_axes_squared = (
        np.array([6378137.0, 6378137.0, 6378137.0 * (1 - 1 / 298.257223563)]) ** 2
    )
    lat_rad, lon_rad, azimuth_rad = map(math.radians, (latitude, longitude, azimuth))
    up = np.array(
        [
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        ]
    )
    east = np.array([-math.sin(lon_rad), math.cos(lon_rad), 0])
    velocity = math.cos(azimuth_rad) * np.cross(up, east) + math.sin(azimuth_rad) * east
    state = np.array(
        [semi_axes_squared * up / math.sqrt(semi_axes_squared @ up**2), velocity]
    )

    def derivative(state):
        normal = state[0] / semi_axes_squared
        return np.array(
            [
                state[1],
                -normal
                * (state[1] @ (state[1] / semi_axes_squared))
                / (normal @ normal),
            ]
        )

    step_size = distance_m / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step_size / 2 * k1)
        k3 = derivative(state + step_size / 2 * k2)
        state = state + step_size / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step_size * k3)
        )
    x, y, z = state[0] / semi_axes_squared
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def compute_delivery_states(archives: list[dict]) -> list[dict]:
    """Return four rows, one per file kind, for each YYYY-MM folder that contains a file of a recognized kind."""
    kinds = ("empresa", "estabelecimento", "cnae", "municipio")
    counts_by_folder = {}
    for archive in archives:
        folder, kind = archive["file_path"].rpartition("/")[0], get_file_kind(
            archive["file_path"]
        )
        if kind and re.fullmatch("[0-9]{4}-[0-9]{2}", folder):
            records = landed([archive])
            counts = (
                1,
                read_first_member(archive["content"]) is None,
                len(records),
                sum(row["is_short"] for row in records),
            )
            counts_by_folder.setdefault(folder, {name: [(0,) * 4] for name in kinds})[
                kind
            ].append(counts)
    totals = {
        folder: {kind: [*map(sum, zip(*by_kind[kind]))] for kind in kinds}
        for folder, by_kind in counts_by_folder.items()
    }
    ready_folders = [
        folder
        for folder, by_kind in totals.items()
        if all(
            n_files and not n_unreadable
            for n_files, n_unreadable, *_ in by_kind.values()
        )
    ]
    columns = (
        "folder",
        "kind",
        "n_files",
        "n_unreadable",
        "n_records",
        "n_short",
        "is_ready",
        "is_current",
    )
    return [
        dict(
            zip(
                columns,
                (
                    folder,
                    kind,
                    *by_kind[kind],
                    folder in ready_folders,
                    folder == max(ready_folders, default=None),
                ),
            )
        )
        for folder, by_kind in totals.items()
        for kind in kinds
    ]


def field_profile(records: list[dict]) -> list[dict]:
    """Compute profiling statistics for each field of the landed records."""
    values_by_field = {}
    for record in records:
        for field_no, value in enumerate(record["fields"], 1):
            field_key = record["file_path"].rpartition("/")[0], record["kind"], field_no
            values_by_field.setdefault(field_key, []).append(
                (-len(value), record["file_path"], record["src_line"], value)
            )
    rows = []
    for (folder, kind, field_no), occurrences in values_by_field.items():
        pairs = [
            (value, value.strip("\t\n\v\f\r \x85\xa0")) for *_, value in occurrences
        ]
        counts = {
            "n_values": len(pairs),
            "n_blank": sum(not stripped for _, stripped in pairs),
            "n_padded": sum(value != stripped for value, stripped in pairs),
            "n_distinct": len({stripped for _, stripped in pairs} - {""}),
        }
        negated_length, path, line_number, _ = min(occurrences)
        longest = {
            "max_length": -negated_length,
            "longest_file": path,
            "longest_line": line_number,
        }
        rows.append(
            {"folder": folder, "kind": kind, "field_no": field_no, **counts, **longest}
        )
    return rows
