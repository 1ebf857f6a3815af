"""Mapping of JSON fields to table columns, by column name or through a JSONPaths file."""

import json
import re
from collections.abc import Sequence

from playmart.errors import LoadRejectedError
from playmart.sources.store import ObjectStore
from playmart.warehouse.table import Table

# A path is a top-level key, as $['key'] or $.key, optionally followed by nested keys and indexes.
_KEY_SEGMENT_PATTERN = r"""\['[^']+'\]|\["[^"]+"\]|\.[^.\[\]*\s'"]+"""
_JSON_PATH_PATTERN = re.compile(
    rf"\$(?P<key>{_KEY_SEGMENT_PATTERN})(?P<below>(?:{_KEY_SEGMENT_PATTERN}|\[[0-9]+\])*)"
)


def paths_by_name(table: Table) -> list[str]:
    """Return JSON paths that map each column to the top-level key with exactly the same name."""
    return [f"$['{name}']" for name in table.columns]


def split_paths(table: Table, paths: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Validate each column's JSON path and split it into a top-level key and a nested subpath."""
    if len(paths) != len(table.columns):
        raise LoadRejectedError(
            f"{table.name} has {len(table.columns)} columns but {len(paths)} paths"
        )
    column_paths = {}
    for column, path in zip(table.columns, paths):
        match = _JSON_PATH_PATTERN.fullmatch(path) if isinstance(path, str) else None
        if match is None:
            raise LoadRejectedError(
                f"{path!r} is not a valid path for {table.name}.{column}"
            )
        segment = match["key"]
        column_paths[column] = (
            segment[1:] if segment.startswith(".") else segment[2:-2],
            match["below"],
        )
    return column_paths


def read_mapping(store: ObjectStore, key: str) -> list[str]:
    """Read the JSON paths from a mapping file of the form ``{"jsonpaths": [...]}``."""
    if not store.files.exists(store.path(key)):
        raise LoadRejectedError(f"mapping file {key} is missing")
    try:
        return list(json.loads(store.files.read_text(store.path(key)))["jsonpaths"])
    except (ValueError, KeyError, TypeError) as error:
        raise LoadRejectedError(f"mapping file {key} holds no list of paths") from error


def write_mapping(store: ObjectStore, key: str, paths: Sequence[str]) -> None:
    """Write ``paths`` to a mapping file."""
    store.files.write_text(
        store.path(key), json.dumps({"jsonpaths": list(paths)}, indent=2)
    )
