"""JSON path resolution. A path is a sequence of field names, written in dot notation in mapping files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from keyfold.functions.json_values import OBJECT_TYPE, as_object
from keyfold.functions.sql import array, let, literal

Path = tuple[str, ...]


def _get_member(value: str, name: str, base_path: str = "$") -> str:
    if re.fullmatch(r"\w+", name):
        return f"try_variant_get({value}, {literal(f'{base_path}.{name}')})"
    return f"try_variant_get({value}, '{base_path}', '{OBJECT_TYPE}')[{literal(name)}]"


def plain_path(root: str, path: Path) -> str:
    """Resolve a path from the ``root`` object, traversing nested objects only."""
    value = f"{root}[{literal(path[0])}]"
    for name in path[1:]:
        value = _get_member(value, name)
    return value


def first_element_path(root: str, path: Path) -> str:
    """Like :func:`plain_path`, but use the first element of any intermediate array."""
    value = f"{root}[{literal(path[0])}]"
    for name in path[1:]:
        value = let(
            "_step",
            value,
            f"coalesce({_get_member('_step', name)}, {_get_member('_step', name, '$[0]')})",
        )
    return value


def with_scoped_paths(
    root: str,
    paths: Iterable[Path],
    build_expr: Callable[[dict[Path, str]], str],
    item: str | None = None,
) -> str:
    """Resolve ``paths`` and return the expression that ``build_expr`` creates from their values.

    Paths are relative to ``item`` if given, otherwise to the ``root`` object. At each segment, a field
    missing from the current object falls back to the root; an explicit null does not. Numeric segments
    index into arrays. A field lookup on an array, or any lookup on a scalar, returns null.

    Intermediate objects are shared between paths: those at each depth are cast once and bound to one variable.
    """
    paths = list(paths)
    scope = "_in_item" if item else "_in_root"
    depths = range(0 if item else 1, max(map(len, paths), default=0))
    prefixes_by_depth = {
        depth: sorted({path[:depth] for path in paths if len(path) > depth})
        for depth in depths
    }

    def resolve_path(path: Path) -> str:
        if not path:
            return item
        prefix, name = path[:-1], literal(path[-1])
        if len(prefix) not in prefixes_by_depth:
            return f"{root}[{name}]"
        parent = f"{scope}{len(prefix)}[{prefixes_by_depth[len(prefix)].index(prefix)}]"
        element = (
            f"try_variant_get({resolve_path(prefix)}, '$[{int(path[-1])}]')"
            if path[-1].isdecimal()
            else "NULL"
        )
        return f"IF({parent} IS NULL, {element}, coalesce({parent}[{name}], {root}[{name}]))"

    expression = build_expr({path: resolve_path(path) for path in paths})
    for depth in reversed(depths):
        objects = array(
            as_object(resolve_path(prefix)) for prefix in prefixes_by_depth[depth]
        )
        expression = let(f"{scope}{depth}", objects, expression)
    return expression
