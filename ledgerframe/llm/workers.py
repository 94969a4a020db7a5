"""Objects that a Python worker builds once from a broadcast value."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast

_LAST: tuple[Any, Any, Any] = (None, None, None)


def built_once(shared: Broadcast, kind: str, build: Callable[[Any], Any]) -> Any:
    """``build(shared.value)``, kept until this worker builds another one.  Workers
    outlive queries, so they never hold more than one."""
    global _LAST
    value = shared.value
    if _LAST[0] != kind or _LAST[1] is not value:
        _LAST = (None, None, None)
        _LAST = (kind, value, build(value))
    return _LAST[2]
