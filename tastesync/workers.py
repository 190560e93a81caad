"""Objects that are costly to build and that a Python worker keeps between tasks."""

import sys
from collections.abc import Callable, Hashable
from types import ModuleType

_REGISTRY_NAME = "_tastesync_worker_objects"
_MAX_CACHED_OBJECTS = 3


def get_or_create_per_worker[T](key: Hashable, build: Callable[[], T]) -> T:
    """The object that this process holds under ``key``, built on first use.

    This package reaches workers inside each task, so its own globals last for one task only. The
    objects therefore hang on a module of their own. The few most recently used ones are kept.
    """
    held = vars(
        sys.modules.setdefault(_REGISTRY_NAME, ModuleType(_REGISTRY_NAME))
    ).setdefault("held", {})
    held[key] = held.pop(key) if key in held else build()
    if len(held) > _MAX_CACHED_OBJECTS:
        del held[next(iter(held))]
    return held[key]
