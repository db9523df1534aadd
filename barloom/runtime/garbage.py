"""Garbage collection tuning to reduce per-task overhead in Python workers."""

from __future__ import annotations

import gc
from functools import cache


@cache
def freeze_imports() -> None:
    """Exclude loaded objects from future garbage collection, once per worker. Call inside a task.

    Spark runs a full GC after every task, and scanning imports takes longer than a short task.
    """
    gc.collect()
    gc.freeze()
