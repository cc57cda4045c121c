"""Running independent steps of a job together."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def run_together(steps: Iterable[Callable[[], object]]) -> list[object]:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure.

    Loads of different entities touch different tables, so submitting them
    together lets their tasks share the cluster instead of leaving it idle
    between small jobs. Every step still replaces its table atomically.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
