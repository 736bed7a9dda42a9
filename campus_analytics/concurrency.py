"""Submitting independent Spark jobs from a few driver threads.

Writes of several small outputs (report exports, curated tables, the kinds
of one micro-batch) do not depend on each other. Submitted together they
share the cluster's cores instead of queueing one behind another. Every job
must succeed: the first failure is raised after all have finished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def run_concurrently(tasks: Iterable[Callable[[], object]], max_workers: int = 4) -> list:
    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [f.result() for f in futures]
