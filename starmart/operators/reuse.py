"""Opt-in reuse of a DataFrame across several actions, and independent actions run side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` materialised while several actions read it, then release it.

    Worth it only when recomputing ``df`` costs more than holding it: blocks
    that do not fit in memory spill to executor disks. A lost executor's
    blocks are recomputed from the lineage. The DataFrame is always
    unpersisted on leaving the block, even if an action fails.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def run_together(actions: list[Callable[[], object]], max_parallel: int = 8) -> list[object]:
    """Run independent Spark actions at the same time and wait for all of them.

    Each action is submitted from its own thread, so the scheduler can run
    their stages side by side; Spark accepts jobs from several threads of one
    session. Results come back in the order given. If an action fails, its
    error is raised once every action has finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        wait(futures)
    return [f.result() for f in futures]
