"""Run queries concurrently, since a single query on small tables leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from candleflow.cli import get_all_queries
from tests.compare import to_normalized_arrow


@contextmanager
def started(spark, data_dir, names):
    """Submit the named queries and yield a function that blocks on a given query's result."""

    def run_query(name):
        return to_normalized_arrow(get_all_queries()[name](spark, data_dir))

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in names}
    try:
        yield lambda name: (
            run_query(name) if futures[name].cancel() else futures[name].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)
