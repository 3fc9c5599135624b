"""Change logs stored in buckets by business key.

Resolving versions brings all rows of a key together, and so does joining on that key. Over a table
that is bucketed by the key they already lie together, so neither has to shuffle. It pays for logs that
many jobs read; ``CatalogSources`` reads the tables like any others. All rows of a key lie in one bucket, so a
log in which one key has a large share of the rows is better left as it is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from shopmarts.sources.schemas import VERSIONED_KEYS
from shopmarts.sources.tables import Sources


def store_in_buckets(sources: Sources, database: str, buckets: int, names: Iterable[str] = tuple(VERSIONED_KEYS)) -> None:
    """Store change logs as tables of a database, each in ``buckets`` buckets by its business key.

    Choose the number so that a bucket of the largest log fits a task. Tables to be joined need the same
    number. Every bucket is one file, sorted by key; a table that exists already is an error.
    """
    for name in names:
        key = list(VERSIONED_KEYS[name])
        (sources[name].repartition(buckets, *[F.col(c) for c in key])
         .write.format("parquet").bucketBy(buckets, *key).sortBy(*key).saveAsTable(f"{database}.{name}"))
