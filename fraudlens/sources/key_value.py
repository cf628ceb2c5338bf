"""Write counters to a key-value store for online serving."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import Any, Self

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unix_millis

from fraudlens.errors import StorageError


@dataclass(frozen=True)
class KeyValueStore:
    """A Redis-compatible store. ``connect`` opens a client on an executor."""

    connect: Callable[[], Any] = field(repr=False)
    commands_per_trip: int = 1000

    @classmethod
    def at(cls, url: str) -> Self:
        """Create a store for the Redis server at ``url``. Requires ``redis`` on every executor."""
        try:
            from redis import Redis
        except ImportError as error:
            raise StorageError(
                "writing counters to Redis needs the package redis"
            ) from error
        return cls(partial(Redis.from_url, url))

    def put(self, entries: DataFrame) -> None:
        """Set each ``store_key`` to its ``store_value`` until ``expires_at``, from the executors.

        The expiry is an absolute timestamp rather than a TTL, so retrying a task or batch does
        not extend an entry's lifetime.
        """
        # The closure captures only plain values, so executors do not need this package installed.
        connect = self.connect
        chunk_size = self.commands_per_trip

        def write_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                while chunk := list(islice(rows, chunk_size)):
                    pipeline = client.pipeline(transaction=False)
                    for key, value, expires_at_ms in chunk:
                        pipeline.set(key, value, pxat=expires_at_ms)
                    pipeline.execute()

        records = entries.select("store_key", "store_value", unix_millis("expires_at"))
        records.foreachPartition(write_partition)
