"""How well each cache server would do if it kept every object for a fixed time.

The log is replayed: a request is a hit if its host stored the path less than the
lifetime ago; otherwise it is a miss and stores the path anew. A hit does not
prolong the lifetime.

Each store decides when the next one can happen, so the requests for one path on
one host are read in time order. They are first reduced to one row per second,
since all but the first request of a second are hits. A task reads its sorted rows
as a stream and remembers only when the latest object expires, so a path with
most of the traffic needs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.plans.access_log import TIMED_LOG_SQL
from linewise.sources.access_log import timed_records
from linewise.sources.tables import read_table

LIFETIMES = (60, 600, 3_600, 86_400)
#: Requests of this type are never answered from the cache.
BYPASS = "BYPASS"


def _replay(lifetimes: Sequence[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Misses per host and lifetime of rows (host, path, second) sorted by all three."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, expires = None, [0] * len(lifetimes)
        for batch in batches:
            if not batch.num_rows:
                continue
            host, path, second = batch.columns
            second = second.to_numpy()
            new = pc.or_(pc.not_equal(host[1:], host[:-1]), pc.not_equal(path[1:], path[:-1]))
            heads = np.flatnonzero(np.concatenate([[True], new.to_numpy(zero_copy_only=False)]))
            ends = np.append(heads[1:], len(second))
            continued = (host[0], path[0]) == last
            last = (host[-1], path[-1])
            # Objects follow each other on one time line, too far apart for a lifetime to reach the next.
            apart = int(second.max() - second.min()) + max(lifetimes) + 1
            line = second + np.repeat(np.arange(len(heads)) * apart, ends - heads)
            missed = {}
            for k, lifetime in enumerate(lifetimes):
                following = np.searchsorted(line, line + lifetime).tolist()
                at = int(np.searchsorted(second[: ends[0]], expires[k])) if continued else 0
                misses = np.zeros(len(second), np.int64)
                while at < len(following):
                    misses[at] = 1
                    expires[k] = int(second[at]) + lifetime
                    at = following[at]
                missed[f"m{k}"] = misses
            sums = pa.table({"host": host, **missed}).group_by("host").aggregate([(m, "sum") for m in missed])
            yield from sums.select(["host", *[f"{m}_sum" for m in missed]]).rename_columns(["host", *missed]).to_batches()

    return run


def cache_lifetimes(lines: DataFrame, lifetimes: Sequence[int] = LIFETIMES) -> DataFrame:
    """(host, lifetime_s, requests, hits, hit_ratio) for each host with a request that a cache can answer.

    ``lines`` has host, file_name, byte_offset and line; copies of a log position count once.
    """
    records = timed_records(lines).where(F.col("cache_type") != BYPASS)
    once = records.select("file_name", "byte_offset", "host", "path", "epoch_s").dropDuplicates(["file_name", "byte_offset"])
    seconds = once.groupBy("host", "path", F.col("epoch_s").cast("bigint").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    requests = seconds.groupBy("host").agg(F.sum("n").alias("requests"))
    replayed = seconds.select("host", "path", "second").repartition("host", "path").sortWithinPartitions("host", "path", "second")
    names = [f"m{k}" for k in range(len(lifetimes))]
    misses = replayed.mapInArrow(_replay(lifetimes), "host string, " + ", ".join(f"{m} bigint" for m in names))
    misses = misses.groupBy("host").agg(*[F.sum(m).alias(m) for m in names])
    each = F.array(*[F.struct(F.lit(s).alias("lifetime_s"), F.col(m).alias("misses")) for s, m in zip(lifetimes, names)])
    rows = requests.join(misses, "host").select("host", "requests", F.inline(each))
    hits = F.col("requests") - F.col("misses")
    return rows.select("host", "lifetime_s", "requests", hits.alias("hits"), (hits / F.col("requests")).alias("hit_ratio"))


def cache_lifetimes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_lifetimes(read_table(spark, data_dir, "access_lines").select("host", "file_name", "byte_offset", "line"))


#: DuckDB: the same table, one store after the other.
CACHE_LIFETIMES_SQL = f"""
WITH RECURSIVE
  r AS (SELECT any_value(host) AS host, any_value(path) AS path, any_value(epoch_s) AS s FROM ({TIMED_LOG_SQL})
        WHERE cache_type <> 'BYPASS' GROUP BY file_name, byte_offset),
  l AS (SELECT unnest([60, 600, 3600, 86400]) AS lifetime_s),
  stores AS (SELECT host, path, lifetime_s, min(s) AS s FROM r, l GROUP BY ALL
             UNION ALL
             SELECT r.host, r.path, lifetime_s, min(r.s) AS s FROM stores JOIN r
             ON r.host = stores.host AND r.path = stores.path AND r.s >= stores.s + lifetime_s GROUP BY ALL),
  misses AS (SELECT host, lifetime_s, count(*) AS misses FROM stores GROUP BY ALL),
  requests AS (SELECT host, count(*) AS requests FROM r GROUP BY host)
SELECT host, CAST(lifetime_s AS INTEGER) AS lifetime_s, requests, requests - misses AS hits, (requests - misses) / requests AS hit_ratio
FROM requests JOIN misses USING (host)
"""
