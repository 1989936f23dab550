"""URL filtering by rules, and by character language models where no rule applies.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. The URLs that rules accept and
reject train two character models of variable order: the chance of a character
after the longest context seen, blended with those of shorter contexts as far as
the longer one is rare (Witten-Bell smoothing). A URL without a rule is blocked
when the rejecting model explains it better by more than a margin. The margin
is the level that only ``FALSE_BLOCKS`` of the accepted URLs exceed; these were
left out of the counts. Counts are exact, in a table that grows with the URLs.

A missing URL, or one without ``://``, has an empty host and path; an empty URL
has no characters to judge and is allowed. URLs of any length are judged whole,
repeated rows one by one. Columns other than the key and ``url`` play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import lower_ascii, table
from linewise.session import materialize

#: (verdict, host, path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
ORDER = 5
#: Bits for one byte in the number of a window; 0 stands before the first byte.
BITS = 9
#: Most windows that every task gets (16 bytes each); rarer ones are joined.
MOST_SENT_WINDOWS = 500_000
FALSE_BLOCKS = 0.02


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as struct (length, rule, verdict); null if none does. Of equally long ones the last by name counts."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h) + len(p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in rules
    ]
    return F.array_max(F.filter(F.array(*fits), lambda r: r.isNotNull()))


def _windows(url: str) -> np.ndarray:
    """For each byte of the URL: it and the ``ORDER - 1`` bytes before it as one number, nine bits each, the last one lowest."""
    codes = np.frombuffer(url.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64) + 1
    windows = codes.copy()
    for k in range(1, ORDER):
        windows[k:] |= codes[:-k] << BITS * k
    return windows


def window_counts(urls: DataFrame) -> DataFrame:
    """(``window``, ``n``, ``n0``, ``n1``): how often each window stands in all, accepted and rejected URLs.

    ``urls`` has ``url`` and ``label``: 1 for rejected URLs, 0 for accepted ones, null for others.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, labels = (c.to_pylist() for c in batch.columns)
            for label in (None, 0, 1):
                windows = [_windows(u) for u, l in zip(urls, labels) if u and l == label]
                if windows:
                    found, n = np.unique(np.concatenate(windows), return_counts=True)
                    of_class = [n if label == y else np.zeros_like(n) for y in (0, 1)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, n, *of_class)], names=["window", "n", "n0", "n1"])

    counts = urls.select("url", "label").mapInArrow(split, "window bigint, n bigint, n0 bigint, n1 bigint")
    return counts.groupBy("window").agg(*[F.sum(c).alias(c) for c in ("n", "n0", "n1")])


def window_ratios(counts: DataFrame) -> DataFrame:
    """(``window``, ``n``, ``ratio``): log-likelihood of each window's last byte under the rejecting model, minus that under the accepting one.

    The chance of a byte after a context of k bytes rests on that after k - 1
    bytes. A context is followed by at most 256 different bytes, and preceded by as
    many, so no key of these joins has more rows than that.
    """
    chances = None
    for k in range(ORDER):
        gram = F.col("window").bitwiseAND(F.lit((1 << BITS * (k + 1)) - 1)).alias("gram")
        grams = counts.groupBy(gram).agg(F.sum("n").alias("n"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        grams = grams.withColumn("context", F.shiftright("gram", BITS)).withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1)))
        contexts = grams.groupBy("context").agg(
            *[F.sum(f"n{y}").alias(f"seen{y}") for y in (0, 1)], *[F.count_if(F.col(f"n{y}") > 0).alias(f"kinds{y}") for y in (0, 1)])
        joined = grams.join(contexts, "context")
        if chances is None:
            joined = joined.withColumns({"q0": F.lit(1 / 256), "q1": F.lit(1 / 256)})
        else:
            joined = joined.join(chances.select(F.col("gram").alias("shorter"), F.col("p0").alias("q0"), F.col("p1").alias("q1")), "shorter")
        blended = [
            F.when(F.col(f"seen{y}") > 0, (F.col(f"n{y}") + F.col(f"kinds{y}") * F.col(f"q{y}")) / (F.col(f"seen{y}") + F.col(f"kinds{y}")))
            .otherwise(F.col(f"q{y}")).alias(f"p{y}")
            for y in (0, 1)
        ]
        chances = joined.select("gram", "n", *blended)
    return chances.select(F.col("gram").alias("window"), "n", F.log(F.col("p1") / F.col("p0")).alias("ratio"))


class UrlModel:
    """The ratios of all windows: a table, with the most frequent ones also at hand for every task."""

    def __init__(self, urls: DataFrame, most_sent: int = MOST_SENT_WINDOWS) -> None:
        self.table = materialize(window_ratios(materialize(window_counts(urls), "url-windows")), "url-model")
        self.whole = self.table.count() <= most_sent
        frequent = self.table if self.whole else self.table.orderBy(F.desc("n"), "window").limit(most_sent)
        sent = frequent.select("window", "ratio").toPandas().sort_values("window")
        self.windows, self.ratios = sent["window"].to_numpy(np.int64), sent["ratio"].to_numpy(np.float64)

    def with_ratio(self, urls: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` plus ``ratio``: the mean over the bytes of the column ``url``, 0 without any."""
        known, ratios = self.windows, self.ratios

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums, sizes, rest = [], [], []
                for url in batch.column(len(keep)).to_pylist():
                    windows = _windows(url or "")
                    at = np.minimum(np.searchsorted(known, windows), max(len(known) - 1, 0))
                    found = known[at] == windows if len(known) else np.zeros(len(windows), bool)
                    sums.append(float(ratios[at[found]].sum()))
                    sizes.append(max(len(windows), 1))
                    rest.append(windows[~found])
                columns = [pa.array(sums, pa.float64()), pa.array(sizes, pa.int64()), pa.array(rest, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*keep, "url", "sum", "size", "rest"])

        rows = urls.select(*keep, F.col("url"))
        fields = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
        scored = rows.mapInArrow(run, f"{fields}url string, sum double, size bigint, rest array<bigint>")
        if self.whole:
            return scored.select(*keep, (F.col("sum") / F.col("size")).alias("ratio"))
        # The other windows are rare, so none of them is a hot key.
        rare = scored.where(F.size("rest") > 0).select("url", "rest").dropDuplicates(["url"]).select("url", F.explode("rest").alias("window"))
        rare = rare.join(self.table.select("window", "ratio"), "window").groupBy("url").agg(F.sum("ratio").alias("more"))
        total = F.col("sum") + F.coalesce("more", F.lit(0.0))
        return scored.join(rare, "url", "left").select(*keep, (total / F.col("size")).alias("ratio"))


def judge_urls(pages: DataFrame, key: str = "page_id", rules: tuple = RULES, most_sent: int = MOST_SENT_WINDOWS) -> DataFrame:
    """(``key``, ``host``, ``path``, ``rule``, ``verdict``, ``ratio``) for each row of ``pages``."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(key, "url", host.alias("host"), path.alias("path"))
    ruled = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    # Half of the accepted URLs, by hash, set the margin and stay out of the counts.
    allowed, aside = F.col("fit.verdict") == "allow", F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    model = UrlModel(ruled.select("url", F.when(F.col("fit.verdict") == "block", 1).when(allowed & ~aside, 0).alias("label")), most_sent)
    level = model.with_ratio(ruled.where(allowed & aside), []).agg(F.percentile_approx("ratio", 1 - FALSE_BLOCKS, 10_000)).first()[0]
    margin = max(0.0, level or 0.0)
    judged = model.with_ratio(ruled, [key, "host", "path", "fit"])
    return judged.select(
        key,
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("ratio") > margin, "block").otherwise("allow")).alias("verdict"),
        "ratio",
    )


def page_verdicts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, data_dir, "pages"))
