"""Per-period statistics of station readings (``measure_lines``: file_name,
line_no, landed_at, line). Parsing rules are in ``linewise.sources.measurements``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.aggregates import mean_by_key, mean_partials, merge_partials
from linewise.operators.joins import join_per_key
from linewise.operators.samples import sampled
from linewise.session import materialize
from linewise.sources import measurements as M
from linewise.sources.tables import read_table

# Quantiles reported per period.
PERIOD_QUANTILES = (0.1, 0.5, 0.9)

# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# Values further than this many standard deviations from their period mean are outliers.
OUTLIER_SDS = 3.0

# Gaps of up to this many days are filled in the daily series.
LONGEST_FILLED_GAP = 7

# Sampling fraction and default seed of the sampled mean.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def period_mean(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(period, mean_value): mean of the last value of each kept line."""
    return mean_by_key(M.measurements(lines, on_error), "period", "value")


def period_summaries(lines: DataFrame) -> DataFrame:
    """(file_name, period, total, cnt): mergeable per-file partial sums."""
    return mean_partials(M.measurements(lines), ["file_name", "period"], "value")


def merge_period_summaries(summaries: DataFrame) -> DataFrame:
    """(period, total, cnt, mean_value) from any number of summary rows per period."""
    return merge_partials(summaries.select("period", "total", "cnt"), "period")


def period_mean_merged(lines: DataFrame) -> DataFrame:
    """(period, total, cnt, mean_value) through per-file summaries, never a mean of means."""
    return merge_period_summaries(period_summaries(lines))


def period_extremes(lines: DataFrame) -> DataFrame:
    """(period, cnt, min_value, max_value, mean_value)."""
    return M.measurements(lines).groupBy("period").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def station_period_mean(lines: DataFrame) -> DataFrame:
    """(station, period, cnt, mean_value), the station taken from the file path."""
    kept = M.measurements(lines).select(M.station_of("file_name").alias("station"), "period", "value")
    return kept.groupBy("station", "period").agg(F.count(F.lit(1)).alias("cnt"), F.avg("value").alias("mean_value"))


def approx_period_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(period, cnt, p10, p50, p90) from mergeable quantile sketches."""
    q = F.percentile_approx("value", list(PERIOD_QUANTILES), accuracy)
    agg = M.measurements(lines).groupBy("period").agg(F.count(F.lit(1)).alias("cnt"), q.alias("q"))
    return agg.select("period", "cnt", *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(PERIOD_QUANTILES)])


def sampled_period_mean(lines: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """(period, sample_cnt, mean_value) from a seeded Bernoulli sample of the kept lines.

    A line is chosen by its ``line_id`` and the seed, however the input is split.
    """
    sample = M.measurements(lines.where(sampled(["line_id"], fraction, seed))).select("period", "value")
    return sample.groupBy("period").agg(F.count(F.lit(1)).alias("sample_cnt"), F.avg("value").alias("mean_value"))


def period_anomalies(lines: DataFrame, sds: float = OUTLIER_SDS) -> DataFrame:
    """Kept lines more than ``sds`` population standard deviations from their period mean."""
    kept = M.measurements(lines).select("file_name", "line_no", "period", "value")
    stats = kept.groupBy("period").agg(
        F.avg("value").alias("period_mean"), F.stddev_pop("value").alias("period_sd"))
    joined = join_per_key(kept, stats, "period", ["file_name", "line_no"])
    far = (F.abs(F.col("value") - F.col("period_mean")) > sds * F.col("period_sd")) & (F.col("period_sd") > 0)
    return joined.filter(far).select("file_name", "line_no", "period", "value", "period_mean", "period_sd")


def clipped_period_mean(lines: DataFrame, sds: float = OUTLIER_SDS) -> DataFrame:
    """(period, kept, removed, rounds, mean_value) after removing outliers round by round.

    Each round drops the values further than ``sds`` population standard
    deviations from the mean of a period's kept values; it stops when no period
    changes. The kept values always lie between a lowest and a highest one, so
    the readings are reduced once to a table of (period, value, n), and the
    rounds carry one row per period with those bounds and the spread of the values. Only periods that changed
    in the last round are looked at again. Every round but the last removes at
    least one distinct value, so the loop ends.
    """
    n, v = F.col("n"), F.col("value")
    counts = materialize(M.measurements(lines).groupBy("period", "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")

    def kept(about: Column) -> Column:
        """Bounds, number, mean and spread of values; squares are taken ``about`` a value near the mean, which keeps them exact."""
        total, mean = F.sum("n"), F.sum(n * v) / F.sum("n")
        spread = F.sqrt(F.greatest(F.sum(n * (v - about) ** 2) / total - (mean - F.max(about)) ** 2, F.lit(0.0)))
        return F.struct(F.min("value").alias("low"), F.max("value").alias("high"), total.alias("kept"), mean.alias("mean"), spread.alias("sd"))

    means = counts.groupBy("period").agg((F.sum(n * v) / F.sum("n")).alias("mean"))
    state = join_per_key(counts, means, "period", ["value"]).groupBy("period").agg(kept(F.col("mean")).alias("now")).select(
        "period", "now", F.col("now.kept").alias("all"), F.lit(0).alias("rounds"), F.lit(True).alias("open"))
    state = materialize(state, "kept-ranges")
    while state.filter("open").limit(1).count():
        still_open = state.filter("open").select("period", "now.low", "now.high", "now.mean", "now.sd")
        near = v.between(F.col("low"), F.col("high")) & ~(F.abs(v - F.col("mean")) > sds * F.col("sd"))
        after = join_per_key(counts, still_open, "period", ["value"]).filter(near).groupBy("period").agg(kept(F.col("mean")).alias("next"))
        changed = F.coalesce(F.col("next.kept") < F.col("now.kept"), F.lit(False))
        state = materialize(state.join(after, "period", "left").select(
            "period", F.when(changed, F.col("next")).otherwise(F.col("now")).alias("now"), "all",
            (F.col("rounds") + changed.cast("int")).alias("rounds"), changed.alias("open")), "kept-ranges")
    return state.select(
        "period", F.col("now.kept").alias("kept"), (F.col("all") - F.col("now.kept")).alias("removed"), "rounds",
        F.col("now.mean").alias("mean_value"))


def station_coverage(lines: DataFrame) -> DataFrame:
    """(station, first_day, last_day, periods, days, missing_days) from readings with a real date.

    ``missing_days`` counts the dates between a station's first and last reading that have none.
    """
    dated = M.dated_measurements(lines).select(M.station_of("file_name").alias("station"), "day").distinct()
    agg = dated.groupBy("station").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct(F.trunc("day", "month")).alias("periods"),
        F.count(F.lit(1)).alias("days"),
    )
    span = F.date_diff("last_day", "first_day") + 1
    return agg.select("*", (span - F.col("days")).cast("long").alias("missing_days"))


def station_month_normals(lines: DataFrame) -> DataFrame:
    """(station, period, mean_value, other_years, normal_value): a month's mean beside that of the station's other years.

    Readings that carry the missing mark are left out. Every other year weighs the same.
    """
    real = M.dated_measurements(lines).filter(F.col("value") != M.MISSING_VALUE)
    means = real.groupBy(M.station_of("file_name").alias("station"), "period").agg(F.avg("value").alias("mean_value"))
    # At most one row per year and window. Adding the years before and after keeps a large value out of its own normal.
    years = Window.partitionBy("station", F.substring("period", 1, 2)).orderBy("period")
    around = years.rowsBetween(Window.unboundedPreceding, -1), years.rowsBetween(1, Window.unboundedFollowing)
    others = sum(F.count("mean_value").over(w) for w in around)
    total = sum(F.coalesce(F.sum("mean_value").over(w), F.lit(0.0)) for w in around)
    counted = means.select("*", others.alias("other_years"), total.alias("total"))
    return counted.select("station", "period", "mean_value", "other_years",
                          F.when(F.col("other_years") > 0, F.col("total") / F.col("other_years")).alias("normal_value"))


def station_daily_series(lines: DataFrame, longest_gap: int = LONGEST_FILLED_GAP) -> DataFrame:
    """(station, day, value, filled): one value per station and day, gaps of up to ``longest_gap`` days filled.

    A day's value is the mean of its distinct readings. A missing day gets its
    value on the straight line between the days around the gap.
    """
    real = M.dated_measurements(lines).filter(F.col("value") != M.MISSING_VALUE)
    readings = real.select(M.station_of("file_name").alias("station"), "day", "value").distinct()
    daily = readings.groupBy("station", "day").agg(F.avg("value").alias("value"))
    # At most one row per calendar day and station.
    following = Window.partitionBy("station").orderBy("day")
    beside = daily.select("*", F.lead("day").over(following).alias("next_day"), F.lead("value").over(following).alias("next_value"))
    step = F.date_diff("next_day", "day")
    days_on = F.when(step.between(2, longest_gap + 1), F.sequence(F.lit(0), step - 1)).otherwise(F.array(F.lit(0)))
    on_line = F.when(F.col("i") > 0, F.col("value") + (F.col("next_value") - F.col("value")) * F.col("i") / step).otherwise(F.col("value"))
    return beside.select("*", F.explode(days_on).alias("i")).select(
        "station", F.date_add("day", F.col("i")).alias("day"), F.round(on_line, 9).alias("value"), (F.col("i") > 0).alias("filled"))


def duplicate_readings(lines: DataFrame) -> DataFrame:
    """(file_name, line, copies, first_line_no) for non-blank lines repeated within a file."""
    return (
        lines.filter(F.col("line").rlike("[^ ]"))
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("copies") >= 2)
    )


def measurement_file_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, parsed, rejected, repeated, periods and first_line_no_bad.

    ``repeated`` compares each line with the line numbered one before it, found
    by an equi-join on (file_name, line_no) so a very large file is spread over
    many tasks.
    """
    parsed = M.parse_measure_lines(lines).select("file_name", "line_no", "line", "reason", "period")
    previous = lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("prev_line"))
    with_prev = parsed.join(previous, ["file_name", "line_no"], "left")
    bad = F.col("reason").isNotNull()
    return with_prev.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~bad).alias("parsed"),
        F.count_if(bad).alias("rejected"),
        F.count_if(F.coalesce(F.col("line") == F.col("prev_line"), F.lit(False))).alias("repeated"),
        F.count_distinct("period").alias("periods"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_line_no_bad"),
    )


# ------------------------------------------------------------- jobs on tables


def _lines(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_lines").select(*cols)


def period_mean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_mean(_lines(spark, data_dir, "line"))


def period_mean_merged_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_mean_merged(_lines(spark, data_dir, "file_name", "line"))


def period_summaries_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_summaries(_lines(spark, data_dir, "file_name", "line"))


def period_extremes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_extremes(_lines(spark, data_dir, "line"))


def station_period_mean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_period_mean(_lines(spark, data_dir, "file_name", "line"))


def approx_period_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_period_quantiles(_lines(spark, data_dir, "line"))


def sampled_period_mean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_period_mean(_lines(spark, data_dir, "line_id", "line"))


def period_anomalies_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_anomalies(_lines(spark, data_dir, "file_name", "line_no", "line"))


def clipped_period_mean_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clipped_period_mean(_lines(spark, data_dir, "line"))


def station_coverage_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coverage(_lines(spark, data_dir, "file_name", "line"))


def station_month_normals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_month_normals(_lines(spark, data_dir, "file_name", "line"))


def station_daily_series_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series as stored: written to a new folder under the checkpoint folder and read back."""
    return materialize(station_daily_series(_lines(spark, data_dir, "file_name", "line")), "daily-series")


def duplicate_readings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_readings(_lines(spark, data_dir, "file_name", "line_no", "line"))


def measurement_file_quality_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return measurement_file_quality(_lines(spark, data_dir, "file_name", "line_no", "line"))


def measurements_parsed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.measurements_parsed(_lines(spark, data_dir, "file_name", "line_no", "line"))


def measurement_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.measurement_rejects(_lines(spark, data_dir, "file_name", "line_no", "line"))


# --------------------------------------------------- reference SQL (DuckDB)
# Each statement computes the same table as the job of the same name.

KEPT_READINGS_SQL = r"""
SELECT file_name, line_no, line, a[1] AS date_text, substr(a[1], 3) AS period,
       CAST(trim(a[-1], chr(32) || chr(9)) AS DOUBLE) AS value
FROM (SELECT file_name, line_no, line, list_filter(string_split(line, ','), lambda x: x <> '') AS a FROM measure_lines)
WHERE len(a) >= 2 AND length(a[1]) >= 2
  AND regexp_full_match(a[-1], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
"""

PERIOD_MEAN_SQL = f"SELECT period, avg(value) AS mean_value FROM ({KEPT_READINGS_SQL}) GROUP BY period"

PERIOD_MEAN_MERGED_SQL = (
    f"SELECT period, sum(value) AS total, count(*) AS cnt, sum(value) / count(*) AS mean_value "
    f"FROM ({KEPT_READINGS_SQL}) GROUP BY period"
)

PERIOD_SUMMARIES_SQL = (
    f"SELECT file_name, period, sum(value) AS total, count(*) AS cnt FROM ({KEPT_READINGS_SQL}) GROUP BY file_name, period"
)

PERIOD_EXTREMES_SQL = (
    f"SELECT period, count(*) AS cnt, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value "
    f"FROM ({KEPT_READINGS_SQL}) GROUP BY period"
)

STATION_PERIOD_MEAN_SQL = (
    "SELECT regexp_extract(file_name, 'readings/([^/]*)/', 1) AS station, period, count(*) AS cnt, avg(value) AS mean_value "
    f"FROM ({KEPT_READINGS_SQL}) GROUP BY 1, 2"
)

MEASUREMENTS_PARSED_SQL = (
    "SELECT file_name, line_no, regexp_extract(file_name, 'readings/([^/]*)/', 1) AS station, date_text, period, value "
    f"FROM ({KEPT_READINGS_SQL})"
)

PERIOD_ANOMALIES_SQL = f"""
WITH k AS ({KEPT_READINGS_SQL}),
     s AS (SELECT period, avg(value) AS m, stddev_pop(value) AS sd FROM k GROUP BY period)
SELECT file_name, line_no, k.period, value, m AS period_mean, sd AS period_sd
FROM k JOIN s USING (period) WHERE sd > 0 AND abs(value - m) > 3 * sd
"""

DATED_READINGS_SQL = f"""
SELECT *, regexp_extract(file_name, 'readings/([^/]*)/', 1) AS station FROM (
  SELECT *, CAST(try_strptime(date_text, '%d%m%Y') AS DATE) AS day FROM ({KEPT_READINGS_SQL}) WHERE regexp_full_match(date_text, '[0-9]{{8}}'))
WHERE day IS NOT NULL
"""

STATION_COVERAGE_SQL = f"""
SELECT station, min(day) AS first_day, max(day) AS last_day, count(DISTINCT period) AS periods, count(DISTINCT day) AS days,
       max(day) - min(day) + 1 - count(DISTINCT day) AS missing_days
FROM ({DATED_READINGS_SQL}) GROUP BY station
"""

STATION_MONTH_NORMALS_SQL = f"""
WITH m AS (SELECT station, period, avg(value) AS mean_value FROM ({DATED_READINGS_SQL}) WHERE value <> -999.9 GROUP BY 1, 2)
SELECT a.station, a.period, any_value(a.mean_value) AS mean_value, count(b.period) AS other_years, avg(b.mean_value) AS normal_value
FROM m a LEFT JOIN m b ON a.station = b.station AND substr(a.period, 1, 2) = substr(b.period, 1, 2) AND a.period <> b.period
GROUP BY 1, 2
"""

STATION_DAILY_SERIES_SQL = f"""
WITH d AS (SELECT station, day, avg(DISTINCT value) AS value FROM ({DATED_READINGS_SQL}) WHERE value <> -999.9 GROUP BY 1, 2),
     n AS (SELECT *, lead(day) OVER w AS next_day, lead(value) OVER w AS next_value FROM d WINDOW w AS (PARTITION BY station ORDER BY day)),
     f AS (SELECT *, unnest(range(1, CASE WHEN next_day - day BETWEEN 2 AND 8 THEN next_day - day ELSE 1 END)) AS i FROM n)
SELECT station, day, round(value, 9) AS value, false AS filled FROM d
UNION ALL
SELECT station, CAST(day + CAST(i AS INTEGER) AS DATE), round(value + (next_value - value) * i / (next_day - day), 9), true FROM f
"""

DUPLICATE_READINGS_SQL = """
SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no
FROM measure_lines WHERE regexp_matches(line, '[^ ]') GROUP BY file_name, line HAVING count(*) >= 2
"""

MEASUREMENT_REJECTS_SQL = r"""
SELECT file_name, line_no, line,
       CASE WHEN len(a) = 0 THEN 'no_fields' WHEN len(a) = 1 THEN 'one_field'
            WHEN length(a[1]) < 2 THEN 'short_date' ELSE 'bad_value' END AS reason
FROM (SELECT file_name, line_no, line, list_filter(string_split(line, ','), lambda x: x <> '') AS a FROM measure_lines)
WHERE NOT (len(a) >= 2 AND length(a[1]) >= 2
           AND regexp_full_match(a[-1], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'))
"""


# --------------------------------------------------------- incremental runs


def merge_period_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new (period, total, cnt) rows as one table of the same columns."""
    return merge_partials(old.select("period", "total", "cnt").unionByName(new), "period").drop("mean_value")


def period_mean_incremental(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Stored (period, total, cnt, mean_value) kept current by daily runs over landed files.

    Rejected lines are kept with the store; ``incremental.stored_rejects`` reads them.
    """
    from linewise.operators.incremental import catch_up

    def summarize(day_lines: DataFrame) -> DataFrame:
        return mean_partials(M.measurements(day_lines), "period", "value")

    columns = ["file_name", "landed_at", "line_no", "line"]
    stored = catch_up(spark, lines.select(*columns), store_dir, summarize, merge_period_partials, M.measurement_rejects)
    return stored.select("period", "total", "cnt", (F.col("total") / F.col("cnt")).alias("mean_value"))


def period_mean_incremental_at(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Runs every landing day into ``store_dir`` (a new folder under the checkpoint folder by default)."""
    from linewise.session import fresh_folder

    return period_mean_incremental(spark, _lines(spark, data_dir, "file_name", "landed_at", "line_no", "line"),
                                   store_dir or fresh_folder(spark, "period-mean-store"))

MEASUREMENT_FILE_QUALITY_SQL = r"""
WITH p AS (
  SELECT file_name, line_no, line,
         len(a) >= 2 AND length(a[1]) >= 2
           AND regexp_full_match(a[-1], '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AS ok,
         substr(a[1], 3) AS period
  FROM (SELECT file_name, line_no, line, list_filter(string_split(line, ','), lambda x: x <> '') AS a FROM measure_lines)),
q AS (SELECT p.*, prev.line AS prev_line FROM p LEFT JOIN measure_lines prev
        ON prev.file_name = p.file_name AND prev.line_no + 1 = p.line_no)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS parsed, count(*) FILTER (WHERE NOT ok) AS rejected,
       count(*) FILTER (WHERE line = prev_line) AS repeated, count(DISTINCT period) FILTER (WHERE ok) AS periods,
       min(line_no) FILTER (WHERE NOT ok) AS first_line_no_bad
FROM q GROUP BY file_name
"""
