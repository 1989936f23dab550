"""Incremental runs: each file merged once, whenever it lands and however often a run is repeated."""

from datetime import datetime, timezone

import pytest

from linewise.operators.aggregates import mean_partials
from linewise.operators.incremental import apply_day, current_summary, current_version, merged_files, stored_rejects
from linewise.plans import forum as FO
from linewise.plans import log_store, word_store
from linewise.plans import measurements as M
from linewise.plans import text as T
from linewise.session import fresh_folder
from linewise.sources.measurements import measurements
from tests.compare import assert_same_rows

STORES = {
    "words": (T.word_count, T.merge_word_counts, T.word_count, "a b a"),
    "periods": (lambda x: mean_partials(measurements(x), "period", "value"), M.merge_period_partials, lambda x: mean_partials(measurements(x), "period", "value"), "01012015,1.0,2.5"),
}


def landed(spark, rows, line):
    return spark.createDataFrame(
        [(name, datetime(2024, 1, day, 23, 30, tzinfo=timezone.utc), line) for name, day in rows], "file_name string, landed_at timestamp, line string"
    )


@pytest.mark.parametrize("kind", STORES)
def test_late_files_and_days_out_of_order(spark, kind):
    summarize, merge, whole, line = STORES[kind]
    store = fresh_folder(spark, f"test-{kind}")
    first = landed(spark, [("f1", 1), ("f3", 3)], line)
    assert apply_day(spark, first, store, "2024-01-01", summarize, merge)
    assert apply_day(spark, first, store, "2024-01-03", summarize, merge)
    assert not apply_day(spark, first, store, "2024-01-01", summarize, merge)
    # f1b lands on a day that is done, and day 2 is run after day 3.
    later = landed(spark, [("f1", 1), ("f1b", 1), ("f2", 2), ("f3", 3)], line)
    assert apply_day(spark, later, store, "2024-01-01", summarize, merge)
    assert apply_day(spark, later, store, "2024-01-02", summarize, merge)
    assert_same_rows(current_summary(spark, store).toPandas(), whole(later).toPandas())
    assert sorted(r[0] for r in merged_files(spark, store).collect()) == ["f1", "f1b", "f2", "f3"]


@pytest.mark.parametrize("kind", STORES)
def test_a_run_that_stops_before_publishing_changes_nothing(spark, kind):
    summarize, merge, whole, line = STORES[kind]
    store = fresh_folder(spark, f"test-{kind}")
    lines = landed(spark, [("f1", 1), ("f2", 2)], line)
    apply_day(spark, lines, store, "2024-01-01", summarize, merge)
    before = current_version(spark, store)

    def stops(old, new):
        new.write.parquet(fresh_folder(spark, "half-written"))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        apply_day(spark, lines, store, "2024-01-02", summarize, stops)
    assert current_version(spark, store) == before
    apply_day(spark, lines, store, "2024-01-02", summarize, merge)
    assert_same_rows(current_summary(spark, store).toPandas(), whole(lines).toPandas())


def test_period_mean_store_equals_merged_mean(spark, odd):
    store = fresh_folder(spark, "test-period-store")
    got = M.period_mean_incremental_at(spark, odd, store).toPandas()
    assert_same_rows(got, M.period_mean_merged_at(spark, odd).toPandas())
    assert stored_rejects(spark, store).count() == M.measurement_rejects_at(spark, odd).count()


def test_empty_tables_give_empty_results(spark, odd):
    lines = spark.read.parquet(f"{odd}/text_lines.parquet").limit(0)
    log = spark.read.parquet(f"{odd}/access_lines.parquet").limit(0)
    stores = [fresh_folder(spark, "test-empty") for _ in range(5)]
    results = [
        T.word_count_incremental(spark, lines, stores[0]),
        M.period_mean_incremental(spark, lines, stores[1]),
        FO.merge_user_dumps(spark, lines, stores[2]),
        log_store.load_received_days(spark, log, stores[3]),
        word_store.word_count_by_day(spark, lines, stores[4]),
    ]
    assert [r.count() for r in results] == [0] * 5
    assert results[0].columns == ["word", "cnt"] and results[3].columns[0] == "day"


def received(spark, rows):
    """Log lines made up for the test: (file, offset, receipt day, request day, client)."""
    return spark.createDataFrame(
        [("h", f, o, datetime(2024, 1, d, 12, tzinfo=timezone.utc), f"0.5 {c} HIT [{r:02}/Jan/2024:10:00:00 +0700] /p 10" if r else "junk") for f, o, d, r, c in rows],
        "host string, file_name string, byte_offset bigint, received_at timestamp, line string")


def test_log_lines_are_stored_once_and_late_ones_correct_their_day(spark):
    store = fresh_folder(spark, "test-log-store")
    first = [("f1", 0, 1, 1, "a"), ("f1", 9, 1, 1, "b"), ("f1", 9, 1, 1, "b"), ("f1", 20, 1, 0, "")]
    # A copy of a stored line, a copy of a stored reject, and a late line of a client known on its day.
    second = [("f1", 0, 2, 1, "a"), ("f1", 20, 2, 0, ""), ("f1", 30, 2, 1, "a"), ("f2", 0, 2, 2, "a")]
    log_store.load_received_days(spark, received(spark, first), store)
    before = log_store.daily_traffic(spark, store).collect()
    assert [(r["requests"], r["bytes"], r["clients"]) for r in before] == [(2, 20, 2)]
    for _ in range(2):
        days = log_store.load_received_days(spark, received(spark, first + second), store).orderBy("day").collect()
        assert [(str(r["day"]), r["requests"], r["clients"]) for r in days] == [("2024-01-01", 3, 2), ("2024-01-02", 1, 1)]
    assert log_store.stored_records(spark, store).count() == 4 and log_store.stored_rejects(spark, store).count() == 1
    at_once = log_store.load_received_days(spark, received(spark, [(f, o, 5, r, c) for f, o, _, r, c in first + second]), fresh_folder(spark, "test-log-store"))
    assert_same_rows(at_once.toPandas(), log_store.daily_traffic(spark, store).toPandas())


@pytest.mark.parametrize("last", ["files", "clients", "days"])
def test_a_stopped_log_run_loses_and_repeats_nothing(spark, monkeypatch, last):
    store, lines = fresh_folder(spark, "test-log-store"), received(spark, [("f1", 0, 1, 1, "a"), ("f1", 9, 2, 1, "b")])
    log_store.load_received_day(spark, lines, store, "2024-01-01")
    write = log_store.add_rows

    def stops(rows, where, name, *args, **options):
        write(rows, where, name, *args, **options)
        if name == last:
            raise RuntimeError("stopped")

    monkeypatch.setattr(log_store, "add_rows", stops)
    with pytest.raises(RuntimeError):
        log_store.load_received_day(spark, lines, store, "2024-01-02")
    assert [r["requests"] for r in log_store.daily_traffic(spark, store).collect()] == [1]
    monkeypatch.setattr(log_store, "add_rows", write)
    assert [r["requests"] for r in log_store.load_received_days(spark, lines, store).collect()] == [2]


def test_a_late_file_enters_its_day_and_all_later_versions(spark):
    store = fresh_folder(spark, "test-word-versions")
    word_store.word_count_by_day(spark, landed(spark, [("f1", 1), ("f2", 2), ("f4", 4)], "a b a"), store)
    everything = landed(spark, [("f1", 1), ("f2", 2), ("late", 2), ("f4", 4)], "a b a")
    for _ in range(2):
        versions = word_store.word_count_by_day(spark, everything, store).where("word = 'a'").orderBy("day").collect()
        assert [(r["day"].day, r["cnt"]) for r in versions] == [(1, 2), (2, 6), (4, 8)]
    assert {r["word"]: r["cnt"] for r in word_store.word_counts_on(spark, store, "2024-01-03").collect()} == {"a": 6, "b": 3}
