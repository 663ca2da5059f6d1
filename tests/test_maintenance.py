from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, rand, sequence

from flagfall import schema
from flagfall.operators import joins
from flagfall.operators.cleaning import prepare_trips
from flagfall.plans import kpis, maintenance, maintenance_sql, quality, quality_sql
from flagfall.plans.outputs import OutputFolder
from flagfall.session import setting
from flagfall.sources.clean_table import CleanTable
from flagfall.sources.forecast_table import ForecastTable
from flagfall.sources.ledger import ProgressLog
from tests.builders import (
    make_clean_trips_df,
    get_file_mtimes,
    make_filed_forecast,
    make_df,
    make_raw_trips_df,
    make_trip,
    values,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


def get_changed_partitions(before: dict, after: dict) -> set:
    return {
        path.split("/")[0] for path, _ in before.items() ^ after.items() if "/" in path
    }


def test_cleaning_resumes_after_crash_between_write_and_progress_update(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_record = ProgressLog.record

    def crash_in_september(progress_log, step, **details):
        if step == "2019-09":
            raise ConnectionError("the cluster went away")
        original_record(progress_log, step, **details)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ProgressLog, "record", crash_in_september)
        maintenance.resume_cleaning(
            spark, awkward_dir, output_dir=str(tmp_path), months_per_step=4
        )
    out = OutputFolder(spark, str(tmp_path))
    out.clean_table.replace_months(
        make_clean_trips_df(spark, [make_trip("2019-10-20 20:00:00")]), ["2019-10"]
    )
    mtimes_before_resume = get_file_mtimes(out.clean_table.path)

    progress = maintenance.resume_cleaning(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toArrow()
    assert progress.sort_by("source_month")["run_no"].to_pylist() == [1] * 6 + [2] * 4
    assert (
        min(
            get_changed_partitions(
                mtimes_before_resume, get_file_mtimes(out.clean_table.path)
            )
        )
        == "source_month=2019-09"
    )
    assert_matches_sql(out.clean_trips(), awkward_dir, quality_sql.CLEAN_TRIPS)

    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert_same_rows(
        maintenance.resume_cleaning(spark, awkward_dir, output_dir=str(tmp_path)),
        progress,
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_resume


def test_reissues_can_arrive_out_of_order_and_rewrite_only_their_partition(
    spark, tmp_path
):
    def apply_reissue(issue_no, **overrides):
        rows = [make_trip(issue_no=issue_no, pulocationid=issue_no, **overrides)]
        maintenance.apply_reissues(
            make_raw_trips_df(spark, rows, schema.REISSUED_TRIPS_SCHEMA), out
        )

    out = OutputFolder(spark, str(tmp_path))
    out.replace_year(
        make_clean_trips_df(spark, [make_trip(), make_trip("2019-02-02 08:00:00")])
    )
    mtimes_before = get_file_mtimes(out.clean_table.path)
    apply_reissue(3)
    mtimes_after = get_file_mtimes(out.clean_table.path)
    apply_reissue(2)
    apply_reissue(3)
    apply_reissue(4, vendorid=None)
    assert get_changed_partitions(mtimes_before, mtimes_after) == {
        "source_month=2019-01"
    }
    assert get_file_mtimes(out.clean_table.path) == mtimes_after
    apply_reissue(10)
    assert values(out.clean_trips(), "source_month", "pulocationid") == [
        ("2019-01", 10),
        ("2019-02", 10),
    ]
    assert out.clean_table.issues(["2019-01", "2019-02"]) == {"2019-01": 10}


def test_reissues_are_reapplied_after_full_year_refresh(spark, awkward_dir, tmp_path):
    first_run = maintenance.replace_reissued_months(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toArrow()
    quality.clean_trips(spark, awkward_dir, output_dir=str(tmp_path))
    assert_same_rows(
        maintenance.replace_reissued_months(
            spark, awkward_dir, output_dir=str(tmp_path)
        ),
        first_run,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_only_new_trips_are_inserted(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", broadcast_limit)
    table = CleanTable(spark, str(tmp_path / "clean"))
    table.replace_months(
        make_clean_trips_df(spark, [make_trip(), make_trip("2019-03-10 02:30:00")]),
        ["2019-01", "2019-03"],
    )
    mtimes_before = get_file_mtimes(table.path)
    rows = [
        make_trip(extra=-0.0, ratecodeid=None),
        make_trip("2019-03-10 02:30:00"),
        *[make_trip(store_and_fwd_flag="n")] * 2,
    ]
    inserted_df = table.insert_new(
        prepare_trips(make_raw_trips_df(spark, rows)), "first"
    )
    assert values(inserted_df, "store_and_fwd_flag") == ["n"]
    assert table.read().count() == 3
    assert get_changed_partitions(mtimes_before, get_file_mtimes(table.path)) == {
        "source_month=2019-01"
    }


def test_late_trip_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = maintenance.merge_late_trips(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toPandas()
    second_run = maintenance.merge_late_trips(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert (first_run.late_inserted.sum(), second_run.late_inserted.sum()) == (2, 0)
    assert (
        second_run.rows_before.sum()
        == second_run.rows_after.sum()
        == first_run.rows_after.sum()
    )


def test_daily_upsert_includes_earlier_merge_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    out = OutputFolder(spark, str(tmp_path))
    out.publish("kpi_daily", kpis.kpi_daily(spark, awkward_dir))
    maintenance.merge_late_trips(spark, awkward_dir, output_dir=out.path)
    first_run_df = maintenance.upsert_daily_kpis(
        spark, awkward_dir, output_dir=out.path
    )
    assert_matches_sql(first_run_df, awkward_dir, maintenance_sql.UPSERT_DAILY_KPIS)
    second_run_df = maintenance.upsert_daily_kpis(
        spark, awkward_dir, output_dir=out.path
    )
    assert set(values(second_run_df, "row_state")) == {"kept"}
    assert_same_rows(out.report("kpi_daily"), first_run_df.drop("row_state"))


def test_upsert_ignores_late_arriving_older_forecast(spark, tmp_path):
    table = ForecastTable(spark, str(tmp_path / "forecasts"))
    newer_rows = [
        make_filed_forecast(1, "2019-12-20 09:00:00", model_a=None),
        make_filed_forecast(2, day="2020-02-01"),
    ]
    table.upsert(make_df(spark, newer_rows, **schema.FILED_FORECASTS_SCHEMA))
    mtimes_before = get_file_mtimes(table.path)
    for batch in (
        [make_filed_forecast(7, "2019-12-01 09:00:00")],
        newer_rows[:1],
        [make_filed_forecast(8, day=None)],
    ):
        table.upsert(make_df(spark, batch, **schema.FILED_FORECASTS_SCHEMA))
    assert values(table.read(), "forecast_date", "entry_id", "model_a") == [
        (date(2020, 1, 2), 1, None),
        (date(2020, 2, 1), 2, 1),
    ]
    assert get_file_mtimes(table.path) == mtimes_before


def test_updating_one_run_rewrites_only_its_bucket(spark, tmp_path):
    table = ForecastTable(spark, str(tmp_path / "forecasts"))
    forecast_rows = [make_filed_forecast(run_id, run_id=run_id) for run_id in range(40)]
    table.upsert(make_df(spark, forecast_rows, **schema.FILED_FORECASTS_SCHEMA))
    mtimes_before = get_file_mtimes(table.path)
    table.upsert(
        make_df(
            spark,
            [*forecast_rows, make_filed_forecast(99, run_id=7)],
            **schema.FILED_FORECASTS_SCHEMA,
        )
    )
    assert values(table.read(), "entry_id") == [*range(7), *range(8, 40), 99]
    assert (
        len(get_changed_partitions(mtimes_before, get_file_mtimes(table.path)))
        == 1
        < len(get_changed_partitions(mtimes_before, {}))
    )


def test_rerun_clears_month_with_no_remaining_valid_trips(spark, tmp_path):
    february_rows = [make_trip("2019-02-02 08:00:00", minutes) for minutes in (5, 6, 7)]
    original_dir = write_tables(
        tmp_path / "earlier",
        raw_trips=[make_trip(), *february_rows, make_trip("2019-03-03 08:00:00")],
    )
    updated_dir = write_tables(
        tmp_path / "later", raw_trips=[make_trip(), february_rows[0] | {"vendorid": 3}]
    )
    rerun_out = OutputFolder(spark)
    fresh_out = OutputFolder(spark)
    for data_dir, out in (
        (original_dir, rerun_out),
        (updated_dir, rerun_out),
        (updated_dir, fresh_out),
    ):
        quality.clean_and_audit(data_dir, out)
    assert rerun_out.clean_table.months() == ["2019-01"]
    assert values(spark.read.parquet(rerun_out.clean_table.path), "source_month") == [
        "2019-01"
    ]
    assert_same_rows(rerun_out.report("qa_summary"), fresh_out.report("qa_summary"))
    quality.clean_trips(spark, original_dir, output_dir=rerun_out.path)
    assert_same_rows(
        *(
            kpis.kpi_tables(spark, updated_dir, output_dir=out.path)
            for out in (rerun_out, fresh_out)
        )
    )


def write_fragmented_table(spark, path):
    """Write a table with two monthly partitions, then append three single-file batches to January."""
    table = CleanTable(spark, str(path))
    table.replace_months(
        make_clean_trips_df(spark, [make_trip(), make_trip("2019-02-02 08:00:00")]),
        ["2019-01", "2019-02"],
    )
    for minutes in (20, 30, 40):
        inserted_df = table.insert_new(
            make_clean_trips_df(spark, [make_trip(minutes=minutes)]), f"load/{minutes}"
        )
        assert len(inserted_df.inputFiles()) == 1
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, tmp_path
):
    table = write_fragmented_table(spark, tmp_path / "clean")
    expected = table.read().toArrow()
    mtimes_before = get_file_mtimes(table.path)
    version = table.changes.version(2019)
    summary_df = maintenance.compact_clean_table(table)
    assert values(
        summary_df, "source_month", "trips", "files_before", "files_after", "rewritten"
    ) == [
        ("2019-01", 4, 4, 1, True),
        ("2019-02", 1, 1, 1, False),
    ]
    assert_same_rows(table.read(), expected)
    assert get_changed_partitions(mtimes_before, get_file_mtimes(table.path)) == {
        "source_month=2019-01"
    }
    assert (table.compact(), table.changes.version(2019)) == ([], version)
    assert values(
        table.insert_new(
            make_clean_trips_df(spark, [make_trip(minutes=30)]), "load/30"
        ),
        "trip_duration",
    ) == [30]


def test_compaction_recovers_from_partial_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = write_fragmented_table(spark, tmp_path / "clean")
    original_overwrite = CleanTable._overwrite

    def crash_midway(self, df):
        original_overwrite(self, df.limit(1))
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CleanTable, "_overwrite", crash_midway)
        table.compact()
    table.insert_new(
        make_clean_trips_df(spark, [make_trip(minutes=40), make_trip(minutes=50)]),
        "next",
    )
    assert values(table.read(), "trip_duration") == [10, 10, 20, 30, 40, 50]


def test_compacted_files_are_near_target_size_with_skewed_day(spark, tmp_path):
    table = CleanTable(spark, str(tmp_path / "clean"))
    target_bytes = 100_000
    skewed_df = make_clean_trips_df(
        spark,
        [
            *(make_trip(minutes=minutes) for minutes in range(5, 12)),
            make_trip("2019-01-20 08:00:00"),
        ],
    )
    large_df = skewed_df.withColumn(
        "extra", explode(sequence(lit(1), lit(8000)))
    ).withColumn("extra", rand(1))
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1000"):
        table.replace_months(large_df, ["2019-01"])
    table.compact(target_bytes)
    assert all(
        target_bytes / 2 <= size <= 2 * target_bytes
        for size in table.files()["2019-01"].values()
    )
    assert table.read().distinct().count() == table.read().count() == 64_000
