import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flagfall import cli
from flagfall.errors import MissingInputError
from flagfall.plans import (
    analyses,
    analyses_sql,
    anomalies_sql,
    charts_sql,
    forecasts_sql,
    quality_sql,
    scoring,
    yearly,
)
from flagfall.plans.inputs import StoredTrips
from flagfall.plans.outputs import OutputFolder
from flagfall.plans.yearly_sql import REFRESHED_REPORTS, REFRESHED_TRIPS
from tests.builders import (
    get_file_mtimes,
    make_late_trip,
    make_trip,
    values,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


def split_into_monthly_files(data_dir, target_dir, month_pattern):
    """Split the raw trips table into one Parquet file per source_file matching the month_pattern regex."""
    raw = pq.read_table(f"{data_dir}/raw_trips.parquet")
    target_dir.mkdir(exist_ok=True)
    for name in (
        raw["source_file"]
        .filter(pc.match_substring_regex(raw["source_file"], month_pattern))
        .unique()
        .to_pylist()
    ):
        pq.write_table(
            raw.filter(pc.equal(raw["source_file"], name)).drop_columns("source_file"),
            target_dir / name,
        )


def test_resumed_yearly_run_produces_same_outputs_and_rerun_is_noop(
    spark, small_dir, tmp_path
):
    manifest_df = yearly.full_year_run(spark, small_dir, output_dir=str(tmp_path))
    assert values(manifest_df.groupBy("run_no", "stage").count()) == [
        (1, "aggregate", 8),
        (1, "clean", 2),
        (2, "anomalies", 1),
        (2, "forecast", 2),
        (2, "score", 2),
    ]
    out = OutputFolder(spark, str(tmp_path))
    counts = dict(values(manifest_df, "output_name", "row_count"))
    assert (
        counts["clean_trips"],
        counts["demand_forecast"],
        counts["model_scorecard"],
    ) == (out.clean_trips().count(), 60, 3)
    assert_matches_sql(out.report("qa_summary"), small_dir, quality_sql.QA_SUMMARY)
    assert_matches_sql(
        out.report("anomaly_report"), small_dir, anomalies_sql.ANOMALY_REPORT
    )
    assert_matches_sql(
        out.report("forecast_history"), small_dir, forecasts_sql.FORECAST_HISTORY
    )
    assert_same_rows(
        out.report("model_scorecard"), scoring.model_scorecard(spark, small_dir)
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert yearly.run_year(spark, 2019, small_dir, str(tmp_path)) == []
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


@pytest.mark.parametrize("stage", ["aggregate", "anomalies", "forecast", "score"])
def test_stage_error_includes_missing_input_path(spark, small_dir, tmp_path, stage):
    with pytest.raises(MissingInputError, match=str(tmp_path)):
        yearly.STAGES[stage].run(small_dir, OutputFolder(spark, str(tmp_path)))


def test_cli_processes_monthly_files_and_reruns_only_failed_stage(
    spark, small_dir, tmp_path, capsys
):
    input_dir = tmp_path / "raw"
    out = OutputFolder(spark, str(tmp_path / "out"))
    io_args = ["--input", str(input_dir), "--output", out.path]
    split_into_monthly_files(small_dir, input_dir, "2019|2020-01")
    with pytest.raises(SystemExit, match="1"):
        cli.main(["year", *io_args])
    assert "no trip file for 2020-02" in capsys.readouterr().err

    split_into_monthly_files(small_dir, input_dir, "2020-02")
    cli.main(["year", *io_args])
    assert capsys.readouterr().out == "Ran score.\n"
    assert_matches_sql(out.clean_trips(), small_dir, quality_sql.CLEAN_TRIPS)

    shutil.copy(f"{small_dir}/zone_lookup.parquet", input_dir)
    cli.main(["charts", *io_args])
    assert_matches_sql(out.report("top_zones"), small_dir, charts_sql.TOP_ZONES)
    cli.main(["overlay", "--output", out.path])
    assert_same_rows(
        out.report("forecast_overlay"), scoring.forecast_overlay(spark, small_dir)
    )
    cli.main(["forecast", "--output", out.path, "--horizon", "5"])
    cli.main(["anomalies", "--output", out.path, "--threshold", "100"])
    assert (
        out.report("demand_forecast").count(),
        out.report("anomaly_report").count(),
    ) == (5, 0)


def test_cli_runs_explore_and_maintenance_commands(
    spark, awkward_dir, tmp_path, capsys
):
    out = OutputFolder(spark, str(tmp_path))
    io_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    cli.main(["explore", *io_args, "--months", "2019-04"])
    assert "cabs_2019-04.parquet" in capsys.readouterr().out
    assert values(out.report("strict_qa_summary"), "month") == ["2019-04"]

    cli.main(["resume-cleaning", *io_args, "--months-per-step", "12"])
    cli.main(["reissues", *io_args])
    cli.main(["late-trips", *io_args])
    assert out.clean_table.issues(["2019-01"]) == {"2019-01": 3}
    assert sum(values(out.report("kpi_daily"), "trips")) == out.clean_trips().count()


def assert_refreshed(out, data_dir):
    assert_matches_sql(out.clean_trips(), data_dir, REFRESHED_TRIPS)
    for name, sql in REFRESHED_REPORTS.items():
        assert_matches_sql(out.report(name), data_dir, sql)
    stored_trips = StoredTrips(out.clean_table.path, data_dir)
    assert_same_rows(
        out.report("forecast_by_model"),
        scoring.forecast_by_model(out.spark, stored_trips),
    )


@pytest.mark.parametrize(
    "commands",
    [("reissues", "late-trips"), ("late-trips", "reissues")],
    ids=" then ".join,
)
def test_reports_refresh_after_reissues_and_late_trips_in_either_order(
    spark, tmp_path, commands
):
    corrected, withdrawn, resent = (
        make_trip(f"2019-12-{day} 08:00:00") for day in (10, 11, 12)
    )
    holdout_trips = [make_trip("2020-01-01 08:00:00"), make_trip("2020-02-01 08:00:00")]
    input_dir = write_tables(
        tmp_path / "data",
        raw_trips=[
            make_trip("2019-11-28 08:00:00"),
            corrected,
            withdrawn,
            resent,
            *holdout_trips,
        ],
        reissued_trips=[
            corrected | {"issue_no": 2, "total_amount": 20.0},
            withdrawn | {"issue_no": 2, "vendorid": 3},
        ],
        late_trips=[
            make_late_trip(resent),
            make_late_trip(make_trip("2019-12-31 08:00:00")),
        ],
    )
    out = OutputFolder(spark)
    cli.main(["year", "--input", input_dir, "--output", out.path])
    november_mtimes = get_file_mtimes(f"{out.clean_table.path}/source_month=2019-11")
    for command in commands:
        cli.main([command, "--input", input_dir, "--output", out.path])
    if commands[-1] == "late-trips":
        assert_matches_sql(
            out.report("kpi_daily"), input_dir, REFRESHED_REPORTS["kpi_daily"]
        )
    assert yearly.run_year(
        spark, 2019, input_dir, out.path, stop_after="aggregate"
    ) == ["clean", "aggregate"]
    assert yearly.run_year(spark, 2019, input_dir, out.path) == [
        "anomalies",
        "forecast",
        "score",
    ]

    daily_revenue = values(out.report("kpi_daily"), "date", "total_money")
    assert [(date.day, revenue) for date, revenue in daily_revenue] == [
        (28, 12),
        (10, 20),
        (12, 12),
        (31, 12),
    ]
    assert (
        get_file_mtimes(f"{out.clean_table.path}/source_month=2019-11")
        == november_mtimes
    )
    assert_refreshed(out, input_dir)


def test_published_chart_data_refreshes_after_late_trips(spark, small_dir, tmp_path):
    raw = [
        make_trip(f"{day} 08:00:00")
        for day in ("2019-12-10", "2020-01-01", "2020-02-01")
    ]
    input_dir = write_tables(
        tmp_path / "data",
        raw_trips=raw,
        late_trips=[make_late_trip(make_trip("2019-12-11 08:00:00"))],
    )
    shutil.copy(f"{small_dir}/zone_lookup.parquet", input_dir)
    out = OutputFolder(spark)
    for command in ("year", "charts", "late-trips"):
        cli.main([command, "--input", input_dir, "--output", out.path])
    assert values(out.report("top_zones"), "trips") == [1, 1]
    assert yearly.run_year(spark, 2019, input_dir, out.path) == [
        *yearly.STAGES,
        "charts",
    ]
    assert values(out.report("top_zones"), "trips") == [2, 2]
    assert yearly.run_year(spark, 2019, input_dir, out.path) == []


def test_refresh_matches_sql_and_is_idempotent(spark, data_dir):
    out = OutputFolder(spark)
    first_result = yearly.refresh_year_reports(
        spark, data_dir, output_dir=out.path
    ).toArrow()
    assert_refreshed(out, data_dir)
    report_mtimes = get_file_mtimes(f"{out.path}/reports")
    table_files = out.clean_table.files()
    assert_same_rows(
        yearly.refresh_year_reports(spark, data_dir, output_dir=out.path), first_result
    )
    assert (get_file_mtimes(f"{out.path}/reports"), out.clean_table.files()) == (
        report_mtimes,
        table_files,
    )


def test_analyses_include_late_trips_and_do_not_require_raw_trips(
    spark, small_dir, tmp_path
):
    out = OutputFolder(spark)
    with pytest.raises(MissingInputError, match="no clean trips of 2019"):
        analyses.publish_analyses(StoredTrips(out.clean_table.path, small_dir), out)
    result = analyses.analyse_stored_trips(
        spark, small_dir, output_dir=out.path
    ).toArrow()
    keys = list(zip(result["output_name"].to_pylist(), result["row_key"].to_pylist()))
    assert (
        len(set(keys))
        == len(keys)
        == sum(out.report(name).count() for name in analyses.ANALYSES)
    )
    assert ("zone_concentration", "pickup|2019-03") in keys

    table_files = out.clean_table.files()
    shutil.copy(f"{small_dir}/zone_lookup.parquet", tmp_path)
    cli.main(["analyse", "--input", str(tmp_path), "--output", out.path])
    assert out.clean_table.files() == table_files
    for name, sql in analyses_sql.QUERIES_WITH_LATE_TRIPS.items():
        assert_matches_sql(out.report(name), small_dir, sql)
