import pytest

from flagfall.operators import audit, cleaning
from flagfall.operators.rules import STANDARD_RULE_SET, STRICT_RULE_SET
from flagfall.plans import quality
from flagfall.plans.outputs import OutputFolder
from tests.builders import (
    INF,
    NAN,
    make_clean_trips_df,
    make_raw_trips_df,
    make_trip,
    values,
)
from tests.compare import assert_same_rows

# Rule name -> list of (row, passes the standard rule, passes the strict rule).
BOUNDARY_CASES = {
    "qa_dropoff_after_pickup": [
        (make_trip(minutes=1 / 60), True, True),
        (make_trip(minutes=0), False, False),
    ],
    "qa_timedate": [
        (make_trip("2019-01-01 00:00:00"), True, True),
        (make_trip("2019-01-31 23:59:59.999999"), True, True),
        (make_trip("2019-02-01 00:00:00", filed="2019-01"), False, False),
        (make_trip("2018-01-15 00:00:00", filed="2019-01"), False, False),
        (make_trip(source_file="no month"), False, False),
    ],
    "qa_duration": [
        (make_trip(minutes=299.99), True, True),
        (make_trip(minutes=300), True, False),
        (make_trip(minutes=599.99), True, False),
        (make_trip(minutes=600), False, False),
        (make_trip(tpep_dropoff_datetime=None), False, False),
    ],
    "qa_distance": [
        (make_trip(trip_distance=0.0), True, False),
        (make_trip(trip_distance=0.0, total_amount=0.0), False, False),
        (make_trip(total_amount=None), True, True),
        (make_trip(trip_distance=NAN), False, False),
        (make_trip(trip_distance=INF), False, False),
    ],
    "qa_speed": [
        (make_trip(minutes=60, trip_distance=30.0), True, True),
        (make_trip(minutes=60, trip_distance=70.0), True, False),
        (make_trip(minutes=60, trip_distance=70.25), False, False),
        (make_trip(minutes=0), True, False),
        (make_trip(trip_distance=None), True, False),
        (make_trip(minutes=-10, trip_distance=-2.0), True, True),
    ],
    "qa_payment_type": [
        (make_trip(payment_type=0), True, True),
        (make_trip(payment_type=5), False, True),
        (make_trip(payment_type=7), False, False),
    ],
    "qa_total_amount": [
        (make_trip(total_amount=0.0), False, False),
        (make_trip(total_amount=300.0), True, False),
        (make_trip(total_amount=999.99), True, False),
        (make_trip(total_amount=1000.0), False, False),
    ],
    "qa_tip_amount": [
        (make_trip(tip_amount=9.0), True, True),
        (make_trip(tip_amount=12.0), True, False),
        (make_trip(tip_amount=12.01), False, False),
        (make_trip(total_amount=NAN), False, True),
    ],
    "qa_non_neg_amount": [
        (make_trip(fare_amount=0.0), True, False),
        (make_trip(tip_amount=-1.0), True, False),
        (make_trip(airport_fee=-INF), True, True),
        (make_trip(mta_tax=None), False, False),
        (make_trip(congestion_surcharge=-2.5), False, False),
    ],
    "qa_locationid": [
        (make_trip(pulocationid=263, dolocationid=265), True, True),
        (make_trip(pulocationid=264), False, False),
        (make_trip(dolocationid=266), False, False),
    ],
    "qa_ratecodeid": [
        (make_trip(ratecodeid=None), True, True),
        (make_trip(ratecodeid=0), False, False),
    ],
    "qa_vendorid": [
        (make_trip(vendorid=7), True, True),
        (make_trip(vendorid=4), False, False),
    ],
    "qa_passenger_count": [
        (make_trip(passenger_count=0), True, False),
        (make_trip(passenger_count=9), True, False),
        (make_trip(passenger_count=10), False, False),
        (make_trip(passenger_count=None), True, True),
    ],
}


@pytest.mark.parametrize("rule", STANDARD_RULE_SET.names)
def test_rule_boundaries(spark, rule):
    rows, standard, strict = zip(*BOUNDARY_CASES[rule])
    for rules, expected in ((STANDARD_RULE_SET, standard), (STRICT_RULE_SET, strict)):
        flagged_df = cleaning.flag_trips(
            cleaning.prepare_trips(make_raw_trips_df(spark, rows), rules), rules
        )
        assert tuple(row[rule] for row in flagged_df.collect()) == expected


def test_source_month_requires_exact_filename_suffix(spark):
    file_names = [
        "a_2019-03.parquet",
        "a_2019-03.parquet\n",
        "a_2019-03.PARQUET",
        "a_2019-00.parquet",
        "a-2019-03.parquet",
    ]
    raw_df = make_raw_trips_df(
        spark, [make_trip(source_file=name) for name in file_names]
    )
    assert [row.source_month for row in raw_df.collect()] == [
        "2019-03",
        None,
        None,
        None,
        None,
    ]
    assert (
        values(cleaning.with_source_month(raw_df, ["2019-03"]), "source_file")
        == file_names[:1]
    )
    with pytest.raises(ValueError, match="yyyy-MM"):
        cleaning.with_source_month(raw_df, ["2019-3"])


def test_durations_ignore_daylight_saving(spark):
    rows = [
        make_trip("2019-03-10 01:50:00", 80),
        make_trip("2019-03-10 02:30:00", 40),
        make_trip("2019-11-03 00:50:00", 90),
    ]
    assert values(
        cleaning.prepare_trips(make_raw_trips_df(spark, rows)), "trip_duration"
    ) == [40, 80, 90]


def test_dedup_runs_after_filling_defaults_and_compares_strings_exactly(spark):
    rows = [
        make_trip(),
        make_trip(passenger_count=None),
        make_trip(store_and_fwd_flag=None),
        make_trip(store_and_fwd_flag="N "),
    ]
    assert values(make_clean_trips_df(spark, rows), "store_and_fwd_flag") == ["N", "N "]


def test_cleaning_is_idempotent(spark, small_dir):
    clean_df = quality.clean_trips(spark, small_dir)
    assert_same_rows(
        cleaning.clean_trips(clean_df.union(clean_df).repartition(5)), clean_df
    )


def test_rule_set_supports_overriding_and_adding_rules(spark):
    rules = STANDARD_RULE_SET.amended(
        qa_vendorid="vendorid = 9", qa_tolls="tolls_amount < 5"
    )
    raw_df = make_raw_trips_df(
        spark,
        [make_trip(), make_trip(vendorid=9), make_trip(vendorid=9, tolls_amount=6.0)],
    )
    assert values(cleaning.clean_trips(raw_df, rules), "vendorid", "tolls_amount") == [
        (9, 0)
    ]
    assert values(
        audit.dropped_trips(cleaning.prepare_trips(raw_df), rules), "reason"
    ) == ["qa_tolls", "qa_vendorid"]


def test_percentages_round_half_to_even(spark):
    rows = [
        make_trip(vendorid=3),
        *[make_trip(payment_type=9)] * 3,
        *[make_trip()] * 796,
    ]
    report = audit.qa_summary(
        cleaning.prepare_trips(make_raw_trips_df(spark, rows))
    ).first()
    assert (report.qa_vendorid_fail_pct, report.qa_payment_type_fail_pct) == (
        0.12,
        0.38,
    )
    assert (report.total_dropped_count, report.total_dropped_pct) == (799, 99.88)


def test_audit_from_stored_table_matches_direct_audit(spark, awkward_dir):
    out = OutputFolder(spark)
    quality.clean_and_audit(awkward_dir, out)
    assert_same_rows(out.report("qa_summary"), quality.qa_summary(spark, awkward_dir))


def test_rerun_overwrites_its_partitions_and_preserves_other_years(
    spark, awkward_dir, tmp_path
):
    next_year = quality.clean_trips(spark, awkward_dir, 2020, str(tmp_path)).toArrow()
    first_run = quality.clean_trips(spark, awkward_dir, 2019, str(tmp_path)).toArrow()
    assert_same_rows(
        quality.clean_trips(spark, awkward_dir, 2019, str(tmp_path)), first_run
    )
    assert_same_rows(OutputFolder(spark, str(tmp_path), 2020).clean_trips(), next_year)
    assert not (tmp_path / "clean_trips" / "source_month=2019-04").exists()


def test_strict_audit_filters_to_requested_months(spark, awkward_dir):
    months = ["2019-04", "2020-01"]
    assert (
        values(quality.strict_qa_summary(spark, awkward_dir, months), "month") == months
    )
