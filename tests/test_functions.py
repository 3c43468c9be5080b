"""Tests for the label, timestamp, platform, money and text helpers."""

from datetime import datetime, timezone
from decimal import Decimal

from linkledger.functions.clock import to_site_time, to_micros, to_utc_candidates
from linkledger.functions.labels import with_target_columns
from linkledger.functions.money import cents, subtract_money
from linkledger.functions.platforms import platform_columns
from linkledger.functions.text import normalize_code, to_sql_literals
from linkledger.settings import PINNED_SETTINGS, SITE_ZONES


def test_labels_are_split_on_first_equals_sign(spark):
    expected = {
        "HOME_L1=12": ("L1", "12", 12),
        "HOME_L2=+08": ("L2", "+08", 8),
        "HOME_L1= 8\t": ("L1", " 8\t", 8),
        "HOME_L1=8\xa0": ("L1", "8\xa0", None),
        "HOME_L3=1.5": ("L3", "1.5", None),
        "HOME_L3=0x1F": ("L3", "0x1F", None),
        "HOME_L3=-9223372036854775808": ("L3", "-9223372036854775808", -(2**63)),
        "HOME_L3=9223372036854775808": ("L3", "9223372036854775808", None),
        "HOME_L1=": ("L1", "", None),
        "DEAL_ID=MLA345": ("DEAL", "345", 345),
        "DEAL=MLB77": ("DEAL", "77", 77),
        "DEAL_ID=12": ("DEAL", "", None),
        "DEALS=MLA3": ("LS", "MLA3", None),
        "DEAL_ID=MLA5&HOME_L1=3": ("LD", "MLA5&HOME_L1=3", None),
        "=_L1=4": ("L=", "_L1=4", None),
        "L🛒=4": ("L🛒", "4", 4),
        "A=DEAL": (None, None, None),
        "DEAL": (None, None, None),
        "home_l1=3": (None, None, None),
        None: (None, None, None),
    }
    parsed_df = with_target_columns(
        spark.createDataFrame([(label,) for label in expected], "event_label STRING")
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_site_time_handles_dst_and_invalid_timestamps(spark):
    def to_epoch(*parts):
        return int(datetime(*parts, tzinfo=timezone.utc).timestamp())

    expected = {
        ("MLA", to_epoch(2018, 12, 1, 12), 7): datetime(2018, 12, 1, 9, 0, 0, 7000),
        ("MCO", to_epoch(2018, 12, 1, 12), 0): datetime(2018, 12, 1, 7),
        ("MLB", to_epoch(2018, 11, 4, 3), -1): datetime(
            2018, 11, 3, 23, 59, 59, 999000
        ),
        ("MLB", to_epoch(2018, 11, 4, 3), 0): datetime(2018, 11, 4, 1),
        ("MLM", to_epoch(2018, 10, 28, 6), 0): datetime(2018, 10, 28, 1),
        ("MLM", to_epoch(2018, 10, 28, 7), 0): datetime(2018, 10, 28, 1),
        ("MLU", to_epoch(2018, 12, 1, 12), 0): None,
        ("MLA", to_epoch(2018, 12, 1, 12), None): None,
        ("MLA", 2**62, 0): None,
    }
    df = spark.createDataFrame(
        list(expected), "site STRING, start BIGINT, millis BIGINT"
    )
    result_df = df.withColumn(
        "time", to_site_time("start", "millis", "site", SITE_ZONES)
    )
    assert {row[:3]: row.time for row in result_df.collect()} == expected


def test_local_time_conversion_ignores_session_time_zone(spark):
    df = spark.sql(
        "SELECT 'MLB' AS site, TIMESTAMP_NTZ '2018-11-04 01:00:00.000001' AS time"
    )
    converted = df.select(
        to_utc_candidates("time", "site", SITE_ZONES), to_micros("time")
    ).first()
    assert tuple(converted) == (
        [datetime(2018, 11, 4, 3, 0, 0, 1)],
        1_541_293_200_000_001,
    )


def test_platform_detection_prefers_app_over_device(spark):
    cases = [
        ("Shop iOS", [(1, "desktop"), (1, "mobile")], "iOS", False),
        ("Shop Android", None, "Android", False),
        (
            "Other app",
            [(2, "mobile"), None, (1, "forced_desktop")],
            "Web Desktop",
            False,
        ),
        (None, [(None, "tablet"), (1, "mobile")], "Web Mobile", False),
        (None, [(1, "Mobile")], None, False),
        (None, [(2, "mobile")], None, False),
        (None, None, None, False),
        (None, [(1, "mobile"), (1, "mobile")], None, True),
    ]
    schema = (
        "app STRING, dimensions ARRAY<STRUCT<dim_index: BIGINT, dim_value: STRING>>"
    )
    hits_df = spark.createDataFrame([case[:2] for case in cases], schema)
    assert hits_df.select(
        *platform_columns("app", "dimensions", PINNED_SETTINGS)
    ).collect() == [case[2:] for case in cases]


def test_money_rounds_half_away_from_zero_and_preserves_scale(spark):
    df = spark.range(1).select(
        cents("1.005"),
        cents("-1.005"),
        cents("1.0049"),
        subtract_money("10.01", "0.02"),
    )
    assert list(df.first()) == [
        Decimal(amount) for amount in ("1.01", "-1.01", "1.00", "9.99")
    ]


def test_normalize_code_trims_all_surrounding_whitespace(spark):
    codes_df = spark.createDataFrame(
        [(" mla",), ("\tMLB\xa0",), ("m x\n",), (None,)], "code STRING"
    )
    assert [code for (code,) in codes_df.select(normalize_code("code")).collect()] == [
        "MLA",
        "MLB",
        "M X",
        None,
    ]


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "back\\slash\\", "%_\\%", "", "línea\nnueva", "${spark.app.name}"]
    assert list(spark.sql(f"SELECT {to_sql_literals(*texts)}").first()) == texts
