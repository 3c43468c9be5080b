"""Test schema validation, JSON export parsing and partitioned tables."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linkledger.sources.bucket_table import BUCKETS_SETTING, BucketedTable
from linkledger.sources.day_table import DatePartitionedTable
from linkledger.sources.partitioned_table import Patch
from linkledger.sources.readers import read_table
from linkledger.sources.retention import expire_versions
from linkledger.sources.schemas import SchemaError
from linkledger.sources.session_dump import parse_session_lines
from tests.faults import InjectedFailure, stop_before_commit

MONDAY = date(2018, 11, 5)
TUESDAY = date(2018, 11, 6)


def test_rejects_source_with_missing_or_mistyped_fields(spark, tangle_dir, tmp_path):
    orders_df = read_table(spark, tangle_dir, "shop_orders", check=True)
    invalid_df = orders_df.drop("ord_status").withColumn(
        "ord_item", F.col("ord_item").withField("qty", F.lit("1"))
    )
    invalid_df.write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(
        SchemaError,
        match="ord_item.qty is string, not bigint; shop_orders.ord_status is missing",
    ):
        read_table(spark, str(tmp_path), "shop_orders", check=True)


def test_export_parsing_enforces_strict_schema(spark):
    def line(**overrides):
        return json.dumps(
            {
                "full_visitor_id": "007",
                "visit_start_time": 1,
                "session_date": "2018-11-05",
            }
            | overrides
        )

    # Synthetic input lines, most of them intentionally malformed or invalid.
    lines_by_status = {
        "blank": [None, "", " \t\r\n"],
        "malformed": [
            *(
                "text",
                "null",
                "7",
                f"[{line()}]",
                line()[:-1],
                line() + "x",
                line() * 2,
                f"{line()},{line()}",
            ),
            *(
                line() + "]",
                line().replace('"', "'"),
                line(other=float("nan")),
                line()[:-1] + ",}",
                "\xa0",
            ),
            *(
                line(other="\t").replace("\\t", "\t"),
                line(other="\t").replace("\\t", "\\q"),
            ),
        ],
        "invalid": [
            *(
                "{}",
                line(full_visitor_id=7),
                line(full_visitor_id=None),
                line().replace("full", "FULL"),
            ),
            *(line(visit_start_time=value) for value in ("1", 1.5, 2**63, True, None)),
            *(
                line(session_date=value)
                for value in ("2018-02-30", "2018-11-5", "2018-11-05 ", 20181105, None)
            ),
            *(
                line(site=1),
                line(site={}),
                line(hits="none"),
                line(hits=""),
                line(hits={}),
                line(hits=[1]),
            ),
            *(
                line(hits=[{"hit_time": "5"}]),
                line(hits=[{"hit_time": ""}]),
                line(hits=[{"app_info": []}]),
            ),
            line(site=1).replace("site", "\\" + "u0073ite"),
            line(site={"a": 1, "b": 2}).replace('"b"', '"a"'),
            line(hits=[{"app_info": {"app_name": {"a": 1, "b": 2}}}]).replace(
                '"b"', '"a"'
            ),
            line(hits=[{"custom_dimensions": [{"dim_index": 1, "dim_value": False}]}]),
        ],
        "loaded": [
            *(
                line(),
                f" {line()}\r",
                line(hits=None),
                line(hits=[None, {}]),
                line(site="año"),
                line(SITE=1),
            ),
            *(
                line(_end=[1]),
                line(_misfit="x"),
                line(other={"deep": [1e300]}),
                line(full_visitor_id=""),
            ),
        ],
    }
    cases = [
        (text, status) for status, texts in lines_by_status.items() for text in texts
    ]
    parsed = parse_session_lines(
        spark.createDataFrame(cases, "line_text STRING, expected STRING")
    ).collect()
    assert [
        (row.line_text, row.status) for row in parsed if row.status != row.expected
    ] == []
    assert all((row.session is not None) == (row.status == "loaded") for row in parsed)
    assert {row.session.site for row in parsed if row.session} == {None, "año"}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "day DATE, key INT, text STRING"
    )


@pytest.fixture
def open_table(spark, tmp_path, rows):
    def reopen():
        return DatePartitionedTable(
            spark, str(tmp_path / "table"), "day", cluster_by=["key"]
        )

    reopen().overwrite(
        rows((MONDAY, 2, "b"), (MONDAY, 1, "a"), (TUESDAY, 3, "c"), (None, 4, "d")),
        description="It's",
    )
    return reopen


def concat_sorted_texts(df):
    return "".join(sorted(row.text for row in df.collect()))


def test_read_returns_requested_partitions_in_cluster_order(open_table):
    table = open_table()
    assert [row.text for row in table.read([MONDAY]).collect()] == ["a", "b"]
    assert (
        concat_sorted_texts(table.read([None])),
        concat_sorted_texts(table.read([])),
    ) == ("d", "")


def test_overwrite_days_preserves_other_partitions(open_table, rows):
    open_table().overwrite_days(rows((MONDAY, 9, "x")), [MONDAY, TUESDAY])
    assert concat_sorted_texts(open_table().read()) == "dx"


def test_merge_moves_and_deletes_rows_idempotently(open_table, rows):
    patch = Patch(
        rows((None, 3, ""), (None, 4, "")).select("key"), rows((None, 3, "x"))
    )
    monday_files = open_table().read([MONDAY]).inputFiles()
    for _ in range(2):
        open_table().merge(patch)
        table = open_table()
        assert (
            concat_sorted_texts(table.read()),
            table.version,
            table.read([MONDAY]).inputFiles(),
        ) == ("abx", 2, monday_files)


def test_fragmented_partition_is_compacted(open_table, rows, monkeypatch):
    monkeypatch.setattr("linkledger.sources.partitioned_table.MAX_PIECES", 2)
    for text in "xy":
        open_table().append(rows((MONDAY, 9, text), (None, 9, text)))
    assert (concat_sorted_texts(open_table().read()), len(open_table().folders)) == (
        "abcdxxyy",
        3,
    )


def test_interrupted_write_leaves_table_unchanged(open_table, rows):
    with stop_before_commit(), pytest.raises(InjectedFailure):
        open_table().overwrite(rows((MONDAY, 9, "x")))
    table = open_table()
    after_retention = datetime.now(UTC) + timedelta(days=99)
    assert (
        concat_sorted_texts(table.read()),
        expire_versions(table, now=after_retention),
    ) == ("abcd", ([], []))
    table.append(rows((MONDAY, 9, "y")))
    assert expire_versions(table) == ([], [])
    removed, (orphan_dir,) = expire_versions(table, now=after_retention)
    assert removed == [] and Path(orphan_dir).exists()


def test_second_concurrent_writer_fails(open_table, rows):
    first, second = open_table(), open_table()
    first.append(rows((MONDAY, 8, "x")))
    with pytest.raises(FileExistsError):
        second.append(rows((MONDAY, 9, "y")))
    assert concat_sorted_texts(open_table().read()) == "abcdx"


def test_append_rejects_schema_mismatch(open_table, rows):
    with pytest.raises(ValueError, match="not these columns"):
        open_table().append(rows().drop("text"))


def test_catalog_table_reflects_latest_commit(spark, open_table, rows):
    def read_from_catalog():
        return spark.newSession().table("days").select(*open_table().schema.names)

    open_table().keep_name("days")
    assert (
        concat_sorted_texts(spark.table("days")),
        spark.catalog.getTable("days").description,
    ) == ("abcd", "It's")
    assert [
        column.name
        for column in spark.catalog.listColumns("days")
        if column.isPartition
    ] == ["day"]
    open_table().overwrite_days(rows((MONDAY, 9, "x")), description="New")
    assert (
        concat_sorted_texts(spark.table("days")),
        spark.catalog.getTable("days").description,
    ) == ("cdx", "New")
    assert sorted(read_from_catalog().collect(), key=repr) == sorted(
        open_table().read().collect(), key=repr
    )
    open_table().overwrite(rows((MONDAY, 9, "x")).selectExpr("day", "text AS renamed"))
    assert spark.table("days").first().renamed == "x"
    open_table().overwrite(rows())
    assert (read_from_catalog().count(), read_from_catalog().dtypes) == (
        0,
        open_table().read().dtypes,
    )


def test_rejects_catalog_name_used_by_another_table(spark, open_table):
    spark.sql("CREATE VIEW someone_elses AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="another table"):
        open_table().keep_name("someone_elses")


def test_direct_parquet_read_never_returns_overwritten_rows(spark, open_table, rows):
    open_table().overwrite(rows((MONDAY, 9, "x")))
    with pytest.raises(AnalysisException):
        spark.read.parquet(open_table().path)


def test_expiry_preserves_live_rows_recent_versions_staged_writes_and_other_runs_dirs(
    open_table, rows
):
    table = open_table()
    start = datetime.now(UTC)
    day = timedelta(days=1)
    table.overwrite(rows((MONDAY, 1, "e"), (TUESDAY, 2, "f")), at=start + day)
    staged_merge = table.stage_merge(Patch(rows().select("key"), rows((None, 3, "g"))))
    table.overwrite_days(rows((MONDAY, 1, "h")), at=start + 5 * day)
    removed, (first_write_dir,) = expire_versions(table, 2 * day, start + 7 * day)
    assert removed == []
    (monday_dir,), _ = expire_versions(table, 2 * day, start + 8 * day)
    assert (
        monday_dir.endswith(f"day={MONDAY}")
        and not Path(monday_dir).exists()
        and Path(first_write_dir).exists()
    )
    assert expire_versions(table, 2 * day, start + 999 * day) == ([], [first_write_dir])
    table.commit(staged_merge)
    assert concat_sorted_texts(open_table().read()) == "fgh"


def test_bucketed_table_prunes_buckets_and_preserves_bucket_count(
    spark, tmp_path, configure
):
    BucketedTable(spark, str(tmp_path), ["id"]).overwrite(spark.range(100))
    configure({BUCKETS_SETTING: "3"})
    matched_df = BucketedTable(spark, str(tmp_path), ["id"]).matching(spark.range(7, 8))
    assert (matched_df.collect(), len(matched_df.inputFiles())) == ([(7,)], 1)
