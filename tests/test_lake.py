import pytest
from pyspark.errors import PySparkException

from flightlake import schemas, tables
from flightlake.errors import LakeError, MissingInputError
from flightlake.operators.audits import compute_monthly_control_totals
from flightlake.sources.filesystem import Location
from flightlake.sources.lake import Lake, Table
from tests.samples import bag, get_file_mtimes, make_flight, make_df

MONTH_PARTITIONED_TABLE = Table(
    "bronze", "flights", schemas.FLIGHTS, partition_by=("month",)
)


def make_flights_for_months(spark, *months, **overrides):
    return make_df(spark, [make_flight(month=month, **overrides) for month in months])


def test_default_table_names_and_locations(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    assert lake.name(tables.FLIGHTS) == "`flights_bronze`.`flights`"
    assert lake.name(tables.DAILY) == "`flights_silver`.`flights_daily`"
    assert lake.name(tables.ENRICHED_FLIGHTS) == "`flights_gold`.`vuelos_analitica`"
    assert (
        lake.location(tables.ENRICHED_FLIGHTS).uri
        == f"file:{tmp_path}/flights/gold/vuelos_analitica"
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, lake, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1, 2))
    lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 2, 3))
    assert (
        bag(lake.read(MONTH_PARTITIONED_TABLE), "month")
        == bag(spark.table(lake.name(MONTH_PARTITIONED_TABLE)), "month")
        == {2: 1, 3: 1}
    )


def test_append_registers_partitions_in_catalog(spark, lake):
    lake.append(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1))
    lake.append(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1, 5))
    assert bag(
        lake.sql(
            "SELECT month FROM flights WHERE airline = :code", "bronze", {"code": "AA"}
        )
    ) == {1: 2, 5: 1}
    assert spark.catalog.currentDatabase() == "default"


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    lake.replace(
        MONTH_PARTITIONED_TABLE,
        make_flights_for_months(spark, 1, 2).union(
            make_flights_for_months(spark, 2, day=2)
        ),
    )
    january_mtimes = get_file_mtimes(lake.location(MONTH_PARTITIONED_TABLE) / "month=1")

    lake.upsert(
        MONTH_PARTITIONED_TABLE,
        make_flights_for_months(spark, 2, 3, airline="BB"),
        ["month", "day"],
    )

    actual = bag(lake.read(MONTH_PARTITIONED_TABLE), "month", "day", "airline")
    assert actual == {
        (1, 1, "AA"): 1,
        (2, 1, "BB"): 1,
        (2, 2, "AA"): 1,
        (3, 1, "BB"): 1,
    }
    assert (
        get_file_mtimes(lake.location(MONTH_PARTITIONED_TABLE) / "month=1")
        == january_mtimes
    )


def test_failed_partition_overwrite_preserves_existing_data(spark, lake):
    lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1))
    failing_df = spark.range(9).selectExpr(
        "1 AS month", "if(id = 8, raise_error('made-up failure'), 'BB') AS airline"
    )
    with pytest.raises(PySparkException):
        lake.replace_partitions(MONTH_PARTITIONED_TABLE, failing_df)
    assert bag(lake.read(MONTH_PARTITIONED_TABLE), "airline") == {"AA": 1}


@pytest.mark.parametrize(
    "table",
    [tables.FLIGHTS, tables.MONTHLY, tables.ENRICHED_FLIGHTS],
    ids=lambda table: table.name,
)
def test_mid_write_failure_preserves_existing_table(spark, lake, table):
    lake.replace(table, make_flights_for_months(spark, 1, 2))
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id = 8, raise_error('made-up failure'), 3) AS month"
    )
    with pytest.raises(PySparkException):
        lake.replace(table, failing_df)
    assert (
        bag(lake.read(table), "month")
        == bag(spark.table(lake.name(table)), "month")
        == {1: 1, 2: 1}
    )


def test_replace_can_read_target_table_and_archives_previous_version(spark, lake):
    lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1, 2))
    lake.replace(
        MONTH_PARTITIONED_TABLE, lake.read(MONTH_PARTITIONED_TABLE).filter("month = 2")
    )
    assert bag(lake.read(MONTH_PARTITIONED_TABLE), "month") == {2: 1}
    history_dir = lake.root / "history/bronze/flights"
    (version,) = history_dir.folder_names()
    assert bag(spark.read.parquet((history_dir / version).uri), "month") == {1: 1, 2: 1}


def test_replace_recovers_from_crash_during_directory_swap(spark, lake, monkeypatch):
    lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1))
    original_move = Location.move_to

    def failing_move(self, target):
        if target == lake.location(MONTH_PARTITIONED_TABLE):
            raise OSError("made-up failure")
        original_move(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", failing_move)
        lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 2))
    assert bag(lake.read(MONTH_PARTITIONED_TABLE), "month") == {2: 1}
    lake.append(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 3))
    assert bag(spark.table(lake.name(MONTH_PARTITIONED_TABLE)), "month") == {2: 1, 3: 1}


def test_register_preserves_schema_and_files(spark, lake, tmp_path):
    export_dir = tmp_path / "someone's export"
    make_flights_for_months(spark, 1, 1, 7, distance=100).write.partitionBy(
        "month"
    ).parquet(str(export_dir))
    original_mtimes = get_file_mtimes(export_dir)

    lake.register(MONTH_PARTITIONED_TABLE, export_dir)
    lake.register(MONTH_PARTITIONED_TABLE, export_dir)

    registered_df = spark.table(lake.name(MONTH_PARTITIONED_TABLE))
    assert dict(registered_df.dtypes) == {
        field.name: field.dataType.simpleString() for field in schemas.FLIGHTS
    }
    assert bag(compute_monthly_control_totals(registered_df)) == {
        (1, 2, 0, 200): 1,
        (7, 1, 0, 100): 1,
    }
    assert get_file_mtimes(export_dir) == original_mtimes


def test_register_does_not_drop_managed_table_with_same_name(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.database('bronze')}")
    spark.range(3).write.saveAsTable(lake.name(MONTH_PARTITIONED_TABLE))
    with pytest.raises(LakeError, match="not an external table"):
        lake.register(MONTH_PARTITIONED_TABLE)
    assert spark.table(lake.name(MONTH_PARTITIONED_TABLE)).count() == 3


def test_row_counts_exclude_other_schemas_and_temp_views(spark, lake):
    lake.replace(MONTH_PARTITIONED_TABLE, make_flights_for_months(spark, 1, 1))
    lake.replace(tables.AIRLINES, make_df(spark, [], schemas.AIRLINES))
    lake.replace(tables.ENRICHED_FLIGHTS, make_flights_for_months(spark, 1))
    spark.range(1).createOrReplaceTempView("a_view")
    assert lake.row_counts("bronze").collect() == [("airlines", 0), ("flights", 2)]


def test_read_raises_for_missing_table(lake):
    with pytest.raises(MissingInputError, match="flights"):
        lake.read(tables.FLIGHTS)
    assert lake.read_or_empty(tables.FLIGHTS).isEmpty()
