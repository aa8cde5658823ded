"""Test incremental updates of the fact table against full rebuilds."""

import pytest

from atrium.operators import seek
from atrium.operators.frames import conform_to_schema, literal_frame
from atrium.sinks.warehouse import Transaction, Warehouse
from atrium.vehicles import fact_increment
from atrium.vehicles.fact import refresh_fact
from atrium.vehicles.fact_increment import INPUTS, update_fact
from atrium.vehicles.tables import DETAILS, FACT, PRICES
from tests.support import (
    at,
    fail_writes_to,
    count_scanned_rows,
    session_settings,
    corrupt_input_files,
    collect_sorted_tuples,
)

MONDAY, TUESDAY, WEDNESDAY = (at(f"2025-11-{day} 06:00") for day in (17, 18, 19))


def store(warehouse, table, df, mode="append"):
    cars_df = df.selectExpr("*", "'FIAT' ds_marca", "2020 nr_ano_modelo")
    with warehouse.transaction() as transaction:
        getattr(transaction, mode)(
            table,
            conform_to_schema(cars_df, table.schema, fill_missing=True).coalesce(1),
        )


def store_plates(warehouse, **models):
    store(
        warehouse,
        DETAILS,
        literal_frame(
            warehouse.spark, models.items(), "ds_placa string, ds_modelo string"
        ),
    )


def store_prices(warehouse, mode="append", **prices):
    store(
        warehouse,
        PRICES,
        literal_frame(
            warehouse.spark, prices.items(), "ds_modelo string, vl_numerico int"
        ),
        mode,
    )


def fact(warehouse):
    return collect_sorted_tuples(
        warehouse.read(FACT), "ds_placa", "vl_numerico", "dt_insercao"
    )


def test_inserts_row_once_regardless_of_plate_and_price_arrival_order(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "cars 100%"))
    assert update_fact(warehouse, MONDAY).figures == {"rebuilt": 1, "inserted": 0}
    store_plates(warehouse, A="UNO", B=" palio", NAMELESS=None)
    store_prices(warehouse, UNO=10)
    assert update_fact(warehouse, MONDAY).figures == {"rebuilt": 1, "inserted": 1}
    initial_files = set(warehouse.read(FACT).inputFiles())

    store_plates(warehouse, C="uno ", D="PALIO", UNPRICED="TIPO")
    store_prices(warehouse, PALIO=20)
    with pytest.raises(OSError, match="cannot write"), fail_writes_to(INPUTS.name):
        update_fact(warehouse, TUESDAY)
    assert fact(warehouse) == [("A", 10, MONDAY)]
    assert update_fact(warehouse, TUESDAY).figures == {"rebuilt": 0, "inserted": 3}
    assert fact(warehouse) == [
        ("A", 10, MONDAY),
        ("B", 20, TUESDAY),
        ("C", 10, TUESDAY),
        ("D", 20, TUESDAY),
    ]
    assert initial_files < set(warehouse.read(FACT).inputFiles())

    for table in (DETAILS, PRICES, FACT):
        corrupt_input_files(warehouse.read(table))
    assert update_fact(warehouse, WEDNESDAY).figures == {"rebuilt": 0, "inserted": 0}


def test_update_is_noop_after_full_refresh_and_rebuilds_after_price_correction(
    warehouse,
):
    store_plates(warehouse, A="UNO")
    store_prices(warehouse, UNO=10)
    update_fact(warehouse, MONDAY)
    store_plates(warehouse, B="UNO")
    refresh_fact(warehouse, TUESDAY)
    assert update_fact(warehouse, TUESDAY).figures == {"rebuilt": 0, "inserted": 0}
    store_prices(warehouse, "upsert", UNO=11)
    store_plates(warehouse, C="UNO")
    assert update_fact(warehouse, WEDNESDAY).figures == {"rebuilt": 1, "inserted": 3}
    assert fact(warehouse) == [
        ("A", 11, TUESDAY),
        ("B", 11, TUESDAY),
        ("C", 11, WEDNESDAY),
    ]


def test_new_price_scans_only_parquet_pages_with_matching_plates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(seek, "SMALLEST_TABLE_BYTES", 0)
    store(
        warehouse,
        DETAILS,
        spark.range(200_000).selectExpr(
            "id ds_placa", "concat('M', id % 1000) ds_modelo"
        ),
    )
    processed_dirs = fact_increment._folders(warehouse.read(DETAILS))
    store_prices(warehouse, M500=10)
    inputs = (
        fact_increment._IncrementalInput.of(
            Transaction(warehouse), table, processed_dirs
        )
        for table in (DETAILS, PRICES)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        new_rows_df = fact_increment._build_incremental_rows(*inputs, MONDAY)
        assert count_scanned_rows(new_rows_df) < 50_000 and new_rows_df.count() == 200
