import dataclasses
import json
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql.functions import col, lit, raise_error, struct, when

from atrium.operators.frames import literal_frame
from atrium.sinks.json_export import JsonExports
from atrium.sinks.json_payloads import JsonPayloads
from atrium.stores import publishing
from atrium.stores.estate import Estate
from atrium.stores.payloads import mall_payload
from atrium.stores.user_sql import run_report
from tests.support import at, session_settings, collect_sorted_tuples

NOW = at("2025-11-17 08:00")


@pytest.fixture
def estate(spark, awkward_dir) -> Estate:
    return Estate.read(spark, awkward_dir)


def test_rejects_unlisted_malls(warehouse, estate):
    with pytest.raises(ValueError, match="not listed"):
        publishing.publish_store_report(warehouse, estate, NOW, 1, ["AA", "ZZ"])
    with pytest.raises(ValueError, match="not listed"):
        run_report(estate, "SELECT 1", ["AA' OR '1'='1"])


def test_failed_mall_is_reported_without_affecting_other_malls(warehouse, estate):
    publishing.publish_store_report(warehouse, estate, NOW, 1, ["AA"])
    baseline_rows = collect_sorted_tuples(warehouse.read(publishing.REPORT_TABLE))

    amount = when(col("id_shopping") == "BB", raise_error("bad block")).otherwise(
        col("vl_valor")
    )
    corrupt_tables = dataclasses.replace(
        estate, ledger=estate.ledger.withColumn("vl_valor", amount)
    )
    report = publishing.publish_store_report(
        warehouse, corrupt_tables, NOW, 1, ["AA", "BB"]
    )
    assert list(report.failures) == ["BB"]
    assert (
        collect_sorted_tuples(warehouse.read(publishing.REPORT_TABLE)) == baseline_rows
    )
    assert collect_sorted_tuples(report.breakdown(), "shopping", "n_rows") == [
        ("AA", len(baseline_rows)),
        ("BB", 0),
    ]


def test_exports_are_versioned_and_failed_export_is_never_latest(spark, tmp_path: Path):
    exports = JsonExports(
        spark, str(tmp_path), organization_id=42, schema_name="stores"
    )
    df = literal_frame(
        spark, [("Café", None), (None, 1)], "lojista string, abl decimal(25,2)"
    ).coalesce(1)
    first = exports.publish(df, NOW)
    second = exports.publish(df.filter("abl > 0"), at("2025-11-18"))
    with pytest.raises(Exception, match="disk full"):
        exports.publish(
            df.withColumn("lojista", raise_error("disk full")), at("2025-11-19")
        )

    assert exports.versions() == [first.version, second.version]
    assert collect_sorted_tuples(exports.latest().items) == [(None, 1.0)]
    assert exports.read(first.version).items.count() == 2
    header = json.loads((tmp_path / first.version / "header.json").read_text("utf-8"))
    assert header["organizationId"] == 42
    assert header["schema"]["fields"] == [
        {"name": "lojista", "type": "string"},
        {"name": "abl", "type": "float"},
    ]
    (items_file,) = (tmp_path / header["items"]["path"]).glob("*.json")
    assert (
        items_file.read_text("utf-8")
        == '{"lojista":"Café","abl":null}\n{"lojista":null,"abl":1.0}\n'
    )


def test_parameter_values_are_bound_as_literals(estate):
    # The SQL injection attempt is synthetic test input.
    injection = "'; DROP TABLE malls; -- {store_units} ${x}"
    sql = "SELECT :note AS note, '{literal}' AS braces, ds_sigla FROM malls WHERE array_contains(:malls, ds_sigla);"
    assert collect_sorted_tuples(
        run_report(estate, sql, ["O'"], {"note": injection})
    ) == [(injection, "{literal}", "O'")]


def test_report_is_filtered_to_selected_malls(estate):
    sql = "SELECT DISTINCT id_shopping FROM IDENTIFIER(:table) -- no filter of its own"
    assert collect_sorted_tuples(
        run_report(estate, sql, ["BB"], tables={"table": "store_ledger"})
    ) == [("BB",)]


def test_rejects_unsafe_table_names_and_commands(estate):
    with pytest.raises(ValueError, match="not a valid name"):
        run_report(
            estate,
            "SELECT * FROM IDENTIFIER(:table)",
            tables={"table": "parquet.`/elsewhere`"},
        )
    with pytest.raises(ParseException):
        run_report(estate, "DROP TABLE store_units")


# The sandbox escape attempts are synthetic test inputs.
@pytest.mark.parametrize(
    "sql",
    [
        "SELECT id_shopping FROM parquet.`PATH`",
        "SELECT (SELECT max(id_shopping) FROM parquet.`PATH`) FROM malls",
        "WITH store_units AS (SELECT * FROM parquet.`PATH`) SELECT * FROM store_units",
        "SELECT * FROM IDENTIFIER('parquet.`' || 'PATH`')",
        "SELECT * FROM left_in_session",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT * FROM malls WHERE EXISTS (SELECT java_method('java.lang.Math', 'abs', 1))",
        "SELECT transform(array(1), x -> try_reflect('java.lang.Math', 'abs', x))",
        "SELECT TRANSFORM(ds_sigla) USING 'cat' FROM malls",
    ],
)
def test_report_can_access_only_allowed_tables(spark, estate, awkward_dir, sql):
    spark.range(3).createOrReplaceTempView("left_in_session")
    with pytest.raises(ValueError, match="only the tables it is given"):
        run_report(
            estate, sql.replace("PATH", f"{awkward_dir}/store_ledger.parquet"), ["AA"]
        )


# The sandbox escape attempts are synthetic test inputs.
@pytest.mark.parametrize(
    "variable",
    ["env:PATH", "system:user.dir", "spark.checkpoint.dir", "hiveconf:spark.master"],
)
def test_sql_cannot_read_environment_or_config(warehouse, estate, variable):
    for sql in (f"SELECT '${{{variable}}}'", f"SELECT 1 AS `${{{variable}}}`"):
        for run_query in (warehouse.query, partial(run_report, estate)):
            with pytest.raises(ValueError, match="only the tables it is given"):
                run_query(sql)
    assert collect_sorted_tuples(warehouse.query(f"SELECT '$' '{{{variable}}}'")) == [
        (f"${{{variable}}}",)
    ]
    with pytest.raises(AnalysisException, match=re.escape(variable)):
        warehouse.query(f"SELECT IDENTIFIER('`$' || '{{{variable}}}`')")


def test_payload_is_single_ordered_document_regardless_of_partitioning(
    spark, tmp_path: Path
):
    def read_items(name: str) -> list[dict]:
        return json.loads((folder / f"{name}.json").read_text("utf-8"))["items"]

    folder = tmp_path / "saída 100%"
    payloads = JsonPayloads(spark, str(folder))
    text = 'Café "]}\n\u2028\r,'
    item = struct(col("id").alias("n"), when(col("id") % 2 == 0, text).alias("note"))
    df = (
        spark.range(5000)
        .repartition(7)
        .withColumns({"payload": lit("big"), "order": col("id"), "item": item})
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "9000",
        },
    ):
        summary_df = payloads.publish(df, ["big", "none"], NOW, 42, "stores")
        headers_df, items_df = payloads.latest(["big", "none"])
    assert read_items("big_latest") == [
        {"n": n, "note": None if n % 2 else text} for n in range(5000)
    ]
    assert read_items("none_latest") == [] and collect_sorted_tuples(
        headers_df, "payload", "organizationId"
    ) == [("big", 42), ("none", 42)]
    assert [
        json.loads(item)
        for _, item in collect_sorted_tuples(items_df, "item_no", "item")
    ] == read_items("big_20251117_080000")
    sizes = [
        (name, n, (folder / f"{name}_latest.json").stat().st_size)
        for name, n in (("big", 5000), ("none", 0))
    ]
    assert collect_sorted_tuples(summary_df, "payload", "n_items", "n_bytes") == sizes

    payloads.publish(df.filter("order < 3"), ["big"], at("2025-11-18"), 42, "stores")
    with pytest.raises(Exception, match="disk full"):
        payloads.publish(
            df.withColumn("order", raise_error("disk full")),
            ["big"],
            at("2025-11-19"),
            42,
            "stores",
        )
    assert (
        len(read_items("big_latest")),
        len(read_items("big_20251117_080000")),
        len(list(folder.iterdir())),
    ) == (3, 5000, 5)


def test_mall_payload_names_are_unique_and_path_safe():
    names = [
        mall_payload(code) for code in ("AA", "aa", "A/", "A_", "../x", "", "é" * 300)
    ]
    assert len({name.lower() for name in names}) == len(names)
    assert all(re.fullmatch(r"\w{1,100}", name, re.ASCII) for name in names)
