"""Schemas and readers for the raw input tables. Each is a ``NAME.parquet`` file or folder in the data directory."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit

from atrium.functions.times import moment

SCHEMAS = {
    "gate_reads": """
        read_id bigint, source_db string, ds_sigla string, gate_code string, direction string,
        placa string, read_at timestamp_ntz, received_at timestamp_ntz""",
    "plate_queue": """
        ds_placa string, ds_status string, ds_motivo_erro string, nr_tentativas int,
        dt_coleta timestamp_ntz, dt_insercao timestamp_ntz""",
    "plate_lookups": """
        lookup_id bigint, ds_placa string, fetched_at timestamp_ntz, http_status int, encontrado boolean,
        marca string, modelo string, ano_fabricacao string, ano_modelo string, cor string""",
    "vehicle_queue": """
        queue_id bigint, ds_marca string, ds_modelo string, nr_ano_fabricacao int, nr_ano_modelo int,
        ds_status string, ds_motivo_erro string, dt_insercao timestamp_ntz""",
    "price_catalog": """
        model_code string, brand_code string, brand_names array<string>, model_label string, model_pos int,
        model_years array<struct<
            year_code: string, year_label: string, ano_modelo: int, combustivel: string,
            cd_tabela: string, valor: string, mes_referencia: string, autenticacao: string>>""",
    "api_responses": """
        response_id bigint, endpoint string, run_at timestamp_ntz, id_cidade bigint, object_id string,
        body_json string""",
    "flow_pages": """
        page_id bigint, id_camera string, run_at timestamp_ntz, days_back int, skip_n int,
        has_more boolean, total_items int,
        report_items array<struct<
            created_at: string, direction_in: struct<total: int>, direction_out: struct<total: int>>>""",
    "landed_files": """
        upload_id bigint, file_path string, modified_at timestamp_ntz, etag string, file_bytes binary""",
    "malls": """
        ds_sigla string, mall_no bigint, id_cidade bigint, name_keys array<string>,
        price_bands array<struct<
            categoria: string, piso: string, abl_inicial: decimal(12,2), abl_final: decimal(12,2),
            amm_m2: decimal(12,2), cdu_m2: decimal(12,2)>>""",
    "store_units": """
        id_luc string, id_shopping string, id_luc_planta string, ds_tipo_luc string, ds_subtipo_luc string,
        ds_nivel string, id_status string, qt_metragem decimal(12,2), vitrine decimal(12,2),
        dt_desativacao date""",
    "store_contracts": """
        id_contrato string, id_shopping string, ds_nome_fantasia string, ds_atividade string,
        ds_tipo_contrato string, dt_fim_formal date""",
    "store_occupancy": """
        id_shopping string, id_contrato string, id_luc string, dt_competencia string, id_tipo string,
        ds_tipo_luc string, ds_subtipo_luc string, qt_metragem decimal(12,2)""",
    "store_ledger": """
        id_shopping string, id_contrato string, id_luc string, entry_kind string, dt_competencia string,
        dt_movimento date, id_conta string, vl_valor decimal(15,2)""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's files, oldest first. By default, each micro-batch includes all new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def filter_by_runs(df: DataFrame, runs: Collection[datetime] | None) -> DataFrame:
    """Keep the responses or pages fetched by the given runs, or all rows if ``runs`` is ``None``."""
    return df if runs is None else df.filter(col("run_at").isin(*map(moment, runs)))


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield disjoint batches of the rows that arrived before each cutoff, followed by the remaining rows."""
    for cutoff in cutoffs:
        has_arrived = col(arrival_column) < moment(cutoff)
        yield df.filter(has_arrived)
        df = df.filter(~has_arrived | isnull(arrival_column))
    yield df


def split_latest_run(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses or pages into those from earlier runs and those from the latest run."""
    latest_row = df.orderBy(desc("run_at")).select(col("run_at").cast("string")).first()
    latest_run_at = lit(latest_row and latest_row[0]).cast("timestamp_ntz")
    return df.filter(col("run_at") < latest_run_at), df.filter(
        col("run_at") == latest_run_at
    )
