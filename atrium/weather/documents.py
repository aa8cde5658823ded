"""Weather document validation. A single invalid field rejects the whole document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    greatest,
    posexplode,
    struct,
    transform,
    when,
)

from atrium.functions import json_values
from atrium.functions.json_values import as_integer, as_number, as_text
from atrium.functions.reuse import built_once
from atrium.functions.times import parse_day_first_date
from atrium.operators.frames import repartition_if_small, with_expensive_columns
from atrium.operators.latest import last_per_key

# Required fields of the current reading and of each forecast day: JSON key -> (column name, cast function).
READING_FIELDS = {
    "city": ("ds_cidade", as_text),
    "temp": ("nr_temperatura_atual", as_number),
    "humidity": ("nr_umidade_atual", as_integer),
}
DAY_FIELDS = {
    "date": ("ds_data_formatada", as_text),
    "full_date": ("ds_data_completa", as_text),
    "weekday": ("ds_dia_semana", as_text),
    "max": ("nr_temp_maxima", as_integer),
    "min": ("nr_temp_minima", as_integer),
    "humidity": ("nr_umidade", as_integer),
    "cloudiness": ("nr_nebulosidade", as_integer),
    "rain": ("nr_chuva_mm", as_number),
    "rain_probability": ("nr_prob_chuva", as_integer),
    "wind_speedy": ("ds_vento_velocidade", as_text),
    "sunrise": ("ds_horario_nascer_sol", as_text),
    "sunset": ("ds_horario_por_sol", as_text),
    "moon_phase": ("ds_fase_lua", as_text),
    "description": ("ds_descricao_tempo", as_text),
    "condition": ("ds_condicao_tempo", as_text),
}
# Optional fields, preserved verbatim from the source JSON.
COORDINATES = {"latitude": "nr_latitude", "longitude": "nr_longitude"}


def _cast_fields(raw: Column, fields: dict) -> Column:
    return struct(
        *(
            cast_fn(raw[name]).alias(column)
            for name, (column, cast_fn) in fields.items()
        )
    )


def _has_missing_field(typed: Column, fields: dict) -> Column:
    return greatest(*(typed[column].isNull() for column, _ in fields.values()))


@built_once
def _build_parsing_steps() -> dict[str, Column]:
    response = col("answer")
    results = col("results")
    days = col("days")
    forecast = json_values.as_struct_array(results["forecast"], DAY_FIELDS)
    return {
        "answer": json_values.as_struct(col("document"), ["valid_key", "results"]),
        "results": json_values.as_struct(
            response["results"], [*READING_FIELDS, *COORDINATES, "forecast"]
        ),
        "reading": _cast_fields(results, READING_FIELDS),
        "days": transform(forecast, lambda day: _cast_fields(day, DAY_FIELDS)),
        "verdict": (
            when(col("id_cidade").isNull(), "no_city")
            .when(response.isNull(), "bad_json")
            .when(~json_values.is_true(response["valid_key"]), "invalid_key")
            .when(
                days.isNull() | _has_missing_field(col("reading"), READING_FIELDS),
                "bad_results",
            )
            .when(
                exists(days, lambda day: _has_missing_field(day, DAY_FIELDS)), "bad_day"
            )
            .when(
                exists(
                    days,
                    lambda day: parse_day_first_date(day["ds_data_completa"]).isNull(),
                ),
                "bad_date",
            )
            .otherwise("ok")
        ),
    }


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each weather response, returning its ``verdict``, typed reading and typed ``days``.

    The verdict is the first failed check, or ``ok``. ``body_json`` is retained only for rejected documents.
    """
    weather = repartition_if_small(
        responses.filter(col("endpoint") == "weather"), "response_id"
    )
    parsed = json_values.with_parsed_json(
        weather, json_values.quote_numbers(col("body_json"), COORDINATES)
    )
    return with_expensive_columns(parsed, **_build_parsing_steps()).select(
        "response_id",
        "id_cidade",
        "run_at",
        "verdict",
        when(~is_valid(), col("body_json")).alias("body_json"),
        *(
            json_values.as_written(col("results")[name]).alias(column)
            for name, column in COORDINATES.items()
        ),
        "reading.nr_temperatura_atual",
        "reading.nr_umidade_atual",
        "days",
    )


def is_valid() -> Column:
    return col("verdict") == "ok"


def readings(documents: DataFrame) -> DataFrame:
    """Return the latest valid document for each city and run."""
    valid = (
        documents.filter(is_valid())
        .drop("verdict", "body_json")
        .withColumnRenamed("run_at", "dt_coleta_api")
    )
    return last_per_key(valid, ["id_cidade", "dt_coleta_api"], ["response_id"])


def explode_forecast_days(city_readings: DataFrame) -> DataFrame:
    """Explode each reading into one row per forecast day, with a 1-based ``day_no``."""
    days = city_readings.select("*", posexplode("days").alias("place", "day")).drop(
        "days", "response_id"
    )
    return days.select(
        "*",
        (col("place") + 1).alias("day_no"),
        parse_day_first_date(col("day.ds_data_completa")).alias("dt_previsao"),
        "day.*",
    ).drop("place", "day")


def select_first_forecast_day(city_readings: DataFrame) -> DataFrame:
    """Return each reading with its first forecast day, which is the day the reading was taken."""
    return explode_forecast_days(
        city_readings.withColumn("days", F.slice("days", 1, 1))
    )


def history(responses: DataFrame) -> DataFrame:
    """Build the history rows for the responses without storing them."""
    return explode_forecast_days(
        readings(
            validate_responses(responses).withColumn("days", F.slice("days", 1, 1))
        )
    )
