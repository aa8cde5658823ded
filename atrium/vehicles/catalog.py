"""Match free-text vehicle descriptions to the price catalogue by brand, then model, then model year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    lit,
    max_by,
    nullifzero,
    posexplode,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    upper,
    when,
)

from atrium.functions.numbers import parse_reais
from atrium.functions.periods import parse_month_text
from atrium.functions.text import normalize_name, null_if_empty, title_case, words
from atrium.operators.frames import repartition_if_small
from atrium.operators.joins import anchor, extract_anchors, join_dimension
from atrium.vehicles.tables import MODEL_KEY, VEHICLE_KEY

ALL_WORDS_TIER, FIRST_WORD_TIER = 1, 2
DEFAULT_FUEL_CODE = "1"
LISTED_YEARS = 10
# Fields the price service returns for a catalogue entry.
QUOTE_SCHEMA = """
    ano_modelo int, combustivel string, cd_tabela string, valor string, mes_referencia string, autenticacao string"""
QUOTE_COLUMNS = [column.split()[0] for column in QUOTE_SCHEMA.split(",")]


def get_brand_codes(catalog: DataFrame) -> DataFrame:
    """Map each brand spelling to its code, taking the smallest if the catalogue has conflicting codes."""
    spellings = catalog.select(explode("brand_names").alias("ds_marca"), "brand_code")
    return spellings.groupBy("ds_marca").agg(F.min("brand_code").alias("brand_code"))


def compute_brand_coverage(details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each brand spelling in ``details`` with its brand code, if mapped, and plate count."""
    brands = details.groupBy(normalize_name("ds_marca").alias("ds_marca")).agg(
        count("*").alias("n_plates")
    )
    with_codes = brands.filter(col("ds_marca") != "").join(
        get_brand_codes(catalog), "ds_marca", "left"
    )
    return with_codes.select(
        "ds_marca",
        "brand_code",
        col("brand_code").isNotNull().alias("is_mapped"),
        "n_plates",
    )


def candidates(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each vehicle to the models of its brand whose label contains the first word of its model name.

    Names are trimmed and upper-cased for matching only. A vehicle with no candidates keeps one row with nulls.
    Each candidate gets a match ``tier``; only a vehicle's best tier is used downstream.
    """
    labels = catalog.select(
        "brand_code", "model_pos", "model_code", upper("model_label").alias("label")
    )
    label_index = labels.withColumn("anchor", explode(extract_anchors(col("label"))))
    normalized = repartition_if_small(vehicles, "ds_modelo").withColumn(
        "brand", normalize_name("ds_marca")
    )
    with_codes = join_dimension(
        normalized,
        get_brand_codes(catalog).withColumnRenamed("ds_marca", "brand"),
        ["brand"],
        ["ds_modelo"],
    )
    tokenized = with_codes.withColumn("words", words(normalize_name("ds_modelo")))

    label = col("label")
    first_word = get("words", 0)
    joined = tokenized.join(
        label_index.withColumnRenamed("brand_code", "model_brand"),
        [
            col("brand_code") == col("model_brand"),
            anchor(first_word) == col("anchor"),
            label.contains(first_word),
        ],
        "left",
    )
    tier = when(
        forall("words", lambda word: label.contains(word)), ALL_WORDS_TIER
    ).otherwise(FIRST_WORD_TIER)
    return joined.select(
        *vehicles.columns,
        "brand_code",
        "model_pos",
        "model_code",
        when(label.isNotNull(), tier).alias("tier"),
    )


def _model_preference_order() -> list[Column]:
    """Return sort keys whose maximum is the preferred model: best tier, then last catalogue position."""
    return [-col("tier"), col("model_pos"), col("model_code")]


def match_models(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the best-matching catalogue model for each distinct brand and model name."""
    best_matches = (
        candidates(vehicles.select(*MODEL_KEY).distinct(), catalog)
        .groupBy(*MODEL_KEY, "brand_code")
        .agg(
            F.min("tier").alias("tier"),
            coalesce(
                nullifzero(count_if(col("tier") == ALL_WORDS_TIER)), count("tier")
            ).alias("n_candidates"),
            max_by("model_code", struct(*_model_preference_order())).alias(
                "model_code"
            ),
        )
    )
    labelled = join_dimension(
        best_matches,
        catalog.select("model_code", "model_label"),
        ["model_code"],
        spread_by=MODEL_KEY,
    )
    return labelled.select(*best_matches.columns, "model_label")


def explode_year_entries(catalog: DataFrame) -> DataFrame:
    """Explode each model's year list into one row per entry, with a 1-based ``entry_no``."""
    exploded = catalog.select(
        "*", posexplode("model_years").alias("place", "entry")
    ).drop("model_years")
    return exploded.select("*", (col("place") + 1).alias("entry_no"), "entry.*").drop(
        "place", "entry"
    )


def entry_id() -> Column:
    """Build a year entry's ID. It includes the year code so quotes are not mismatched if list positions change."""
    return to_json(array("model_code", col("entry_no").cast("string"), "year_code"))


def build_price_requests(catalog: DataFrame) -> DataFrame:
    return explode_year_entries(catalog).select(
        entry_id().alias("object_id"), "brand_code", "model_code", "year_code"
    )


def match_years(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalogue entry for each distinct brand, model name and model year.

    If the preferred model lacks the year, record its label and available years and fall back to the
    first candidate in the same tier that has the year, setting ``fl_busca_alternativa``.
    """
    year_code = col("year_code")
    year = when(year_code.contains("-"), substring_index(year_code, "-", 1)).when(
        year_code.isNotNull(), get(words(col("year_label")), 0)
    )
    entries = explode_year_entries(catalog).select(
        "model_code", year.alias("year"), "entry_no", "year_code"
    )
    candidate_entries = (
        candidates(vehicles.select(*VEHICLE_KEY).distinct(), catalog)
        .withColumn("year", col("nr_ano_modelo").cast("string"))
        .join(entries, ["model_code", "year"], "left")
    )
    candidate = struct("tier", "model_pos", "model_code", "entry_no", "year_code")
    ranked = candidate_entries.groupBy(*VEHICLE_KEY).agg(
        max_by(candidate, struct(*_model_preference_order(), -col("entry_no"))).alias(
            "chosen"
        ),
        F.min(when(col("entry_no").isNotNull(), candidate)).alias("variant"),
    )

    listed_years = array_join(F.slice("model_years.year_label", 1, LISTED_YEARS), ", ")
    models = catalog.select(
        "model_code",
        "model_label",
        coalesce(listed_years, lit("")).alias("listed_years"),
    )
    labelled = join_dimension(
        ranked.select("*", "chosen.model_code"),
        models,
        ["model_code"],
        spread_by=VEHICLE_KEY,
    )
    lacks_year = col("chosen.entry_no").isNull()
    uses_variant = coalesce(
        lacks_year & (col("variant.tier") == col("chosen.tier")), lit(False)
    )
    entry = when(uses_variant, col("variant")).when(~lacks_year, col("chosen"))
    return labelled.select(
        *VEHICLE_KEY,
        entry["model_code"].alias("cd_modelo"),
        entry["entry_no"].alias("entry_no"),
        entry["year_code"].alias("cd_ano_combustivel"),
        uses_variant.alias("fl_busca_alternativa"),
        when(lacks_year, col("model_label")).alias("original_label"),
        when(lacks_year, col("listed_years")).alias("ds_anos_disponiveis"),
    )


def parse_prices(catalog: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Parse the price, reference month and fuel strings of each priced catalogue entry into typed columns.

    If ``quotes`` is given, it is joined on ``entry_id`` and fully replaces the catalogue's quote columns.
    """
    entries = explode_year_entries(
        catalog.withColumn("ds_modelo_api", title_case(col("model_label")))
    )
    if quotes is not None:
        entries = (
            entries.drop(*QUOTE_COLUMNS)
            .withColumn("entry_id", entry_id())
            .join(quotes, "entry_id")
        )
    month, year = parse_month_text(col("mes_referencia"))
    return entries.filter(col("valor").isNotNull()).select(
        col("model_code").alias("cd_modelo"),
        "entry_no",
        col("brand_code").alias("cd_marca"),
        "ds_modelo_api",
        col("ano_modelo").alias("nr_ano_modelo_api"),
        coalesce(get(split("year_code", "-"), 1), lit(DEFAULT_FUEL_CODE)).alias(
            "fuel_code"
        ),
        col("combustivel").alias("ds_combustivel"),
        null_if_empty(substring("combustivel", 1, 1)).alias("ds_sigla_combustivel"),
        "cd_tabela",
        col("valor").alias("vl_texto"),
        parse_reais(col("valor")).alias("vl_numerico"),
        col("mes_referencia").alias("ds_mes_referencia"),
        month.alias("nr_mes_referencia"),
        year.alias("nr_ano_referencia"),
        col("autenticacao").alias("cd_autenticacao"),
    )
