"""The five tables of the vehicle pipeline, in load order."""

from __future__ import annotations

from atrium.sinks.warehouse import Table
from atrium.sources.tables import SCHEMAS
from atrium.vehicles.work_queue import (
    STATUS_PARTITION_EXPR,
    STATUS_CHANGE_SCHEMA,
    WorkQueue,
)

MODEL_KEY = ("ds_marca", "ds_modelo")
VEHICLE_KEY = (*MODEL_KEY, "nr_ano_modelo")
# The vehicle key as one string, null if any part is null. Details and prices are clustered by it for co-located joins.
_VEHICLE_KEY_SQL = "concat(nr_ano_modelo, '|', length({0}), '|', {0}, {1})"

# Column comments are shared: a column has the same meaning in every table.
COMMENTS = {
    "ds_placa": "Licence plate, in upper case and without hyphen",
    "ds_status": "N new, P picked by a cycle, S success, E failed and to be retried, I invalid and given up",
    "ds_motivo_erro": "Why the item was last found invalid or could not be resolved",
    "nr_tentativas": "How often the plate has been picked",
    "dt_coleta": "When the plate was last picked",
    "dt_insercao": "When the row was added to this table",
    "queue_id": "The row's number in the system that the queue came from",
    "ds_marca": "Brand, as the registry names it",
    "ds_modelo": "Model, as the registry names it",
    "nr_ano_fabricacao": "Year in which the vehicle was built",
    "nr_ano_modelo": "Model year according to the registry",
    "ds_cor": "Colour, in upper case",
    "dt_coleta_api": "When the registry's answer was taken in",
    "ds_modelo_api": "Label of the catalogue model that gave the price",
    "nr_ano_modelo_api": "Model year according to the price list; 32000 is a new car",
    "fl_busca_alternativa": "Whether the price is that of a variant, because the matched model lacks the year",
    "ds_modelo_original": "Label of the matched model, if it lacks the year",
    "ds_anos_disponiveis": "The first ten years that the matched model has, if it lacks the vehicle's",
    "cd_marca": "Catalogue code of the brand",
    "cd_modelo": "Catalogue code of the model that gave the price",
    "cd_ano_combustivel": "Catalogue code of model year and fuel, such as 2016-5",
    "ds_combustivel": "Name of the fuel",
    "ds_sigla_combustivel": "First letter of the fuel",
    "cd_tabela": "Code of the vehicle in the price list",
    "vl_texto": "Price as the price list writes it",
    "vl_numerico": "Price in reais; null if its text is no amount",
    "ds_mes_referencia": "Month for which the price holds, as the price list writes it",
    "nr_mes_referencia": "Number of the month for which the price holds",
    "nr_ano_referencia": "Year of the month for which the price holds",
    "cd_autenticacao": "Code by which the price list vouches for the quote",
    "nr_tipo_veiculo": "Kind of vehicle; 1 is a car",
    "dt_consulta": "When the vehicle was priced",
}

PLATES = Table(
    "plate_queue",
    SCHEMAS["plate_queue"],
    key=("ds_placa",),
    partition_by=STATUS_PARTITION_EXPR,
    bucket_by=("ds_placa",),
    rows_move=True,
    logged_with=STATUS_CHANGE_SCHEMA,
    description="Every plate read at a gate, and how far its lookup in the vehicle registry has got",
    comments=COMMENTS,
)
PLATE_QUEUE = WorkQueue(PLATES, item=PLATES.key, tie_breakers=PLATES.key)

DETAILS = Table(
    "vehicle_details",
    """ds_placa string, ds_marca string, ds_modelo string, nr_ano_fabricacao int, nr_ano_modelo int,
    ds_cor string, dt_coleta_api timestamp_ntz""",
    key=("ds_placa",),
    cluster_by=_VEHICLE_KEY_SQL.format(*(f"upper(trim({name}))" for name in MODEL_KEY)),
    description="The vehicle behind each plate that the registry knows",
    comments=COMMENTS,
)

VEHICLES = Table(
    "vehicle_queue",
    """ds_marca string, ds_modelo string, nr_ano_fabricacao int, nr_ano_modelo int, ds_status string,
    ds_motivo_erro string, dt_insercao timestamp_ntz""",
    key=(*MODEL_KEY, "nr_ano_fabricacao", "nr_ano_modelo"),
    bucket_by=VEHICLE_KEY,
    logged_with=STATUS_CHANGE_SCHEMA,
    description="Every combination of brand, model and years, and how far its pricing has got",
    comments=COMMENTS,
)
# The price doesn't depend on the fabrication year, so all of a vehicle's fabrication years form one work item.
VEHICLE_QUEUE = WorkQueue(VEHICLES, item=VEHICLE_KEY, tie_breakers=VEHICLES.key)

IMPORTED_VEHICLES = Table(
    "imported_vehicle_queue",
    SCHEMAS["vehicle_queue"],
    key=("queue_id",),
    bucket_by=VEHICLE_KEY,
    logged_with=STATUS_CHANGE_SCHEMA,
    description="A vehicle queue taken over from another system, with its own row numbers, spellings and repeats",
    comments=COMMENTS,
)
IMPORTED_QUEUE = WorkQueue(
    IMPORTED_VEHICLES, item=VEHICLE_KEY, tie_breakers=(*VEHICLES.key, "queue_id")
)

_PRICE_COLUMNS = """
    ds_modelo_api string, nr_ano_modelo_api int, fl_busca_alternativa boolean, ds_modelo_original string,
    ds_anos_disponiveis string, cd_marca string, cd_modelo string, cd_ano_combustivel string,
    ds_combustivel string, ds_sigla_combustivel string, cd_tabela string, vl_texto string,
    vl_numerico decimal(15,2), ds_mes_referencia string, nr_mes_referencia int, nr_ano_referencia int,
    cd_autenticacao string, nr_tipo_veiculo int, dt_consulta timestamp_ntz"""

PRICES = Table(
    "vehicle_prices",
    f"ds_marca string, ds_modelo string, nr_ano_modelo int, {_PRICE_COLUMNS}",
    key=VEHICLE_KEY,
    cluster_by=_VEHICLE_KEY_SQL.format(*MODEL_KEY),
    description="The list price found for each brand, model and model year",
    comments=COMMENTS,
)

FACT = Table(
    "vehicle_fact",
    f"""ds_placa string, ds_marca string, ds_modelo string, nr_ano_modelo int, nr_ano_fabricacao int,
    ds_cor string, {_PRICE_COLUMNS}, dt_coleta_api timestamp_ntz, dt_insercao timestamp_ntz""",
    key=("ds_placa",),
    description="Every plate whose vehicle has a price, with both; a refresh rebuilds it, an increment adds to it",
    comments=COMMENTS,
)
