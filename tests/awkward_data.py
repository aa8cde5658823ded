"""Generate raw tables by sampling small pools of edge-case values, so ties, nulls and key collisions are common.

All data, including the malformed documents and files, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

MALLS = ["AA", "AA", "BB", "CC", "ZZ"]
PLATES = [
    "AAA0000",
    "aaa-0000",
    " AAA 0000",
    "\tAAA0000\n",
    "AAA0001",
    "AAA0011",
    "AAA0111",
    "AAA1111",
    "ABC1D23",
    "ABC1D24",
    "abc1d25",
    "XYZ9999",
    "XYZ9990",
    "XYZ999",
    "???????",
    "??????!",
    "ônibus-01",
    "",
    "       ",
    "TOOLONGPLATE1",
    "AAA٠٠٠٠",
    "QRS4567",
    "QRS4568",
    "TUV8901",
    "TUV8902",
]
PERIODS = [
    "202410",
    "202411",
    "202501",
    "202506",
    "202507",
    "202508",
    "202509",
    "202510",
    "202510",
    "202511",
]
BAD_PERIODS = [None, "202513", "2025", "20250", "189912", "2025-1", ""]
AREAS = [None, *map(Decimal, ("0", "10", "10", "33.33", "50", "50.01", "999"))]
SUBTYPES = ["SATELITE", "SATELITE", "ANCORA", "MALL", None]
TYPES = ["LOJA"] * 6 + ["QUIOSQUE", None]


class EdgeCaseData:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        table_names = (
            "gate_reads",
            "plate_queue",
            "plate_lookups",
            "price_catalog",
            "api_responses",
            "flow_pages",
            "landed_files",
            "malls",
            "store_units",
            "store_contracts",
            "store_occupancy",
            "store_ledger",
            "vehicle_queue",
        )
        tables = {name: list(getattr(self, name)()) for name in table_names}
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def any(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives, odds: float = 0.1):
        return self.any(*alternatives) if self.random.random() < odds else default

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def plate(self) -> str:
        return self.mostly(f"CAR{self.random.randrange(60):04d}", *PLATES, odds=0.5)

    def gate_reads(self):
        for read_id in range(1500):
            start = datetime(2025, 9, 28, 2) + timedelta(
                days=self.any(0, 0, 1, 2, 5, 34)
            )
            offset_seconds = self.any(
                -10,
                -0.5,
                0,
                0,
                5,
                10,
                10.5,
                60,
                61,
                120,
                295,
                300,
                self.random.randrange(4000),
            )
            read_at = start + timedelta(seconds=offset_seconds)
            row = {
                "read_id": read_id,
                "source_db": self.any("central", "central", "local ñ"),
                "ds_sigla": self.mostly(self.any(*MALLS), None),
                "gate_code": self.mostly(self.any("G1", "G2"), None),
                "direction": self.mostly(self.any("in", "out"), "IN", None),
                "placa": self.mostly(
                    self.plate(), None, "AAA0000", "AAA0000", "AAA0000", odds=0.3
                ),
                "read_at": self.mostly(read_at, None, odds=0.03),
                "received_at": read_at
                + timedelta(hours=self.any(0, 0, 1, -500, 72, 72.001)),
            }
            yield from [row] * self.mostly(1, 2, 3)
        yield {
            "read_id": -1,
            "source_db": "silent",
            "received_at": datetime(2025, 10, 1),
        }

    def plate_queue(self):
        for plate in sorted({self.plate() for _ in range(90)}):
            yield {
                "ds_placa": plate,
                "ds_status": self.any("N", "N", "P", "E", "S", "I", "n"),
                "ds_motivo_erro": self.any(None, "OLD_REASON"),
                "nr_tentativas": self.any(0, 1, 40),
                "dt_coleta": self.any(None, datetime(2025, 11, 1)),
                "dt_insercao": self.any(
                    datetime(2025, 10, 1), datetime(2025, 11, 17, 1)
                ),
            }

    def plate_lookups(self):
        def make_year():
            edge_cases = (
                None,
                "****",
                "2020.0",
                " 2019 ",
                "1899",
                "2101",
                "02020",
                "2019/2020",
                "9" * 30,
                "2020\n",
                "+2020",
            )
            return self.mostly(self.any("2018", "2019", "2020"), *edge_cases, odds=0.2)

        models = (
            "sol",
            " SOL ",
            "SOL  1.0",
            "SOL\tGT",
            "SOL ZZ",
            "S",
            "O 1",
            "LUA|X",
            "LUA",
            "%",
            "\t",
            "",
            None,
            "ÉL",
        )
        for lookup_id in range(500):
            yield {
                "lookup_id": lookup_id,
                "ds_placa": self.plate(),
                "fetched_at": datetime(2025, 10, 30)
                + timedelta(days=self.random.randrange(4)),
                "http_status": self.mostly(
                    200, None, 429, 429, 429, 400, 403, 404, 500, 503, 302, odds=0.4
                ),
                "encontrado": self.mostly(True, False, None),
                "marca": self.mostly(
                    self.any("ALFA", " alfa", "BÊTA", "AB"), "BETA", "", None
                ),
                "modelo": self.any(*models),
                "ano_fabricacao": make_year(),
                "ano_modelo": make_year(),
                "cor": self.any(
                    None,
                    "",
                    " ",
                    " azul ",
                    'a"b|c\\',
                    "x\ny",
                    "x\r\ny",
                    "\r",
                    '"',
                    '""',
                    "007",
                    "\tç\t",
                    "#",
                ),
            }

    def vehicle_queue(self):
        for queue_id in range(250):
            yield {
                "queue_id": queue_id,
                "ds_marca": self.any("ALFA", " alfa", "BÊTA", "AB", "BETA"),
                "ds_modelo": self.any(
                    "SOL", "sol ", "SOL  1.0", "LUA|X", "LUA", "ÉL", ""
                ),
                "nr_ano_fabricacao": self.any(2018, 2019),
                "nr_ano_modelo": self.any(2018, 2019, 2020),
                "ds_status": self.any("N", "P", "E", "S", "S", "S", "I", "I", "n", "p"),
                "ds_motivo_erro": self.any(None, "OLD_REASON"),
                "dt_insercao": self.any(
                    datetime(2025, 10, 1), datetime(2025, 11, 17, 1)
                ),
            }

    def price_catalog(self):
        def make_price_entry():
            year = self.any(2018, 2019, 2020, 32000)
            edge_case_prices = (
                None,
                "",
                "sob consulta",
                "R$ 0,00",
                "-R$1.000,005",
                "R$ 1,2,3",
                "+7",
                "R.$ 5",
                "9" * 13,
            )
            edge_case_months = (
                None,
                "MARÇO DE 2024 ",
                "marco de 2025",
                "maio de 20x5",
                "a de b de c",
                " de ",
            )
            fields = {
                "year_code": self.any(
                    f"{year}-5", f"{year}-1-9", f"{year}-", f"{year}", "x", None
                ),
                "year_label": self.any(
                    f"{year} Flex", f" {year}", "2019 Gasolina", None
                ),
                "ano_modelo": year,
                "combustivel": self.any("Flex", "Álcool", "", None),
                "valor": self.mostly(
                    f"R$ {self.random.randrange(1, 99)}.250,01",
                    *edge_case_prices,
                    odds=0.3,
                ),
                "mes_referencia": self.mostly(
                    "outubro de 2025", *edge_case_months, odds=0.4
                ),
            }
            return self.mostly(fields, None, odds=0.05)

        model_labels = (
            "Sol 1.0",
            "sol GT 1.0",
            "Girassol d'oro",
            "Lua|x RT4s",
            "LUA 100%",
            "Élan",
            "",
        )
        for model_code in range(5, 35):
            brand_code, brand_names = self.any(
                ("10", ["ALFA", "AB"]), ("9", ["BÊTA", "AB", None]), ("9", [])
            )
            yield {
                "model_code": str(model_code),
                "brand_code": brand_code,
                "brand_names": brand_names,
                "model_label": self.any(*model_labels),
                "model_pos": self.random.randrange(4),
                "model_years": self.mostly(
                    self.some(make_price_entry, self.any(3, 3, 14)), None
                ),
            }

    def malls(self):
        def make_price_band():
            min_area, max_area = self.any((0, 50), (50, 100), (10, 10), (None, 50))
            return {
                "categoria": self.any(*SUBTYPES),
                "piso": self.any("L1", "L1", None),
                "abl_inicial": min_area,
                "abl_final": max_area,
                "amm_m2": self.any(None, Decimal("10.05"), Decimal("99.50")),
                "cdu_m2": self.any(None, Decimal("700")),
            }

        yield {
            "ds_sigla": "AA",
            "mall_no": 2,
            "id_cidade": 1,
            "name_keys": ["águia", "aguia", "", None],
        } | {"price_bands": [None, *(make_price_band() for _ in range(14))]}
        yield {
            "ds_sigla": "BB",
            "mall_no": 1,
            "id_cidade": 2,
            "name_keys": ["boto", "UPPER"],
            "price_bands": [],
        }
        yield {"ds_sigla": "CC", "mall_no": 1, "name_keys": ["x", "a b"]}
        yield {"ds_sigla": "O'", "mall_no": 9, "id_cidade": 1}

    def _damaged(self, document: dict) -> str | None:
        text = json.dumps(
            document, ensure_ascii=self.any(True, False), indent=self.any(None, 1)
        )
        malformed_bodies = (
            None,
            "",
            "null",
            "7",
            text[:-1],
            text + " x",
            text + text,
            f"[{text}]",
            json.dumps(text),
        )
        return self.mostly(
            text,
            *malformed_bodies,
            text.replace('"', "'"),
            '{"error": "busy"}',
            f" {text}\n",
        )

    def _weather(self, run_at: datetime) -> dict:
        def maybe_corrupt_field(fields: dict) -> dict:
            edge_cases = (
                None,
                "25",
                "25.0",
                25.0,
                25.5,
                "-3.5",
                "1e2",
                " 25",
                "",
                True,
                [],
                {},
                2**31,
                -(2**31),
                "NaN",
                1e2,
            )
            target_key = self.any(*fields)
            other_fields = {
                key: value for key, value in fields.items() if key != target_key
            }
            return self.mostly(
                fields,
                other_fields,
                *[{**other_fields, target_key: self.any(*edge_cases)}] * 9,
                odds=0.25,
            )

        def make_forecast_day(days_ahead: int):
            full_date = (
                f"{run_at + timedelta(days=self.mostly(days_ahead, 0, -1)):%d/%m/%Y}"
            )
            text_fields = (
                "date",
                "weekday",
                "wind_speedy",
                "sunrise",
                "sunset",
                "moon_phase",
                "description",
                "condition",
            )
            fields = {
                name: self.any("", "céu:", 'a": "b', "~5", "\\", "{}")
                for name in text_fields
            }
            fields |= {
                name: self.random.randrange(40)
                for name in ("max", "min", "humidity", "cloudiness", "rain_probability")
            }
            fields |= {
                "rain": self.any(0, 0.25, 12.5),
                "full_date": self.mostly(
                    full_date, "31/11/2025", "1/1/2025", odds=0.03
                ),
            }
            return self.mostly(
                maybe_corrupt_field(fields),
                None,
                5,
                "",
                [fields],
                json.dumps(fields),
                odds=0.03,
            )

        results = {
            "city": "Vila",
            "temp": self.any(20, 21.5),
            "humidity": 50,
            "latitude": self.any(-21.5, "-21.50", None),
            "forecast": [
                make_forecast_day(days_ahead)
                for days_ahead in range(self.any(0, 1, 2, 3, 3))
            ],
        }
        return {
            "valid_key": self.mostly(True, False, "true", 1, None),
            "results": self.mostly(maybe_corrupt_field(results), [], None, ""),
        }

    def api_responses(self):
        unit_ids = ("u1", "u2", "u3", "u4", "u5", "", None)
        camera_ids = ("c1", "c2", "c3", "c4", "", None)
        unit_names = (
            "Shopping ÁGUIA",
            " aguia boto ",
            "Boto",
            "upper",
            "Ala B",
            "X",
            "Galpão",
            " ",
            None,
        )

        def make_array(factory) -> list | None:
            return self.mostly(
                self.some(lambda: self.mostly(factory(), None, {}, 5), 5), None, "none"
            )

        for response_id in range(500):
            endpoint = self.any(
                "weather",
                "weather",
                "weather",
                "units",
                "unit",
                "unit",
                "video",
                "other",
            )
            offset_hours = (
                self.any(0, 4, 4.5, 24, 48, 52, 120)
                if endpoint == "weather"
                else self.any(0, 24, 48)
            )
            run_at = datetime(2025, 10, 3) + timedelta(hours=offset_hours)
            factories = {
                "units": lambda: {
                    "items": make_array(
                        lambda: {
                            "id": self.any(*unit_ids),
                            "name": self.any(*unit_names),
                        }
                    )
                },
                "unit": lambda: {
                    "videos": make_array(lambda: {"id": self.any(*camera_ids)})
                },
                "video": lambda: {"name": self.any(" Porta ", 'Acesso "1"', "", None)},
            }
            yield {
                "response_id": response_id,
                "endpoint": endpoint,
                "run_at": run_at,
                "id_cidade": self.mostly(self.random.randrange(1, 7), None),
                "object_id": self.any(
                    *(unit_ids if endpoint == "unit" else camera_ids)
                ),
                "body_json": self._damaged(
                    factories[endpoint]()
                    if endpoint in factories
                    else self._weather(run_at)
                ),
            }

    def flow_pages(self):
        def make_report_item(run_at: datetime):
            created_at = (
                run_at
                - timedelta(days=self.any(0, 1, 1, 2, 4, 5))
                + timedelta(hours=self.any(2, 3, 7, 7.5, 15))
            )
            timestamp = created_at.isoformat() + self.any(
                ".000Z", "Z", "", ".999999999Z"
            )
            bad_timestamps = (
                None,
                "",
                "ontem",
                "2025-11-31T10:00:00Z",
                "2025-10-05T24:00:00",
                timestamp + "\n",
                timestamp.replace("T", " "),
            )
            totals = [
                self.mostly(
                    {"total": self.any(0, 5, 5, 9, -2, 2**31 - 1)},
                    None,
                    {"total": None},
                )
                for _ in "io"
            ]
            return self.mostly(
                {
                    "created_at": self.mostly(timestamp, *bad_timestamps),
                    "direction_in": totals[0],
                    "direction_out": totals[1],
                },
                None,
                odds=0.02,
            )

        for page_id in range(110):
            run_at = datetime(2025, 10, self.any(4, 5, 6, 9, 20, 28))
            yield {
                "page_id": page_id,
                "id_camera": self.mostly(f"c{self.random.randrange(1, 8)}", "", None),
                "run_at": run_at,
                "days_back": self.any(0, 3, 3),
                "skip_n": self.any(0, 0, 0, 2, 3, 64, 70, -1),
                "has_more": self.any(True, False, None),
                "total_items": self.any(None, None, 3, 70),
                "report_items": self.mostly(
                    [
                        make_report_item(run_at)
                        for _ in range(self.any(0, 2, 3, 3, 64, 70))
                    ],
                    None,
                ),
            }

    def _csv(self, columns: dict[str, tuple], ragged_probability: float) -> str:
        header = self.random.sample(
            sorted(columns), self.mostly(len(columns), 1, len(columns) - 1, odds=0.3)
        )
        header += self.mostly([], header[:1], ["Extra"], [""], ['a`b"c'])

        def make_record() -> str:
            values = [self.any(*columns.get(name, ("x", ""))) for name in header]
            return ",".join(
                self.mostly(values, values[:-1], [*values, ""], odds=ragged_probability)
            )

        text = self.any("\n", "\r\n", "\n\n").join(
            [",".join(header), *self.some(make_record, 8)]
        ) + self.any("", "\n")
        return self.mostly(text, "", "\n\r\n", text + '\n"cut')

    def landed_files(self):
        timestamps = (
            "2025-05-01 10:00:00",
            "2025-06-01 10:00:00",
            '"2025-07-01 10:00:00"',
            "NULL",
            "",
        )
        ids = ("1", "2", "003", " 1", "null", '""')
        layouts = {
            "SUBSCRIBERS": {
                "SubscriberID": ids,
                "SubscriberKey": ("k1", "k2", ""),
                "EmailAddress": (" A@Example.test", " ", '"é,""€""\nx"y'),
                "Status": ("Active", "active", "UNSUBSCRIBED", "held", ""),
                "DateUnsubscribed": (*timestamps, "", "", "soon"),
            },
            "UNSUBSCRIBES": {
                "SubscriberID": ids,
                "DateUnsubscribed": (*timestamps, "2025-02-30 00:00:00"),
            },
            "RESUBSCRIBES": {
                "IdLead": ("k1", "k2", ""),
                "DtRegistro": (*timestamps * 5, "2025-6-1 10:00:00"),
            },
            "OTHER": {"A": ids, "B": ids},
        }
        receipt_columns = {
            "Id Nota": (*map(str, range(20)), " 007 ", ""),
            "Loja": ("Café", "NULL", '"a,\r\nb"', 'x"y', "\\", "\r."),
            "Valor.Total": (
                "1.005",
                "-2.5",
                "3",
                "",
                "1,5",
                "1e3",
                "999999999999.995",
                "1" * 13,
            ),
            "Data Emissão": (*timestamps[:3] * 3, "", "ontem"),
        }
        for upload_id in range(330):
            if upload_id < 130:
                stream = self.any(*layouts)
                filename = self.mostly(
                    self.any("a.csv", "b.csv"),
                    ".h.csv",
                    "a.CSV",
                    "",
                    "deep/a.csv",
                    odds=0.2,
                )
                path = f"lists/acct{self.random.randrange(9)}/{stream}/{filename}"
                encoding = self.any(
                    "utf-8", "utf-8-sig", "utf-16", "windows-1252", "iso-8859-1"
                )
                content = self._csv(layouts[stream], 0.02).encode(encoding, "replace")
            else:
                day = self.any(
                    "10_20", "10_23", "11_02", "11_02", "11_06", "11_16", "11_31"
                )
                category = self.any("notas_fiscais", "notas_fiscais", "a-b", "a_b")
                timestamped_name = f"{category}_2025_{day}_00_00_00_2025_{day}_{self.any('05_59_59', '06_00_00')}.csv"
                filename = self.mostly(
                    timestamped_name,
                    "x.csv",
                    ".csv",
                    "p_q_r.csv.csv",
                    "a_b_2025_11_01.csv",
                    "x.json",
                    odds=0.2,
                )
                path = self.mostly(
                    f"drop/site {self.random.randrange(3)}/{filename}",
                    filename,
                    odds=0.03,
                )
                content = self._csv(receipt_columns, 0.15).encode(
                    self.mostly("utf-8", "utf-8-sig", "utf-16", "iso-8859-1", odds=0.3)
                )
            yield {
                "upload_id": upload_id,
                "file_path": path,
                "modified_at": datetime(
                    2025, 11, self.any(1, 7, 7, 10, 16, 17, 18), 6, self.any(0, 0, 10)
                ),
                "etag": self.any(None, f"e{upload_id}"),
                "file_bytes": self.mostly(content, content[:-1], odds=0.05),
            }
        yield from EdgeCaseData(seed=11)._member_files(receipt_columns, first_id=330)

    def _member_files(self, receipt_columns: dict[str, tuple], first_id: int):
        member_columns = {"Id Cliente": ("7", "007", " 8", "NULL", "9", "")}
        layouts = {
            "notas_fiscais": receipt_columns
            | member_columns
            | {"Id Nota": (*"abcdefghijk1", ""), "Canal": ("app", "totem", "")},
            "cupons": member_columns | {"id.cupom": (*"123456", "")},
            "cadastro-clientes": {
                "ID-CLIENTE": ("7", "10", ""),
                "Cod Região": ("01", ""),
                "Opt In": ("S", "N", ""),
            },
            "cadastro_clientes": member_columns | {"Opt In": ("wrong table",)},
        }
        for upload_id, category in enumerate([*layouts] * 8, first_id):
            yield {
                "upload_id": upload_id,
                "file_path": f"drop/club {self.random.randrange(9)}/{category}_2025_10_01.csv",
                "modified_at": datetime(2025, self.any(10, 11), 1),
                "file_bytes": self._csv(layouts[category], 0.1).encode(),
            }

    def store_units(self):
        for mall in sorted(set(MALLS)):
            for unit_no in range(60):
                yield {
                    "id_shopping": mall,
                    "id_luc": f"L{unit_no}",
                    "id_luc_planta": self.any(None, " P1", "P1 ", "P2", ""),
                    "ds_tipo_luc": self.any(*TYPES),
                    "ds_subtipo_luc": self.any(*SUBTYPES),
                    "ds_nivel": self.mostly("L1", "L2", None),
                    "id_status": self.mostly("A", "I", None),
                    "qt_metragem": self.any(*AREAS),
                    "vitrine": self.any(None, Decimal("4.5")),
                    "dt_desativacao": self.mostly(None, date(2030, 1, 1)),
                }

    def store_contracts(self):
        for mall in sorted(set(MALLS)):
            for contract_no in range(22):
                yield {
                    "id_shopping": mall,
                    "id_contrato": f"C{contract_no}",
                    "ds_nome_fantasia": self.any(None, "", ' Café "Ü"\n', "Loja 🙂"),
                    "ds_atividade": self.any(None, "Moda"),
                    "dt_fim_formal": self.any(
                        None, date(2025, 9, 30), date(2026, 2, 28), date(2029, 1, 5)
                    ),
                }

    def _store(self) -> dict:
        unit_no = self.random.randrange(48)
        contract_no = self.mostly(unit_no // 2, unit_no // 2 + 1, odds=0.15)
        return {
            "id_shopping": self.any(*MALLS),
            "id_contrato": f"C{contract_no}",
            "id_luc": self.mostly(f"L{unit_no}", "L?", odds=0.01),
        }

    def store_occupancy(self):
        for _ in range(1300):
            row = {
                **self._store(),
                "dt_competencia": self.mostly(self.any(*PERIODS), *BAD_PERIODS),
                "id_tipo": self.mostly("P", "S", None, odds=0.3),
                "ds_tipo_luc": self.any(*TYPES),
                "ds_subtipo_luc": self.any(*SUBTYPES),
                "qt_metragem": self.any(*AREAS),
            }
            yield from [row] * self.mostly(1, 2)

    def store_ledger(self):
        entry_dates = (
            "2023-11-30",
            "2023-12-01",
            "2024-10-31",
            "2024-11-01",
            "2025-03-15",
            "2025-10-31",
            "2025-11-01",
        )
        accounts = (
            "200102",
            "300104",
            "200001",
            "300001",
            "300101",
            "200010",
            "600010",
            "0200001",
            "3001001",
            None,
        )
        for _ in range(4000):
            yield {
                **self._store(),
                **self.mostly({}, {"id_luc": None}, {"id_contrato": None}),
                "entry_kind": self.mostly(self.any("venda", "faturamento"), "VENDA"),
                "dt_competencia": self.mostly(
                    self.any(*PERIODS), *BAD_PERIODS, None, None, odds=0.3
                ),
                "dt_movimento": self.mostly(
                    date.fromisoformat(self.any(*entry_dates)),
                    None,
                    date(2025, 1, 10),
                    date(2025, 1, 11),
                ),
                "id_conta": self.any(*accounts),
                "vl_valor": self.any(
                    None,
                    *map(
                        Decimal, ("0", "0.01", "-0.05", "100", "100", "1234.55", "-300")
                    ),
                ),
            }
