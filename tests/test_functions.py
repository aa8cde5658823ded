from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, concat_ws, isnotnull, transform

from atrium.functions import (
    json_values,
    numbers,
    periods,
    plates,
    readable,
    text,
    times,
)
from atrium.operators.frames import literal_frame
from tests.support import at, evaluate


def check(spark, column_fn, cases: dict, input_type: str = "string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, input_type), strict=True))
        == cases
    )


def test_snake_case(spark):
    cases = {
        "SubscriberID": "subscriber_id",
        "HTMLOptIn2Flag": "html_opt_in2_flag",
        "Id Nota": "id _nota",
        "": "",
    }
    check(spark, text.snake_case, cases)


def test_safe_name_keeps_accents(spark):
    check(spark, text.safe_name, {"Data Emissão": "DATA_EMISSÃO", "a-b.c": "A_B_C"})


def test_title_case_matches_python_str_title(spark):
    labels = ["HB20s 1.0 d'oro", "ÉLAN x-tur 16V", "", "  a  b", "4p Mec."]
    check(spark, text.title_case, {label: label.title() for label in labels})


def test_only_exact_null_tokens_become_null(spark):
    check(
        spark,
        text.null_if_token,
        {"NULL": None, "null": None, "": None, "Null": "Null", " ": " "},
    )


def test_parse_year(spark):
    invalid_cases = dict.fromkeys(
        [
            "****",
            "20**",
            "NaN",
            "2019/2020",
            "1899",
            "2101",
            "9" * 40,
            "2020.",
            "-2020",
            None,
        ]
    )
    check(
        spark,
        numbers.parse_year,
        {"2020": 2020, " 2020.9 ": 2020, "01900": 1900, "2100": 2100, **invalid_cases},
    )


def test_parse_reais(spark):
    invalid_cases = dict.fromkeys(
        ["sob consulta", "R$ --", "R$ 1,234,56", "", "1" * 13, "R$\u00a05,00"]
    )
    cases = {
        "R$ 48.250,00": Decimal("48250.00"),
        " R$1,005 ": Decimal("1.01"),
        "-0,005": Decimal("-0.01"),
    }
    check(spark, numbers.parse_reais, cases | invalid_cases)


def test_divide_to_cents_rounds_half_up_without_double_rounding(spark):
    cases = {
        (Decimal("0.05"), Decimal(2)): Decimal("0.03"),
        (Decimal("-0.05"), Decimal(2)): Decimal("-0.03"),
        (Decimal("499999.99"), Decimal(10**8)): Decimal("0.00"),
        (Decimal(1), Decimal(0)): None,
    }
    check(
        spark,
        lambda pair: numbers.divide_to_cents(pair[0], pair[1]),
        cases,
        "array<decimal(15,2)>",
    )


def test_iso_utc_to_local_uses_fixed_offset_even_in_dst_gap(spark):
    invalid_cases = dict.fromkeys(
        [
            "2025-11-31T10:00:00Z",
            "2025-11-14T24:00:00",
            "2025-11-14 03:00:00",
            "0000-01-01T00:00:00",
        ]
    )
    cases = {
        "2025-11-14T03:00:00.999Z": at("2025-11-14 00:00"),
        "2025-09-28T05:30:00": at("2025-09-28 02:30"),
    }
    check(
        spark,
        lambda value: times.to_local(times.parse_iso_utc(value)),
        cases | invalid_cases,
    )


def test_hour_start_ignores_session_time_zone(spark):
    check(
        spark,
        times.hour_start,
        {at("2025-09-28 02:59:59.5"): at("2025-09-28 02:00"), None: None},
        "timestamp_ntz",
    )


def test_time_bucket_is_monotonic(spark):
    timestamps = [
        at("1969-12-31 23:58") + timedelta(seconds=step / 2) for step in range(500)
    ]
    buckets = evaluate(
        spark,
        lambda ts: times.time_bucket(ts, timedelta(minutes=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert buckets == sorted(buckets) and len(set(buckets)) == 5


def test_parse_day_first_date(spark):
    check(
        spark,
        times.parse_day_first_date,
        {"29/02/2024": date(2024, 2, 29), "29/02/2025": None, "1/1/2025": None},
    )


def test_reporting_period_closes_after_tenth_of_month(spark):
    def format_window(as_of_date):
        window = periods.ReportingWindow.as_of(as_of_date)
        return concat_ws(" ", window.period, window.first_day, window.last_day)

    cases = {
        date(2025, 1, 10): "202411 2023-12-01 2024-11-30",
        date(2025, 1, 11): "202412 2024-01-01 2024-12-31",
        date(2024, 3, 31): "202402 2023-03-01 2024-02-29",
    }
    check(spark, format_window, cases, "date")


def test_parse_month_text(spark):
    cases = {
        "MARÇO de 2025 ": [3, 2025],
        "marco de 2025": [None, 2025],
        "maio de 20x5": [5, None],
        "nov/25": [None] * 2,
    }
    check(spark, lambda value: array(*periods.parse_month_text(value)), cases)


def test_plate_normalization_and_formatting(spark):
    check(
        spark,
        plates.queue_plate,
        {" abc-1234 ": "ABC1234", "abc 1234": "ABC 1234", "- a": "A"},
    )
    check(spark, plates.clean_plate, {"\t abc - 1d23\r\n": "ABC1D23", "AB\tC": "AB\tC"})
    check(
        spark,
        plates.plate_format,
        {
            "ABC1234": "old",
            "ABC1D23": "new",
            "ABC1234\n": "invalid",
            "ÁBC1234": "invalid",
        },
    )
    check(spark, plates.display_plate, {"ABC1D23": "ABC-1D23", "???????": None})


def test_human_readable_formatting(spark):
    size_cases = {
        0: "0 B",
        1023: "1023 B",
        2560: "2 kB",
        3584: "4 kB",
        2**20 - 1: "1024 kB",
        5 * 2**18: "1.2 MB",
        2**40: "1024.0 GB",
    }
    check(spark, readable.size_text, size_cases, "bigint")
    check(spark, readable.count_text, {999: "999", 1234567: "1.234.567"}, "bigint")
    check(
        spark,
        readable.duration_text,
        {45.9: "45 sec", 99.0: "1 min 39 sec", 7500.0: "2h 5min"},
        "double",
    )
    percent_cases = {(1, 16): "6.3%", (3, 25): "12.0%", (0, 5): "0.0%", (0, 0): "0%"}
    check(
        spark,
        lambda pair: readable.format_percent(pair[0], pair[1]),
        percent_cases,
        "array<bigint>",
    )


def check_documents(spark, column_fn, cases: dict, quoted=()):
    input_df = literal_frame(spark, [(case,) for case in cases], "text string")
    parsed_df = json_values.with_parsed_json(
        input_df, json_values.quote_numbers(col("text"), quoted)
    )
    assert dict(parsed_df.select("text", column_fn(col("document"))).collect()) == cases


def extract_value(document):
    return json_values.as_struct(document, ["v"])["v"]


def test_json_parser_accepts_only_a_single_valid_object(spark):
    malformed = [
        '{"v":1} x',
        '{"v":1}{}',
        '{"v":1},{}',
        '{"v":1}]}',
        '{"v":1,}',
        "{'v':1}",
        '{"v":NaN}',
        '{"v":01}',
    ]
    other_invalid = [
        "[{}]",
        "null",
        "5",
        '"{}"',
        "",
        None,
        '{"v":"a\nb"}',
        '{"w":[tru]}',
    ]
    cases = {
        "{}": True,
        ' {"v":1,"v":2}\n': True,
        **dict.fromkeys(malformed + other_invalid, False),
    }
    check_documents(spark, isnotnull, cases)


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            json_values.as_text,
            {
                '""': "",
                '"~"': "~",
                r'"a\":\"b:"': 'a":"b:',
                '"5"': "5",
                "5": None,
                "null": None,
            },
        ),
        (
            json_values.as_number,
            {
                "1e2": 100.0,
                '"-2.5"': -2.5,
                '"1e2"': None,
                '" 1"': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            json_values.as_integer,
            {
                "25": 25,
                "25.0": 25,
                '"25.0"': 25,
                "25.5": None,
                "2147483648": None,
                "1e99": None,
            },
        ),
        (
            json_values.is_true,
            {"true": True, '"true"': False, "1": False, "null": False},
        ),
    ],
)
def test_json_accessors_respect_value_types(spark, kind, cases):
    check_documents(
        spark,
        lambda document: kind(extract_value(document)),
        {f'{{"v" : {value}}}': expected for value, expected in cases.items()},
    )


def test_quoted_numbers_preserve_original_text(spark):
    cases = {
        '{"v": -21.7950}': "-21.7950",
        '{"v":1E2}': "1E2",
        '{"v":"x"}': "x",
        "{}": None,
    }
    check_documents(
        spark,
        lambda document: json_values.as_written(extract_value(document)),
        cases,
        quoted=["v"],
    )


def test_json_arrays_and_objects_preserve_original_text(spark):
    values = ['{"pt":"Porta"}', '["~",{"~a":["b:","\\":\\"~"]},1]', "[]"]
    cases = {f'{{"v":{value}}}': value for value in values}
    check_documents(
        spark, lambda document: json_values.as_written(extract_value(document)), cases
    )


def test_non_object_array_element_does_not_invalidate_other_elements(spark):
    def extract_ids(document):
        return transform(
            json_values.as_struct_array(extract_value(document), ["id"])["id"],
            json_values.as_written,
        )

    cases = {
        '{"v":[{"id":1,"id":"a"},5,null,[],{}]}': ["a", *[None] * 4],
        '{"v":{}}': None,
        '{"v":"[]"}': None,
    }
    check_documents(spark, extract_ids, cases)
