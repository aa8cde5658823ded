"""Compare the CSV parser and text decoder with pure-Python reference implementations on random synthetic input."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, transform

from atrium.files.inspection import detect_encodings
from atrium.operators.frames import literal_frame
from atrium.sources import ranges
from atrium.sources.csv_text import fields, n_fields, read_blocks, with_records
from atrium.sources.encoding import with_decoded_text
from atrium.sources.uploads import list_folder_uploads
from tests.file_model import detect, file_encoding_detect, split_csv
from tests.support import assert_same_rows, collect_dicts


def split_csv_with_spark(spark, texts: list[str]) -> list:
    files_df = with_records(
        literal_frame(spark, enumerate(texts), "place int, text string"), col("text")
    )
    parsed_df = files_df.select(
        "header", "unclosed_quote", transform("records", fields).alias("records")
    ).orderBy("place")
    return [
        (
            None
            if file["unclosed_quote"]
            else [file["header"], *file["records"]] if file["header"] else []
        )
        for file in collect_dicts(parsed_df)
    ]


def test_csv_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    assert split_csv_with_spark(spark, texts) == [split_csv(text) for text in texts]


def test_csv_parser_matches_reference_on_long_random_inputs(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('abé🙂 \\,,,""\r\n\n\0\u2028\x85', k=200))
        for _ in range(300)
    ]
    assert split_csv_with_spark(spark, texts) == [split_csv(text) for text in texts]


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    large_field = 'say "hi",\r\n' * 100_000
    quoted_field = '"' + large_field.replace('"', '""') + '"'
    wide_record = ",".join(['"x"'] * 50_000)
    assert split_csv_with_spark(
        spark, [f"a\n{quoted_field}\n", wide_record, quoted_field[:-1]]
    ) == [[["a"], [large_field]], [["x"] * 50_000], None]


def test_decoder_matches_reference_on_random_bytes(spark):
    rng = random.Random(2)
    boms = [b"", b"", b"\xff\xfe", b"\xfe\xff", b"\xef\xbb\xbf"]
    alphabet = b"\x00\x00A\n\x80\x81\x85\x9f\xa9\xc3\xd8\xdc\xed\xa0\xfe\xff"
    contents = [
        rng.choice(boms) + bytes(rng.choices(alphabet, k=rng.randrange(7)))
        for _ in range(5000)
    ]
    contents += [
        ("é€🙂" * 200_000).encode(codec) for codec in ("utf-16", "utf-8", "utf-8-sig")
    ]
    files_df = literal_frame(spark, enumerate(contents), "place int, file_bytes binary")
    decoded = [
        (file["encoding"], file["text"])
        for file in collect_dicts(with_decoded_text(files_df).orderBy("place"))
    ]
    assert decoded == [detect(content) for content in contents]


def test_detect_encodings_processes_folder_files_by_byte_range(
    spark, monkeypatch, tmp_path
):
    text = "ação € 🙂\r\n" * 40
    contents = [
        text.encode(codec, "replace")
        for codec in ("utf-8", "utf-8-sig", "utf-16", "cp1252", "latin-1")
    ]
    contents += [
        b"",
        b"short",
        text.encode() + b"\xe9",
        text.encode("utf-16") + b"\xdc\xdc" + text.encode("utf-16le"),
    ]
    files = {f"{index}.csv": content for index, content in enumerate(contents)}
    for name, content in (
        files | {"growing.csv": b"x" * 99, "small growing.csv": b"x"}
    ).items():
        (tmp_path / name).write_bytes(content)
    uploads_df = list_folder_uploads(spark, str(tmp_path))
    upload_ids = {
        upload["file_path"]: upload["upload_id"] for upload in collect_dicts(uploads_df)
    }
    for name in upload_ids.keys() - files.keys():
        (tmp_path / name).write_bytes(b"x" * 200)

    monkeypatch.setattr(ranges, "RANGE_BYTES", 16)
    expected_readable = file_encoding_detect(
        {"upload_id": upload_ids[name], "file_bytes": files[name]} for name in files
    )
    expected_unreadable = (
        (upload_ids[name], None, False, None, None)
        for name in upload_ids.keys() - files.keys()
    )
    assert_same_rows(
        detect_encodings(uploads_df), [*expected_readable, *expected_unreadable]
    )


@pytest.mark.parametrize("range_bytes", [4, 6, 32])
def test_read_blocks_handles_range_boundaries_inside_quotes_line_endings_and_characters(
    spark, monkeypatch, range_bytes
):
    rng = random.Random(range_bytes)
    fragments = [
        "a",
        "é",
        "€",
        "🙂",
        ",",
        '"',
        '""',
        ',"x\r\n,y"',
        "\r\n",
        "\n",
        "\r",
        "long plain text",
    ]
    codecs = ["utf-8", "utf-8-sig", "utf-16", "utf-16be", "windows-1252", "iso-8859-1"]
    contents = []
    for codec in codecs * 150:
        text = "\ufeff" * (codec == "utf-16be") + "".join(
            rng.choices(fragments, k=rng.randrange(25))
        )
        contents.append(
            text.encode(codec, "replace")
            + rng.choice([b""] * 9 + [b"\x80" * 5, b"\xdc\xdc"])
        )

    monkeypatch.setattr(ranges, "RANGE_BYTES", range_bytes)
    blocks_df = read_blocks(
        literal_frame(
            spark, enumerate(contents), "upload_id long, file_bytes binary"
        ).repartition(4)
    )
    parsed_df = blocks_df.withColumns(
        {
            "widths": transform("records", n_fields),
            "records": transform("records", fields),
        }
    )
    blocks_by_file = defaultdict(list)
    for block in sorted(collect_dicts(parsed_df), key=lambda block: block["block_no"]):
        blocks_by_file[block["upload_id"]].append(block)
    assert max(map(len, blocks_by_file.values())) > 2

    for upload_id, (_, text) in enumerate(map(detect, contents)):
        first_block, *remaining_blocks = blocks_by_file[upload_id]
        if text is None or (expected := split_csv(text)) is None:
            assert not remaining_blocks and (
                first_block["records"] is None
                if text is None
                else first_block["unclosed_quote"]
            )
            continue
        records = []
        for block in blocks_by_file[upload_id]:
            assert [block["header"]] == (expected[:1] or [None]) and block[
                "unclosed_quote"
            ] is False
            assert (block["rows_before"], block["n_records"]) == (
                len(records),
                len(expected[1:]),
            )
            assert block["widths"] == list(map(len, block["records"]))
            records += block["records"]
        assert records == expected[1:]
