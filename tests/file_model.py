"""Naive pure-Python reference implementations of the file jobs, processing one character and one upload at a time.

Each function named after a query takes the uploads as dictionaries and returns that query's expected rows.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_lowercase, ascii_uppercase, digits

from atrium.files.mailing_lists import STREAM_COLUMNS

LIST_RUNS = (datetime(2025, 11, 10, 6, 10), datetime(2025, 11, 17, 6, 10))
DROP_RUNS = (datetime(2025, 11, 7, 6), datetime(2025, 11, 17, 6))
REBUILD_RUN = datetime(2025, 11, 17, 7)
LIST_VALUE_COLUMNS = (*STREAM_COLUMNS["SUBSCRIBERS"], "id_lead", "dt_registro")


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return ``None`` if it has an unclosed quote."""
    records = []
    record = []
    field = ""
    at_field_start = True
    in_quotes = False
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if in_quotes:
            if pair == '""':
                field, pos = field + '"', pos + 1
            elif char == '"':
                in_quotes = False
            else:
                field += char
        elif char == '"' and at_field_start:
            in_quotes, at_field_start = True, False
        elif char == ",":
            record = [*record, field]
            field = ""
            at_field_start = True
        elif char == "\n" or pair == "\r\n":
            pos += pair == "\r\n"
            if record or not at_field_start:
                records.append([*record, field])
            record, field, at_field_start = [], "", True
        else:
            field, at_field_start = field + char, False
    if record or not at_field_start:
        records.append([*record, field])
    return None if in_quotes else records


def _try_decode(content: bytes, codec: str) -> str | None:
    try:
        return content.decode(codec)
    except UnicodeDecodeError:
        return None


def detect(content: bytes) -> tuple[str, str | None]:
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        codec = "utf-16le" if content[0] == 0xFF else "utf-16be"
        return codec, _try_decode(content[2:], codec)
    if content[:3] == b"\xef\xbb\xbf":
        return "utf-8-sig", _try_decode(content[3:], "utf-8")
    has_c1_bytes = any(0x80 <= byte <= 0x9F for byte in content)
    codecs = ["utf-8", *["windows-1252"] * has_c1_bytes, "iso-8859-1"]
    return next(
        (codec, text)
        for codec in codecs
        if (text := _try_decode(content, codec)) is not None
    )


def to_snake_case(name: str) -> str:
    out = ""
    for prev_char, char, next_char in zip(
        f"\0{name}", name, f"{name[1:]}\0", strict=False
    ):
        starts_word = prev_char in ascii_lowercase + digits or (
            out != "" and next_char in ascii_lowercase
        )
        out += f"_{char}" if char in ascii_uppercase and starts_word else char
    return out.lower()


def sanitize_name(name: str) -> str:
    return re.sub("[ .-]", "_", name.upper())


def parse_strict_timestamp(
    text: str | None, form: str = "%Y-%m-%d %H:%M:%S"
) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, form)
    except (ValueError, TypeError):
        return None
    return timestamp if timestamp.strftime(form) == text else None


def _upload_sort_key(upload: dict) -> tuple:
    return upload["modified_at"], upload["upload_id"]


def file_encoding_detect(uploads):
    for upload in uploads:
        encoding, text = detect(upload["file_bytes"])
        length_and_hash = (
            (None, None)
            if text is None
            else (len(text), hashlib.sha256(text.encode()).hexdigest())
        )
        yield upload["upload_id"], encoding, text is not None, *length_and_hash


def header_name_mapping(uploads):
    for upload in uploads:
        records = split_csv(detect(upload["file_bytes"])[1] or "")
        if records and upload["file_path"].endswith(".csv"):
            for position, name in enumerate(records[0], 1):
                yield upload["upload_id"], position, name, to_snake_case(
                    name
                ), sanitize_name(name)


def _parse_list_folder(upload: dict) -> tuple[str, str] | None:
    parts = upload["file_path"].split("/")
    return (
        (parts[1], parts[2])
        if len(parts) == 4 and parts[0] == "lists" and parts[1] and parts[2]
        else None
    )


def _validate_upload(upload: dict) -> tuple[str, int | None, int | None, list[dict]]:
    text = detect(upload["file_bytes"])[1]
    if text is None:
        return "undecodable", None, None, []
    if (records := split_csv(text)) is None:
        return "unclosed_quote", None, None, []
    if len(records) < 2:
        return "empty", 0, None, []
    columns = [to_snake_case(name) for name in records[0]]
    data = records[1:]
    if len(set(columns)) < len(columns) or not set(columns) <= set(
        STREAM_COLUMNS[_parse_list_folder(upload)[1]]
    ):
        return "bad_header", len(data), None, []
    for record_number, record in enumerate(data, 1):
        if len(record) != len(columns):
            return "bad_width", len(data), record_number, []
    rows = [
        {
            name: value
            for name, value in zip(columns, record, strict=True)
            if value not in ("NULL", "null", "")
        }
        for record in data
    ]
    for record_number, row in enumerate(rows, 1):
        if "dt_registro" in row:
            row["dt_registro"] = parse_strict_timestamp(row["dt_registro"])
            if row["dt_registro"] is None:
                return "bad_value", len(data), record_number, []
    return "ok", len(data), None, rows


def _filter_list_files(uploads):
    for upload in uploads:
        folder = _parse_list_folder(upload)
        if (
            folder
            and folder[1] in STREAM_COLUMNS
            and upload["file_path"].endswith(".csv")
        ):
            yield upload


def csv_strict_check(uploads):
    return [
        (upload["upload_id"], upload["file_path"], *_validate_upload(upload)[:3])
        for upload in _filter_list_files(uploads)
    ]


def _select_latest_snapshots(uploads, run_at) -> dict:
    return {
        _parse_list_folder(upload): upload
        for upload in sorted(_filter_list_files(uploads), key=_upload_sort_key)
        if upload["modified_at"] <= run_at
        and not upload["file_path"].split("/")[-1].startswith(".")
    }


def _get_synced_snapshots(uploads) -> dict:
    snapshots = {}
    for run_at in LIST_RUNS:
        for folder, upload in _select_latest_snapshots(uploads, run_at).items():
            status, _, _, rows = _validate_upload(upload)
            if status == "ok":
                snapshots[folder] = (upload["file_path"], rows, run_at)
    return snapshots


def marketing_list_sync(uploads):
    for folder, (path, rows, run_at) in _get_synced_snapshots(uploads).items():
        for record_number, row in enumerate(rows, 1):
            yield *folder, record_number, path, *map(
                row.get, LIST_VALUE_COLUMNS
            ), run_at


def marketing_run_summary(uploads):
    latest_snapshots = _select_latest_snapshots(uploads, LIST_RUNS[1])
    seen_folders = [
        _parse_list_folder(upload)
        for upload in uploads
        if upload["modified_at"] <= LIST_RUNS[1]
    ]
    for folder in {
        (parsed[0], stream)
        for parsed in seen_folders
        if parsed
        for stream in STREAM_COLUMNS
    }:
        if folder not in latest_snapshots:
            yield *folder, None, "no_data", 0, 0
            continue
        upload = latest_snapshots[folder]
        status, n_records, *_ = _validate_upload(upload)
        if status == "ok":
            yield *folder, upload["file_path"], "success", n_records, len(
                upload["file_bytes"]
            )
        else:
            yield *folder, upload["file_path"], (
                "empty" if status == "empty" else "failed"
            ), 0, 0


def subscriber_change_log(uploads):
    snapshots = defaultdict(dict)
    for upload in sorted(_filter_list_files(uploads), key=_upload_sort_key):
        (account, stream), (status, _, _, rows) = _parse_list_folder(
            upload
        ), _validate_upload(upload)
        if (
            stream == "SUBSCRIBERS"
            and status == "ok"
            and not upload["file_path"].split("/")[-1].startswith(".")
        ):
            subscribers = {
                row["subscriber_id"]: row for row in rows if "subscriber_id" in row
            }
            snapshots[account][upload["modified_at"]] = subscribers
    for account, history in snapshots.items():
        for previous, (modified_at, current) in zip(
            [{}, *history.values()], history.items(), strict=False
        ):
            for subscriber_id in previous | current:
                old, new = previous.get(subscriber_id, {}), current.get(
                    subscriber_id, {}
                )
                if changed_columns := sorted(
                    name for name in old | new if old.get(name) != new.get(name)
                ):
                    change = (
                        ("changed", ",".join(changed_columns))
                        if old and new
                        else ("added" if new else "removed", None)
                    )
                    yield account, modified_at, subscriber_id, *change, old.get(
                        "status"
                    ), new.get("status")


def sync_totals(uploads):
    """Yield each run's timestamp with the total record and byte counts of the snapshots it loads."""
    for run_at in LIST_RUNS:
        valid_uploads = [
            upload
            for upload in _select_latest_snapshots(uploads, run_at).values()
            if _validate_upload(upload)[0] == "ok"
        ]
        yield run_at, sum(_validate_upload(upload)[1] for upload in valid_uploads), sum(
            len(upload["file_bytes"]) for upload in valid_uploads
        )


def mailable_audience(uploads):
    rows = defaultdict(
        list,
        {
            folder: snapshot[1]
            for folder, snapshot in _get_synced_snapshots(uploads).items()
        },
    )
    for account in {account for account, _ in rows}:
        subscribers = {
            row["subscriber_id"]: row
            for row in rows[account, "SUBSCRIBERS"]
            if "subscriber_id" in row
        }
        for subscriber_id, subscriber in subscribers.items():
            unsubscribes = [
                row
                for row in rows[account, "UNSUBSCRIBES"]
                if row.get("subscriber_id") == subscriber_id
            ]
            resubscribes = [
                r
                for r in rows[account, "RESUBSCRIBES"]
                if r.get("id_lead", 0) == subscriber.get("subscriber_key")
            ]
            unsubscribed_at = max(
                filter(
                    None,
                    (
                        parse_strict_timestamp(r.get("date_unsubscribed"))
                        for r in [subscriber, *unsubscribes]
                    ),
                ),
                default=None,
            )
            resubscribed_at = max(
                filter(None, (row.get("dt_registro") for row in resubscribes)),
                default=None,
            )
            status = subscriber.get("status", "").lower()
            email = subscriber.get("email_address", "").strip(" ").lower()
            if (
                unsubscribed_at
                and resubscribed_at
                and resubscribed_at > unsubscribed_at
            ):
                state = "resubscribed"
            elif unsubscribed_at or unsubscribes or status == "unsubscribed":
                state = "unsubscribed"
            else:
                state = "active" if status == "active" else "inactive"
            yield account, subscriber_id, email or None, unsubscribed_at, resubscribed_at, state, bool(
                email
            ) and state in (
                "active",
                "resubscribed",
            )


def _filter_drop_files(uploads) -> list[dict]:
    return sorted(
        (
            u
            for u in uploads
            if re.fullmatch(r"drop/.*\.csv", u["file_path"], re.DOTALL)
        ),
        key=_upload_sort_key,
    )


def _get_latest_uploads(uploads, run_at=datetime.max) -> dict[str, dict]:
    return {
        upload["file_path"]: upload
        for upload in _filter_drop_files(uploads)
        if upload["modified_at"] <= run_at
    }


def _parse_file_name(path: str) -> tuple[str, str, datetime | None, datetime | None]:
    name = path.split("/")[-1]
    date_offsets = [
        n
        for n in range(1, len(name))
        if re.match(r"_\d{4}_\d\d_\d\d", name[n:], re.ASCII)
    ]
    parts = name.replace(".csv", "").split("_")
    category = (
        name[: date_offsets[0]]
        if date_offsets
        else "_".join(parts[:2]) if len(parts) > 1 else "outros"
    )
    timestamps = [
        parse_strict_timestamp(part, "_%Y_%m_%d_%H_%M_%S")
        for part in (name[-44:-24], name[-24:-4])
    ]
    return (
        name,
        category,
        *(timestamps if len(name) > 44 and all(timestamps) else (None, None)),
    )


def _parse_upload(upload: dict) -> tuple[list[str], dict[int, dict[str, str]]] | None:
    """Return the header and the valid records keyed by record number, or ``None`` for an unreadable file."""
    records = split_csv(_try_decode(upload["file_bytes"], "utf-8-sig") or "")
    if not records:
        return None
    columns = [sanitize_name(name) for name in records[0]]
    valid_records = {}
    for record_number, record in enumerate(records[1:], 1):
        if len(record) <= len(columns):
            values = {
                name: record[columns.index(name)].strip(" ")
                for name in columns[: len(record)]
            }
            valid_records[record_number] = {
                name: value for name, value in values.items() if value
            }
    return columns, valid_records


def csv_robust_scan(uploads):
    for path, upload in _get_latest_uploads(uploads).items():
        for record_number, values in (_parse_upload(upload) or ([], {}))[1].items():
            yield from (
                (path, record_number, name, value) for name, value in values.items()
            )


def _iter_category_records(uploads, category: str):
    """Yield the valid records from the latest upload of each file in a category, oldest upload first."""
    for upload in sorted(_get_latest_uploads(uploads).values(), key=_upload_sort_key):
        if _parse_file_name(upload["file_path"])[1] == category and (
            parsed := _parse_upload(upload)
        ):
            yield from parsed[1].values()


def _get_receipt_versions(uploads) -> dict[str, list[tuple]]:
    versions = defaultdict(list)
    for values in _iter_category_records(uploads, "notas_fiscais"):
        amount = values.get("VALOR_TOTAL")
        issued_at = values.get("DATA_EMISSÃO")
        has_invalid_amount = amount and not re.fullmatch(
            r"-?\d{1,12}(\.\d+)?", amount, re.ASCII
        )
        if (
            "ID_NOTA" in values
            and not has_invalid_amount
            and not (issued_at and not parse_strict_timestamp(issued_at))
        ):
            rounded_amount = amount and Decimal(amount).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            row = (
                values.get("ID_CLIENTE"),
                values.get("LOJA"),
                rounded_amount,
                parse_strict_timestamp(issued_at),
                values.get("CANAL"),
            )
            versions[values["ID_NOTA"]].append(row)
    return versions


def csv_tolerant_merge(uploads):
    return [
        (receipt_id, *versions[-1][:-1], len(versions))
        for receipt_id, versions in _get_receipt_versions(uploads).items()
    ]


def member_activity_fact(uploads):
    purchases = defaultdict(list)
    for receipt_id, (
        *_,
        (member_id, _, amount, issued_at, channel),
    ) in _get_receipt_versions(uploads).items():
        purchases[member_id].append((issued_at, receipt_id, channel, amount))
    coupon_owners = {
        row["ID_CUPOM"]: row.get("ID_CLIENTE")
        for row in _iter_category_records(uploads, "cupons")
        if "ID_CUPOM" in row
    }
    profiles = {
        row.get("ID_CLIENTE"): row
        for row in _iter_category_records(uploads, "cadastro-clientes")
    }
    coupon_counts = Counter(coupon_owners.values())
    for member_id in {*purchases, *coupon_counts, *profiles} - {None}:
        amounts = [amount for *_, amount in purchases[member_id] if amount is not None]
        profile = profiles.get(member_id, {})
        issued_at, _, channel, _ = max(
            (purchase for purchase in purchases[member_id] if purchase[0]),
            default=[None] * 4,
        )
        activity = (
            len(purchases[member_id]),
            coupon_counts[member_id],
            sum(amounts) if amounts else None,
            issued_at,
            channel,
        )
        yield member_id, *activity, bool(profile), profile.get(
            "COD_REGIÃO"
        ), profile.get("OPT_IN")


def schema_drift_report(uploads):
    files_by_category = defaultdict(list)
    for path, upload in sorted(_get_latest_uploads(uploads).items()):
        if parsed := _parse_upload(upload):
            files_by_category[_parse_file_name(path)[1]].append(
                (upload["modified_at"], *parsed)
            )
    for category, files in files_by_category.items():
        sample_columns = next((columns for _, columns, records in files if records), [])
        for name in {name for _, columns, _ in files for name in columns}:
            timestamps = [
                modified_at for modified_at, columns, _ in files if name in columns
            ]
            positions = {
                columns.index(name) for _, columns, _ in files if name in columns
            }
            n_populated = sum(
                name in values for _, _, records in files for values in records.values()
            )
            counts = (len(timestamps), len(files) - len(timestamps), len(positions))
            yield category, name, *counts, min(timestamps), max(
                timestamps
            ), n_populated, name in sample_columns


def _get_uploads_per_drop_run(uploads) -> list[dict[str, dict]]:
    """Return the uploads that each run attempts to load, keyed by path."""
    loaded_paths, runs = set(), []
    for run_at in DROP_RUNS:
        pending = {
            path: upload
            for path, upload in _get_latest_uploads(uploads, run_at).items()
            if path not in loaded_paths
            and _get_end_time(upload) >= run_at - timedelta(days=15)
        }
        loaded_paths |= {
            path for path, upload in pending.items() if _parse_upload(upload)
        }
        runs.append(pending)
    return runs


def _get_end_time(upload: dict) -> datetime:
    return _parse_file_name(upload["file_path"])[3] or upload["modified_at"]


def _count_valid_records(upload: dict) -> int | None:
    parsed = _parse_upload(upload)
    return parsed and len(parsed[1])


def file_drop_ingest(uploads):
    manifest = {}
    for run_at, pending in zip(
        DROP_RUNS, _get_uploads_per_drop_run(uploads), strict=True
    ):
        for path, upload in pending.items():
            name, category, start_time, _ = _parse_file_name(path)
            outcome = (
                (_count_valid_records(upload), "success")
                if _parse_upload(upload)
                else (0, "failed")
            )
            timestamps = (start_time, _get_end_time(upload), upload["modified_at"])
            manifest[path] = (
                category,
                path,
                name,
                upload["etag"],
                *timestamps,
                *outcome,
                run_at,
            )
    return manifest.values()


def manifest_todo(uploads):
    first_run, second_run = _get_uploads_per_drop_run(uploads)
    file_counts = defaultdict(int)
    for path, upload in sorted(second_run.items()):
        category = _parse_file_name(path)[1]
        yield category, path, "retry" if path in first_run else "new", _get_end_time(
            upload
        ), file_counts[category] // 50 + 1
        file_counts[category] += 1


def file_drop_run_summary(uploads):
    listed = _get_latest_uploads(uploads, DROP_RUNS[1])
    pending = _get_uploads_per_drop_run(uploads)[1]
    for category in {None, *(_parse_file_name(path)[1] for path in listed)}:
        paths = [
            path for path in listed if category in (None, _parse_file_name(path)[1])
        ]
        attempted = [pending[path] for path in paths if path in pending]
        succeeded = [upload for upload in attempted if _parse_upload(upload)]
        n_rows = sum(map(_count_valid_records, succeeded))
        size = sum(len(upload["file_bytes"]) for upload in succeeded)
        formatted_size = (
            f"{size} B"
            if size < 2**10
            else f"{size / 2**10:.0f} kB" if size < 2**20 else f"{size / 2**20:.1f} MB"
        )
        yield category, len(paths), len(attempted), len(attempted) - len(
            succeeded
        ), n_rows, size, f"{n_rows:,}".replace(",", "."), formatted_size


def file_drop_audit(uploads):
    first_run, second_run = _get_uploads_per_drop_run(uploads)
    attempted = first_run | second_run
    for path, upload in _get_latest_uploads(uploads).items():
        if path not in attempted or not _parse_upload(attempted[path]):
            yield path, "failed" if path in attempted else "missed", upload[
                "upload_id"
            ], 0, _count_valid_records(upload)
        elif attempted[path]["file_bytes"] != upload["file_bytes"]:
            yield path, "changed", upload["upload_id"], _count_valid_records(
                attempted[path]
            ), _count_valid_records(upload)


def file_drop_rebuild(uploads):
    runs = zip(DROP_RUNS, _get_uploads_per_drop_run(uploads), strict=True)
    ingested = {
        path: (upload, run_at)
        for run_at, pending in runs
        for path, upload in pending.items()
    }
    stale_categories = {
        _parse_file_name(path)[1] for path, *_ in file_drop_audit(uploads)
    }
    nonempty_categories = {
        _parse_file_name(path)[1]
        for path, upload in _get_latest_uploads(uploads).items()
        if _count_valid_records(upload)
    }
    categories_to_rebuild = stale_categories & nonempty_categories
    rebuilt = {
        path: (latest, REBUILD_RUN)
        for path, latest in _get_latest_uploads(uploads).items()
        if _parse_file_name(path)[1] in categories_to_rebuild
    }
    for path, (upload, run_at) in (ingested | rebuilt).items():
        status, records = (
            ("success", _parse_upload(upload)[1])
            if _parse_upload(upload)
            else ("failed", {})
        )
        previous_count = (
            _count_valid_records(ingested[path][0]) or 0 if path in ingested else None
        )
        metadata = status, upload["etag"], upload["modified_at"], run_at
        yield _parse_file_name(path)[1], path, *metadata, previous_count, len(
            records
        ), sum(map(len, records.values()))


def stream_file_ingest(uploads):
    manifest, failure_counts = {}, defaultdict(int)
    for upload in _filter_drop_files(uploads):
        path = upload["file_path"]
        if path not in manifest or manifest[path][2] == "failed":
            status = "success" if _parse_upload(upload) else "failed"
            failure_counts[path] += status == "failed"
            manifest[path] = (
                path,
                _parse_file_name(path)[1],
                status,
                upload["upload_id"],
                _count_valid_records(upload) or 0,
                failure_counts[path],
            )
    return manifest.values()


def upload_outcomes(uploads):
    """Count the uploads per day that the stream loads, fails to read or ignores."""
    loaded_paths, counts = set(), Counter()
    for upload in _filter_drop_files(uploads):
        outcome = (
            "ignored"
            if upload["file_path"] in loaded_paths
            else "ok" if _parse_upload(upload) else "unreadable"
        )
        counts[
            datetime.combine(upload["modified_at"], datetime.min.time()), outcome
        ] += 1
        if outcome == "ok":
            loaded_paths.add(upload["file_path"])
    return [(*key, n) for key, n in counts.items()]
