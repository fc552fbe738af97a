"""Small folders of landed tables, made up for tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq

HEADERS = {
    "orders": ["order_id", "customer_id", "order_date", "product", "quantity", "unit_price", "status", "currency"],
    "customers": ["customer_id", "name", "email", "country", "signup_date"],
    "payments": ["payment_id", "order_id", "amount", "method", "paid_at"],
}
TABLES = {"orders": "order_rows", "customers": "customer_rows", "payments": "payment_rows"}


def csv_bytes(header, records) -> bytes:
    lines = [",".join(f'"{v}"' if "," in v else v for v in record) for record in [header, *records]]
    return "".join(f"{line}\n" for line in lines).encode()


def write_feeds(folder: str, landed, sent=()) -> str:
    """``landed``: (file_id, feed, landed day of 2024 or a datetime, records[, header]); ``sent``: rows of ``sent_files``."""
    files, rows = [], {feed: [] for feed in TABLES}
    for file_id, feed, at, records, *header in landed:
        at = at if isinstance(at, dt.datetime) else dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=at - 1)
        files.append((file_id, feed, f"landing/{feed}_{file_id}.csv", header[0] if header else HEADERS[feed], at))
        rows[feed] += [(file_id, i + 1, [str(v) for v in r]) for i, r in enumerate(records)]
    os.makedirs(folder, exist_ok=True)

    def write(name, values, types):
        columns = list(zip(*values)) if values else [()] * len(types)
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types.values())], list(types)), os.path.join(folder, f"{name}.parquet"))

    text, number, time, texts = pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.list_(pa.string())
    write("feed_files", files, {"file_id": number, "feed": text, "path": text, "header": texts, "landed_at": time})
    for feed, table in TABLES.items():
        write(table, rows[feed], {"file_id": number, "row_no": number, "fields": texts})
    write("sent_files", list(sent), {"path": text, "feed": text, "size_bytes": number, "records": number, "content_md5": text, "sent_at": time})
    return folder


def announced(path: str, feed: str, content: bytes, records: int, digest: bool = True):
    return path, feed, len(content), records, hashlib.md5(content).hexdigest().upper() if digest else None, dt.datetime(2024, 1, 1)
