"""The load watermark: one saved purchase time, yyyy-MM-dd HH:mm:ss.

Each save is a new one-line JSON file in the table store, written under a
temporary name and renamed into place, so a save is all or nothing. A missing,
unreadable or empty state loads as None, which means a full load.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import functions as F

from starmart.functions.times import TIMESTAMP_TEXT
from starmart.plans.warehouse import TableStore

log = logging.getLogger(__name__)

WATERMARK_TABLE = "watermark"
_PY_FORMAT = "%Y-%m-%d %H:%M:%S"


def _valid(value: str | None) -> str | None:
    if value is None or not str(value).strip():
        return None
    try:
        return dt.datetime.strptime(str(value).strip(), _PY_FORMAT).strftime(_PY_FORMAT)
    except ValueError:
        return None


def _state_dir(store: TableStore) -> str:
    return f"{store.root}/{WATERMARK_TABLE}"


def load_watermark(store: TableStore) -> str | None:
    """The saved mark, or None when absent, corrupt or empty.

    Each save is a new file named by its save time; the latest file is the state.
    """
    folder = _state_dir(store)
    try:
        names = [n for n in store.files.list_names(folder) if n.endswith(".json")]
        if not names:
            return None
        value = json.loads(store.files.read_text(f"{folder}/{names[-1]}")).get("last_processed_timestamp")
    except Exception as exc:
        log.warning("watermark state unreadable, treating as a full load: %s", exc)
        return None
    return _valid(value)


def save_watermark(store: TableStore, mark: str | dt.datetime | None) -> None:
    """Save the mark, truncated to seconds, as a new state file.

    Saving None changes nothing.
    """
    if mark is None:
        return
    if isinstance(mark, dt.datetime):
        mark = mark.strftime(_PY_FORMAT)
    value = _valid(mark)
    if value is None:
        raise ValueError(f"not a {TIMESTAMP_TEXT} watermark: {mark!r}")
    name = f"{dt.datetime.now(dt.UTC):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
    store.files.write_text(f"{_state_dir(store)}/{name}", json.dumps({"last_processed_timestamp": value}) + "\n")


def watermark_frame(store: TableStore):
    """The loaded state as a one-row DataFrame (null when no mark)."""
    value = load_watermark(store)
    return store.spark.createDataFrame([(value,)], "last_processed_timestamp string").select(
        F.col("last_processed_timestamp")
    )
