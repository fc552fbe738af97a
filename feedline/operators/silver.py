"""Silver layer straight from the landed record tables.

Records are bound to their own file's header (see ``feedline.sources.landed``), then
cleansed, cast, filtered and deduplicated by the feed's contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedline.contracts import Contract
from feedline.operators.conform import cleanse_and_cast, conform_typed
from feedline.sources.landed import bind_records


def typed_records(
    files: DataFrame,
    records: DataFrame,
    contract: Contract,
    keep: Sequence[str] = (),
    distinct: bool = True,
) -> DataFrame:
    """Every landed record, bound, cleansed and cast, before any deduplication by key.

    Columns: ``file_id, row_no, *keep, *contract columns``.  ``distinct`` collapses a
    ``(file_id, row_no)`` stored twice.
    """
    bound = bind_records(records, files, contract.names, keep=tuple(keep), distinct_records=distinct)
    return cleanse_and_cast(bound, contract, keep=("file_id", "row_no", *keep))


def silver(files: DataFrame, records: DataFrame, contract: Contract) -> DataFrame:
    """The feed's silver rows.  Copies of a stored-twice record are identical, so the
    per-key dedupe absorbs them and no separate ``(file_id, row_no)`` pass is needed."""
    return conform_typed(typed_records(files, records, contract, distinct=False), contract)
