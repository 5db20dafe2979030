"""Page store that other jobs can read instead of the raw fetches."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from pricelens.operators import page_store
from pricelens.sources.outputs import Output


class PageStore:
    """Manages the `page_store` and `fetch_ledger` tables in an output directory."""

    def __init__(self, output: Output):
        self._copies = output.batch_table(
            "page_store",
            page_store.SNAPSHOT_SCHEMA,
            page_store.combine_copies,
            ["kind"],
        )
        self._ledger = output.batch_table(
            "fetch_ledger", page_store.LEDGER_SCHEMA, DataFrame.distinct
        )

    def upsert(self, pages: Mapping[str, DataFrame]) -> None:
        """Upsert the fetches in `pages` that are not yet recorded in the ledger."""
        fetches = page_store.union_page_tables(pages)
        batch_id = uuid.uuid4().hex
        if self._ledger.batches():
            incoming_keys = fetches.select(*page_store.FETCH_KEY)
            existing_keys = self._ledger.read().select(*page_store.FETCH_KEY)
            if incoming_keys.subtract(existing_keys).isEmpty():
                return
            fetches = page_store.exclude_fetches(
                fetches, incoming_keys.intersect(existing_keys)
            )
        # Commit the ledger last, because a fetch recorded there is never reprocessed.
        self._copies.apply(batch_id, page_store.decode_latest_snapshots(fetches))
        self._ledger.apply(batch_id, page_store.build_ledger_entries(fetches))

    def describe(self) -> DataFrame:
        """Return one row per page with its fetch counts and current snapshot metadata."""
        return page_store.describe(self._ledger.read(), self._copies.read())

    def page_table(self, kind: str) -> DataFrame:
        """Return pages of one kind in their input table's schema, excluding superseded snapshots."""
        return page_store.to_page_table(self._ledger.read(), self._copies.read(), kind)
