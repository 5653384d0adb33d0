"""Find stored days whose source rows were corrected, and replace only those."""

from __future__ import annotations

from daytide.operators.fingerprints import day_fingerprints
from daytide.operators.slicing import project, slice_days
from daytide.plans.lifecycle import Dataset, force_rebuild
from daytide.store.daystore import DayStore


def changed_days(store: DayStore, ds: Dataset) -> dict[int, bool]:
    """For each stored day, whether its source rows differ from those stored in any value or number.

    Fingerprints logged when the days were written are compared with those of the
    source, which is read once; stored rows are not read again.  The order of
    rows doesn't matter.  A capped dataset keeps arbitrary rows, so it can't be compared.
    """
    if ds.spec.row_limit:
        raise ValueError(f"{ds.name} stores at most {ds.spec.row_limit} rows a day, which can't be compared with its source")
    stored = store.fingerprints(ds.name)
    rows = project(slice_days(store.spark.table(ds.source_table), sorted(stored), store.key), ds.columns) if stored else None
    source = {r[0]: r["fingerprint"] for r in day_fingerprints(rows, store.key).collect()} if stored else {}
    return {d: source.get(d, "") != fingerprint for d, fingerprint in sorted(stored.items())}


def rebuild_changed(store: DayStore, ds: Dataset) -> dict[int, int]:
    """Replace the stored days whose source changed; returns their rows.

    Each day changes over in one step and is logged afterwards.  A run that stops in
    between leaves whole days, and the next one finds those still to do.
    """
    changed = [d for d, differs in changed_days(store, ds).items() if differs]
    return force_rebuild(store, ds, changed, fingerprints=True) if changed else {}
