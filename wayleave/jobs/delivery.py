"""Export results to stable paths for downstream tools, and list and clean up the copies in a store."""

import uuid
from functools import partial
from typing import NamedTuple

from wayleave.jobs.compensation import published_report
from wayleave.session import run_in_parallel
from wayleave.sources.reports import write_report
from wayleave.sources.schemas import KINDS
from wayleave.sources.store import NotPublishedError, Store

EXPORTS_DIR = "exports"
_PREVIOUS_EXPORTS_DIR = "_earlier_exports"


class StoredCopy(NamedTuple):
    """A stored folder. Its state is "current", "replaced", "exported", or "unpublished" if no release lists it."""

    name: str
    part: str
    state: str


def export_results(store: Store) -> dict[str, str]:
    """Write the current registers as plain Parquet, and their reports, to `exports/<name>`; return those paths.

    All outputs are staged and then renamed into place, so a path never holds a partial result, though
    it is briefly absent. The previous export is retained, and `list_stored_copies` lists it.
    """
    snapshot = store.snapshot()
    folder = store.folder
    writers = {}
    for kind in (kind for kind in KINDS if f"{kind}_all" in snapshot):
        register = snapshot.read(f"{kind}_all")
        writers[f"{kind}_all"] = register.write.parquet
        writers[f"{kind}_report"] = partial(write_report, register, f"{kind}_report")
    if not writers:
        raise NotPublishedError(f"No register is published in {folder.path}")
    if "totals_report" in snapshot:
        writers["totals_report"] = partial(
            write_report, published_report(snapshot, "totals_report"), "totals_report"
        )

    staging_dir = folder.fresh_name("_export")
    try:
        write_tasks = (
            partial(write, folder.locate(f"{staging_dir}/{name}"))
            for name, write in writers.items()
        )
        run_in_parallel(store.spark, *write_tasks)
        for name in writers:
            if folder.exists(f"{EXPORTS_DIR}/{name}"):
                folder.move(
                    f"{EXPORTS_DIR}/{name}",
                    f"{_PREVIOUS_EXPORTS_DIR}/{name}-{uuid.uuid4().hex[:12]}",
                )
            folder.move(f"{staging_dir}/{name}", f"{EXPORTS_DIR}/{name}")
    finally:
        folder.discard(staging_dir)
    return {name: folder.locate(f"{EXPORTS_DIR}/{name}") for name in writers}


def list_stored_copies(store: Store) -> list[StoredCopy]:
    """List every existing folder for each published name, including exports. Does not modify the store."""
    latest, folder = store.snapshot(), store.folder
    state_by_part = {}
    for release_number in range(1, latest.number + 1):
        release = store.as_of(release_number)
        parts = (part for name in release.tables for part in release.parts(name))
        state_by_part |= dict.fromkeys(
            parts, "current" if release_number == latest.number else "replaced"
        )
    stored_parts = (
        (name, f"{name}/{part}")
        for name in sorted(latest.tables)
        for part in folder.names(name)
    )
    old_exports = folder.names(_PREVIOUS_EXPORTS_DIR)
    return [
        *(
            StoredCopy(name, part, state_by_part.get(part, "unpublished"))
            for name, part in stored_parts
        ),
        *(
            StoredCopy(name, f"{EXPORTS_DIR}/{name}", "exported")
            for name in folder.names(EXPORTS_DIR)
        ),
        *(
            StoredCopy(
                part.rpartition("-")[0], f"{_PREVIOUS_EXPORTS_DIR}/{part}", "replaced"
            )
            for part in old_exports
        ),
    ]


def delete_replaced_copies(store: Store) -> list[StoredCopy]:
    """Delete replaced registers and fault tables written by this `Store` instance; return the other replaced copies.

    The library deletes only what it created in the same run. Copies from earlier runs are returned for
    manual cleanup. Current tables are never touched, so an interruption does not affect their readers.
    """
    deletable_tables = {
        f"{kind}_{suffix}" for kind in KINDS for suffix in ("all", "fault")
    }
    remaining = []
    for copy in list_stored_copies(store):
        if (
            copy.state == "replaced"
            and copy.name in deletable_tables
            and store.folder.made(copy.part)
        ):
            store.folder.discard(copy.part)
        elif copy.state == "replaced":
            remaining.append(copy)
    return remaining
