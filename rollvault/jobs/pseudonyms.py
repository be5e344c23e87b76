"""Track which files of the pseudonymized extract may still contain erased students.

Mapping a row to a student requires the secret, which whoever runs erasures should not have. The store
therefore records which of the extract's folders are verified to exclude every student erased so far. The next
erasure invalidates that record, and the files are reported as leftovers until the secret holder rechecks them.
"""

from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from rollvault.plans.persons import ERASED_STUDENTS
from rollvault.sources.folders import Folder
from rollvault.sources.store import Content, Store

RESEARCH_ATTENDANCE = "research_attendance"


def _get_last_erasure_revision(store: Store) -> str | None:
    return store.files(ERASED_STUDENTS).revision if ERASED_STUDENTS in store else None


@dataclass(frozen=True)
class Release:
    """The current extract's parameters, and the folders that exclude all students erased up to ``erasure``."""

    secret_fingerprint: str | None = None
    min_students: int | None = None
    erasure: str | None = None
    clean_folders: list[str] = field(default_factory=list)

    @classmethod
    def of(cls, store: Store) -> "Release":
        """What a store has noted; nothing if it has released no extract."""
        return cls(**store.progress.get(RESEARCH_ATTENDANCE, {}))

    def still_clean(self, store: Store) -> list[str]:
        """Return the verified folders, or an empty list if a later erasure has invalidated them."""
        return (
            self.clean_folders
            if self.erasure == _get_last_erasure_revision(store)
            else []
        )


def publish_sanitized_extract(
    store: Store, extract: Content, **release_params: Any
) -> DataFrame:
    """Atomically publish an extract that already excludes all erased students and mark it as verified."""
    files = store.stage(RESEARCH_ATTENDANCE, extract)
    previous_release = Release.of(store)
    clean_folders = sorted({*previous_release.still_clean(store), *files.paths})
    release = replace(
        previous_release,
        erasure=_get_last_erasure_revision(store),
        clean_folders=clean_folders,
        **release_params,
    )
    store.publish(
        {RESEARCH_ATTENDANCE: files}, progress={RESEARCH_ATTENDANCE: asdict(release)}
    )
    return store[RESEARCH_ATTENDANCE]


def list_unverified_folders(store: Store) -> dict[str, list[str]]:
    """List unverified folders, split into ``pseudonymous`` (still read) and ``superseded`` (no longer read)."""
    current = set(
        store.files(RESEARCH_ATTENDANCE).paths if RESEARCH_ATTENDANCE in store else []
    )
    written = set(Folder(store.spark, store.path).leaves(f"{RESEARCH_ATTENDANCE}/*"))
    clean_folders = set(Release.of(store).still_clean(store))
    return {
        "pseudonymous": sorted(current - clean_folders),
        "superseded": sorted(written - current - clean_folders),
    }
