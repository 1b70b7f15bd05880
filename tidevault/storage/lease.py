"""A file-based lease that prevents concurrent runs of a job on the same store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from tidevault.storage.store import TableStore


class AlreadyRunningError(RuntimeError):
    """Another run of the job is active."""


@contextmanager
def single_run(
    store: TableStore, job: str, expiry_seconds: float = 300
) -> Iterator[None]:
    """Hold the job's lease for the duration of the `with` block, or raise `AlreadyRunningError`.

    Each run writes its lease file before checking for others, so at least one of two concurrent runs detects
    the conflict. A heartbeat renews the lease; if the run is killed, the lease expires and needs no cleanup.
    """
    lease_folder = f"{store.root}/_leases/{job}"
    lease_id = uuid4().hex
    lease_path = f"{lease_folder}/{lease_id}"
    app_id = store.spark.sparkContext.applicationId
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(expiry_seconds / 5):
            store.files.write_text(lease_path, app_id)

    store.files.write_text(lease_path, app_id)
    heartbeat = Thread(target=renew_lease, name=f"{job}-lease", daemon=True)
    heartbeat.start()
    try:
        renewal_times = store.files.modification_times(lease_folder)
        started_at = renewal_times.pop(lease_id)
        if any(
            started_at - renewed_at < expiry_seconds
            for renewed_at in renewal_times.values()
        ):
            raise AlreadyRunningError(f"{job} is already running on {store.root}")
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        store.files.remove_own(lease_path)
