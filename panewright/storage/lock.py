"""A lease-based lock that prevents concurrent runs of a job across processes and machines."""

from __future__ import annotations

import logging
import os
import socket
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from panewright.storage.filesystem import OwnedPath, StoragePath

LEASE_SECONDS = 300.0

_PID_NAMESPACE_PATH = "/proc/self/ns/pid"

log = logging.getLogger(__name__)


class AlreadyRunningError(RuntimeError):
    """Another run holds the lock."""


@contextmanager
def exclusive(
    folder: StoragePath, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire the lock in ``folder``, or raise :class:`AlreadyRunningError`.

    Each run writes its own lock file (ticket) before checking for others, so at least one of two concurrent runs
    backs off. This needs no atomic create and works on object stores. A heartbeat renews the holder's lease. A killed
    run's lock file is ignored once its lease expires, or immediately if its process is known to be dead.
    """
    ticket = OwnedPath(folder, f"{get_machine_id()}@{os.getpid()}@run")
    ticket.write_text("")
    try:
        mtimes = folder.children()
        now = mtimes.pop(ticket.name)
        holders = [
            name
            for name, mtime in mtimes.items()
            if now - mtime < lease_seconds and _owner_may_be_alive(name)
        ]
        if holders:
            raise AlreadyRunningError(f"{folder} is held by {', '.join(holders)}")
        with _lease_heartbeat(ticket, lease_seconds / 5):
            yield
    finally:
        ticket.remove()


def get_machine_id() -> str:
    """Return the host name and PID namespace. Containers can share a host name but not see each other's processes."""
    namespace = (
        os.stat(_PID_NAMESPACE_PATH).st_ino
        if os.path.exists(_PID_NAMESPACE_PATH)
        else 0
    )
    return f"{socket.gethostname()}-{namespace}"


@contextmanager
def _lease_heartbeat(ticket: StoragePath, interval: float) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(interval):
            try:
                ticket.write_text("")
            except Py4JError:
                log.warning(
                    "could not renew %s; trying again in %.0f s",
                    ticket,
                    interval,
                    exc_info=True,
                )

    thread = threading.Thread(target=renew_lease, name="lock-renewal", daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _owner_may_be_alive(ticket_name: str) -> bool:
    machine_id, _, rest = ticket_name.partition("@")
    if machine_id != get_machine_id() or not os.path.exists(_PID_NAMESPACE_PATH):
        return True
    return os.path.isdir(f"/proc/{rest.partition('@')[0]}")
