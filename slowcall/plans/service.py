"""Stand-in services for the example jobs.

The jobs need a service to call.  These answer from the request's own data,
so outcomes are reproducible: a request whose cost reaches ``hang_from_ms``
never gets an answer (only a deadline ends the wait), a malformed request is
rejected, and everything else is answered at once.  They are coroutines, so a
deadline cancels a hung request instead of leaving a thread behind.
"""

from __future__ import annotations

import asyncio
import signal
import time

from slowcall.text import format_result_text


class ServiceRejected(ValueError):
    """The service refused a malformed request."""


class ClientTimeout(Exception):
    """The service's own client gave up on a request."""


class StandInService:
    """Answers ``[key | cost]`` at once for cheap requests and never for costly ones.

    ``hang_from_ms``: costs at or above it never answer (``None``: all answer).
    ``client_timeout_ms``: costs at or above it fail at once with the client's
    own :class:`ClientTimeout`, for callers that rely on the client's timeout.
    """

    def __init__(self, hang_from_ms: int | None = None, client_timeout_ms: int | None = None):
        self.hang_from_ms = hang_from_ms
        self.client_timeout_ms = client_timeout_ms

    async def __call__(self, key: str | None, cost_ms: int | None) -> str:
        if key is None or cost_ms is None or cost_ms < 0:
            raise ServiceRejected(f"malformed request: key={key!r}, cost_ms={cost_ms!r}")
        if self.client_timeout_ms is not None and cost_ms >= self.client_timeout_ms:
            raise ClientTimeout(f"client gave up after {self.client_timeout_ms} ms")
        if self.hang_from_ms is not None and cost_ms >= self.hang_from_ms:
            await asyncio.Event().wait()
        return format_result_text(key, cost_ms)


class HangingClient:
    """A blocking client of the same service: costs at or above ``hang_from_ms`` block it for ever, deaf to signals."""

    def __init__(self, hang_from_ms: int):
        self.hang_from_ms = hang_from_ms

    def __call__(self, key: str | None, cost_ms: int | None) -> str:
        if key is None or cost_ms is None or cost_ms < 0:
            raise ServiceRejected(f"malformed request: key={key!r}, cost_ms={cost_ms!r}")
        if cost_ms >= self.hang_from_ms:
            signal.signal(signal.SIGTERM, signal.SIG_IGN)
            while True:
                time.sleep(3600)
        return format_result_text(key, cost_ms)


class BackupService:
    """Another replica of the service, which answers requests of even cost at once and others never."""

    async def __call__(self, key: str | None, cost_ms: int) -> str:
        if cost_ms % 2:
            await asyncio.Event().wait()
        return format_result_text(key, cost_ms)


class RecordService:
    """The same service called with a whole record (a dict with ``key`` and ``cost_ms``)."""

    def __init__(self, service: StandInService):
        self.service = service

    async def __call__(self, record: dict | None) -> str:
        record = record or {}
        return await self.service(record.get("key"), record.get("cost_ms"))


class EventService:
    """Enrichment of an event: slow for every thousandth id ending in 7, failing on error events.

    Ids whose remainder modulo 1000 is 7 block for ``slow_s`` seconds; events of
    type ``error`` raise; the rest answer at once with the event's key.
    """

    def __init__(self, slow_s: float = 5.0):
        self.slow_s = slow_s

    async def __call__(self, event_id: int | None, event_type: str | None) -> str:
        if event_id is not None and event_id > 0 and event_id % 1000 == 7:
            await asyncio.sleep(self.slow_s)
        if event_type == "error":
            raise ServiceRejected(f"event {event_id} is an error event")
        return str(event_id)


class CustomerService:
    """Looks up a customer by number: numbers ending in 07 never answer, those ending in 13 fail."""

    async def __call__(self, customer: int) -> str:
        number = str(customer)
        if number.endswith("07"):
            await asyncio.Event().wait()
        if number.endswith("13"):
            raise ServiceRejected(f"no customer {number}")
        return f"customer {number}"
