"""Blocking functions called in processes of their own, so that a hung call can be ended.

Python cannot stop a thread, but any process can be killed. Each task has one
helper process, a small one, which starts the calling processes and ends them. A calling
process takes one call after another; one that is still busy at its deadline is
killed, and the next call gets a fresh one. There are never more of them than
calls in flight, and all of them end with the task, however it ends.
"""

from __future__ import annotations

import asyncio
import pickle
import socket
import subprocess
import sys
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark import cloudpickle

from slowcall.operators.callee import READY, Answer

#: What the helper process runs; its modules are found where this process finds them.
_HELPER = "import pickle, sys; sys.path[:] = pickle.load(sys.stdin.buffer); from slowcall.operators.callee import main; main()"


class _Process(NamedTuple):
    number: int
    link: socket.socket


class CallProcesses:
    """The calling processes of one task."""

    def __init__(self, fn: Callable) -> None:
        # one message at a time, and an end when either side is gone
        self._control, theirs = socket.socketpair(socket.AF_UNIX, socket.SOCK_SEQPACKET)
        with theirs:
            command = [sys.executable, "-c", _HELPER, str(theirs.fileno())]
            self._helper = subprocess.Popen(command, stdin=subprocess.PIPE, pass_fds=[theirs.fileno()])
        with self._helper.stdin as stream:
            stream.write(pickle.dumps(sys.path) + cloudpickle.dumps(fn))
        self._idle: list[_Process] = []
        self._links: dict[int, socket.socket] = {}
        self._started = 0

    async def take(self) -> _Process:
        """A process that is ready for a call."""
        if self._idle:
            return self._idle.pop()
        link, theirs = socket.socketpair()
        process = _Process(self._started, link)
        self._started += 1
        self._links[process.number] = link
        with theirs:
            socket.send_fds(self._control, [process.number.to_bytes(8, "big")], [theirs.fileno()])
        link.setblocking(False)
        if await asyncio.get_running_loop().sock_recv(link, 1) != READY:
            raise RuntimeError("a calling process could not start")
        return process

    async def ask(self, process: _Process, args: tuple) -> Answer:
        """The answer to one call; a process that dies over it answers with an error, and cancelling kills it."""
        loop = asyncio.get_running_loop()
        data, size = bytearray(), None
        try:
            await loop.sock_sendall(process.link, pickle.dumps(args))
            while size is None or len(data) < size:
                part = await loop.sock_recv(process.link, 1 << 16)
                if not part:
                    raise ConnectionError
                data += part
                if size is None and len(data) >= 8:
                    size = 8 + int.from_bytes(data[:8], "big")
        except ConnectionError:
            self.end(process)
            return Answer(time.monotonic(), None, ("ProcessEnded", "the call ended its process"))
        except asyncio.CancelledError:
            # only now has the loop let go of the link; closed earlier, its number could pass to a link nobody then watches
            self.end(process)
            raise
        self._idle.append(process)
        return pickle.loads(memoryview(data)[8:])

    def end(self, process: _Process) -> None:
        """Kill a process, whatever it is doing."""
        if link := self._links.pop(process.number, None):
            link.close()
            self._control.send(process.number.to_bytes(8, "big"))

    def close(self) -> None:
        """End all processes and wait until they are gone."""
        self._control.close()
        for link in self._links.values():
            link.close()
        self._helper.wait()
