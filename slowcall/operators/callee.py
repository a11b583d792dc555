"""The side of isolated calls that runs in other processes: the calling ones, and the one that starts and ends them.

Every hung call costs a new process, and starting one takes longer the more its
parent has loaded. So this module imports little, and so should modules whose
functions are called.
"""

from __future__ import annotations

import ctypes
import gc
import os
import pickle
import signal
import socket
import sys
import time
from collections.abc import Callable
from typing import Any, NamedTuple

READY = b"r"
_DIE_WITH_PARENT = 1  # PR_SET_PDEATHSIG
_prctl = ctypes.CDLL(None).prctl


def die_with_parent() -> None:
    _prctl(_DIE_WITH_PARENT, signal.SIGKILL)


class Answer(NamedTuple):
    """What a function returned or raised, and when it finished."""

    finished: float
    value: Any = None
    error: tuple[str, str] | None = None


def _serve(link: socket.socket, fn: Callable) -> None:
    """Call ``fn`` for one set of arguments after another, in a process of its own."""
    link.sendall(READY)
    with link.makefile("rwb") as stream:
        while True:
            try:
                args = pickle.load(stream)
            except EOFError:
                return
            try:
                value, error = fn(*args), None
            except BaseException as exc:  # even an exit ends this call only
                value, error = None, (type(exc).__name__, str(exc))
            finished = time.monotonic()
            try:
                data = pickle.dumps(Answer(finished, value, error))
            except Exception as exc:  # a result that cannot leave the process
                data = pickle.dumps(Answer(finished, None, (type(exc).__name__, str(exc))))
            stream.write(len(data).to_bytes(8, "big") + data)
            stream.flush()


def _in_child(work: Callable, *args: Any) -> int:
    """Run ``work`` in a forked process that ends with it and with its parent; returns the process id."""
    pid = os.fork()
    if pid:
        return pid
    try:
        die_with_parent()
        work(*args)
    finally:
        os._exit(0)


def start_and_end(control: socket.socket, fn: Callable) -> None:
    """Start a calling process for each link that arrives, and end those whose number arrives without one."""
    for number in (signal.SIGCHLD, signal.SIGTERM, signal.SIGHUP):
        signal.signal(number, signal.SIG_DFL)
    signal.signal(signal.SIGINT, signal.SIG_IGN)
    gc.disable()
    gc.freeze()
    running: dict[bytes, int] = {}
    ending: list[int] = []

    def end(pid: int) -> None:
        os.kill(pid, signal.SIGKILL)
        ending.append(pid)

    while True:
        number, links, _, _ = socket.recv_fds(control, 8, 1)
        if not number:
            break
        if links:
            link = socket.socket(fileno=links[0])
            running[number] = _in_child(_serve, link, fn)
            link.close()
        else:
            end(running.pop(number))
        # a killed process frees its memory while the next one starts
        ending[:] = [pid for pid in ending if not os.waitpid(pid, os.WNOHANG)[0]]
    for pid in running.values():
        end(pid)
    for pid in ending:
        os.waitpid(pid, 0)


def main() -> None:
    """Take the called function from standard input, and links from the socket that the first argument numbers."""
    die_with_parent()
    control = socket.socket(fileno=int(sys.argv[1]))
    start_and_end(control, pickle.load(sys.stdin.buffer))
