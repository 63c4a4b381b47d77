"""URL filter: all glob rules tried at once by a bit-parallel automaton.

Each rule's characters are bits of a few 64-bit words. One shift and two masks a character
advance every rule, and a whole batch of URLs advances together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands between host and path; neither can hold it.
_BORDER = "#"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{_BORDER}{self.path}*"


class Automaton:
    """Shift-And masks of glob patterns, in which ``*`` is any run of bytes."""

    def __init__(self, globs: list[str]):
        states, stay, final, start = [], [], [], []
        for glob in globs:
            start.append(len(states))
            states.append(None)
            for byte in glob.encode():
                if byte == ord("*"):
                    stay.append(len(states) - 1)
                else:
                    states.append(byte)
            final.append(len(states) - 1)
        self.width = max(1, -(-len(states) // 64))
        self.step = np.zeros((256, self.width), np.uint64)
        for state, byte in enumerate(states):
            if byte is not None:
                self.step[byte] |= self._bits([state])
        self.start, self.stay, self.final = self._bits(start), self._bits(stay), final

    def _bits(self, states: list[int]) -> np.ndarray:
        out = np.zeros(self.width, np.uint64)
        for state in states:
            out[state // 64] |= np.uint64(1) << np.uint64(state % 64)
        return out

    def matches(self, texts: list[str]) -> np.ndarray:
        """Which pattern (column) matches which whole text (row)."""
        data = [x.encode() for x in texts]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(-sizes, kind="stable")
        joined = np.frombuffer(b"".join(data) + b"\0", np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        active = np.tile(self.start, (len(data), 1))
        running = len(data) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
        one, top = np.uint64(1), np.uint64(63)
        for i, n in enumerate(running):
            now = active[:n]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            active[:n] = (moved & self.step[joined[begins[:n] + i]]) | (now & self.stay)
        out = np.zeros((len(data), len(self.final)), bool)
        for k, state in enumerate(self.final):
            out[order, k] = (active[:, state // 64] >> np.uint64(state % 64)) & one == 1
        return out


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[Rule], block: int = 1 << 13) -> Column:
    """Struct of the ``rule`` that fits and its ``verdict``; both null where none fits.

    The longest rule wins, and of equally long ones the first. Hosts and paths are canonical
    parts as ``host_of`` and ``path_of`` give them.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = Automaton([r.glob for r in ranked])
    names = np.array([r.name for r in ranked] + [None], dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + [None], dtype=object)

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        urls = ("." + hosts + _BORDER + paths).tolist()
        found = [np.zeros(0, np.int64)]
        for i in range(0, len(urls), block):
            fits = automaton.matches(urls[i : i + block])
            found.append(np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if len(ranked) else np.full(len(fits), -1))
        best = np.concatenate(found)
        return pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    return judged(host, path)
