"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern has one start bit and one bit per byte position, and all patterns are concatenated into a bit vector of
64-bit words. A set bit means the pattern has matched up to that position. Each input byte shifts the vector by one,
keeps the states that accept that byte, and ORs in the states that remain active through a wildcard self-loop.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from studypace.llm.arrays import to_utf8_buffers

# The transition masks take 64 bytes per state, and every task holds a copy.
MAX_STATES = 1 << 20

_WORDS_PER_BATCH = 1 << 18
_ELEMENT_PATTERN = re.compile(
    r"\\(?P<escaped>.)|\[(?P<negated>!?)(?P<members>[^\]]+)\]|(?P<single>.)", re.DOTALL
)
_ANY_BYTE = range(256)
_LEAD_BYTES = range(0xC0, 0x100)
_CONTINUATION_BYTES = range(0x80, 0xC0)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class WildcardMatcher:
    """Matches glob patterns against entire strings.

    ``*`` matches any sequence of characters and ``?`` any single character. ``[a-z0]`` and ``[!a-z0]`` match one
    character inside or outside an ASCII character class. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        compiled = [list(_pattern_states(pattern)) for pattern in patterns]
        self._ends = np.cumsum([len(states) for states in compiled], dtype=np.int64)
        num_states = int(self._ends.max(initial=1))
        if num_states > MAX_STATES:
            raise ValueError(
                f"The patterns need {num_states} states; split them into sets of at most {MAX_STATES}"
            )
        num_words = -(-num_states // 64)
        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, num_words), np.uint64)
        for end, states in zip(self._ends.tolist(), compiled):
            for state, (entry_bytes, loop_bytes) in enumerate(
                states, end - len(states)
            ):
                word = state // 64
                bit = np.uint64(1 << state % 64)
                self._enters[list(entry_bytes), word] |= bit
                self._stays[list(loop_bytes), word] |= bit
                self._initial[word] |= bit * (state == end - len(states))
                self._accepting[word] |= bit * (state == end - 1)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1. Null is treated as an empty string."""
        data, offsets = to_utf8_buffers(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _WORDS_PER_BATCH // len(self._initial))
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan all texts in lockstep and return their final states. Texts must be sorted by descending length."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            current = states[:num_active]
            input_bytes = data[starts[:num_active] + position]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._enters[input_bytes] | current & self._stays[input_bytes]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word]
        lowest_set_bit = 64 * word + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0, np.searchsorted(self._ends, lowest_set_bit, side="right"), -1
        )


def _pattern_states(pattern: str) -> Iterator[tuple[Sequence[int], Sequence[int]]]:
    """Yield, for each state of a pattern, the bytes that enter it from the previous state and its self-loop bytes."""
    entry_bytes, loop_bytes = (), ()
    for element in _ELEMENT_PATTERN.finditer(pattern):
        if element["single"] == "*":
            loop_bytes = _ANY_BYTE
            continue
        for next_state in _element_states(element):
            yield entry_bytes, loop_bytes
            entry_bytes, loop_bytes = next_state
    yield entry_bytes, loop_bytes


def _element_states(element: re.Match) -> list[tuple[Sequence[int], Sequence[int]]]:
    """Return the states that match one character. A wildcard consumes a first byte and any UTF-8 continuation bytes."""
    if element["members"] is None and element["single"] != "?":
        return [
            ((byte,), ()) for byte in (element["escaped"] or element["single"]).encode()
        ]
    chars = element["members"] or ""
    if not chars.isascii():
        raise ValueError(f"A set holds ASCII characters only, unlike {element[0]}")
    members = {
        byte
        for low, high in re.findall(r"(?s)(.)(?:-(.))?", chars)
        for byte in range(ord(low), ord(high or low) + 1)
    }
    if element["members"] and not element["negated"]:
        return [(sorted(members), ())]
    return [([*sorted(set(range(128)) - members), *_LEAD_BYTES], _CONTINUATION_BYTES)]
