"""Byte-pair encoding (BPE) merges compiled into a deterministic transducer that counts tokens.

A token sequence is the BPE tokenization of its text if and only if every adjacent pair is
compatible, meaning that no merge would have applied across their boundary. See Berglund et al.,
"Constructing a BPE Tokenization DFA" (2024). This gives a nondeterministic automaton over token
boundaries. The subset construction makes it deterministic: a state holds all active hypotheses,
and a transition is annotated with the number of tokens that all of them have now emitted.

States are built lazily, when the corpus first reaches them. The input symbols are bytes, with
`WORD_END` added to the last byte of a word, after which the transducer returns to `START_STATE`.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from math import inf

import numpy as np

WORD_END = 256
# Word separator; leaves the state unchanged and emits nothing.
BLANK = ord(" ")
START_STATE = 0

_NUM_SYMBOLS = 2 * WORD_END
# A state's transitions are stored in pages of 32 symbols; unused pages are never allocated.
_PAGE_BITS = 5
_NUM_PAGES = _NUM_SYMBOLS >> _PAGE_BITS
_PAGE_OFFSET_MASK = (1 << _PAGE_BITS) - 1
_COUNT_BITS = 9
_UNKNOWN = -1

# A partial-token hypothesis: the prefix read so far, a bitmask of the tokens it can still become,
# and the number of preceding tokens not yet counted. Tokens are strings of symbols.
_Guess = tuple[str, int, int]
# The last token and the pending token count if a token ends here, then the active hypotheses.
_State = tuple[str, int, tuple[_Guess, ...]]


class CountingTransducer:
    """The transition table for a list of merges, built lazily as symbols are read."""

    def __init__(self, merges: Sequence[tuple[str, str]]) -> None:
        self._made = {chr(symbol): (-1, "") for symbol in range(_NUM_SYMBOLS)}
        self._merges_after = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            if (
                left not in self._made
                or right not in self._made
                or left + right in self._made
            ):
                raise ValueError(
                    "every merge must make a new token of two earlier ones"
                )
            self._made[left + right] = (rank, right)
            self._merges_after[left].append((right, rank))
        for right_merges in self._merges_after.values():
            right_merges.sort()
        self._tokens = sorted(self._made)
        for name in ("_span", "_followers", "_robbed"):
            setattr(self, name, lru_cache(1 << 15)(getattr(self, name)))
        self.forget()

    def __len__(self) -> int:
        return len(self._states)

    def forget(self) -> None:
        """Clear all states except `START_STATE`; they are rebuilt on demand."""
        self._states: list[_State] = [("", 0, ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._page_of = np.zeros(_NUM_PAGES, np.int32)
        self._cells = np.full(1 << _PAGE_BITS, _UNKNOWN, np.int32)
        self._used_cells = len(self._cells)

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its symbol; return the next states and emitted token counts."""
        transitions = self._look_up(states, symbols)
        if len(missing := np.flatnonzero(transitions == _UNKNOWN)):
            for state, symbol in set(
                zip(states[missing].tolist(), symbols[missing].tolist())
            ):
                self._compile(state, symbol)
            transitions[missing] = self._look_up(states[missing], symbols[missing])
        return transitions >> _COUNT_BITS, transitions & (1 << _COUNT_BITS) - 1

    def run(self, state: int, symbols: list[int]) -> tuple[int, int]:
        """Consume all symbols from `state`; return the final state and emitted token count."""
        total = 0
        for symbol in symbols:
            if self._look_up(state, symbol) == _UNKNOWN:
                self._compile(state, symbol)
            state, emitted = divmod(int(self._look_up(state, symbol)), 1 << _COUNT_BITS)
            total += emitted
        return state, total

    def _look_up(self, states, symbols):
        pages = self._page_of[states * _NUM_PAGES + (symbols >> _PAGE_BITS)]
        return self._cells[pages + (symbols & _PAGE_OFFSET_MASK)]

    def _compile(self, state: int, symbol: int) -> None:
        target, emitted = self._successor(self._states[state], chr(symbol))
        if (target_id := self._numbers.setdefault(target, len(self._states))) == len(
            self._states
        ):
            self._states.append(target)
            self._page_of = _ensure_capacity(
                self._page_of, len(self._states) * _NUM_PAGES, 0
            )
        page = state * _NUM_PAGES + (symbol >> _PAGE_BITS)
        if not self._page_of[page]:
            self._page_of[page] = self._used_cells
            self._used_cells += 1 << _PAGE_BITS
            self._cells = _ensure_capacity(self._cells, self._used_cells, _UNKNOWN)
        self._cells[self._page_of[page] + (symbol & _PAGE_OFFSET_MASK)] = (
            target_id << _COUNT_BITS | emitted
        )

    def _successor(self, state: _State, symbol: str) -> tuple[_State, int]:
        if ord(symbol) == BLANK:
            return state, 0
        last_token, boundary_pending, hypotheses = state
        active = []
        for prefix, candidates, pending in hypotheses:
            start, end = self._span(prefix + symbol)
            if (
                remaining := candidates >> start - self._span(prefix)[0]
                & (1 << end - start) - 1
            ):
                active.append((prefix + symbol, remaining, pending))
        if new_candidates := self._followers(last_token, symbol):
            active.append((symbol, new_candidates, boundary_pending))
        # Tokenization is unique, so exactly one hypothesis is now a complete token.
        ((last_token, _, pending),) = (
            h for h in active if h[1] & 1 and h[0] in self._made
        )
        if ord(symbol) >= WORD_END:
            return self._states[START_STATE], pending + 1
        active = [
            hypothesis for hypothesis in active if hypothesis[:2] != (last_token, 1)
        ]
        emitted = min([pending + 1, *(hypothesis[2] for hypothesis in active)])
        hypotheses = tuple(
            (prefix, candidates, n - emitted) for prefix, candidates, n in active
        )
        return (last_token, pending + 1 - emitted, hypotheses), emitted

    def _span(self, prefix: str) -> tuple[int, int]:
        """Return the range of sorted tokens with `prefix`; bitmasks are relative to its start."""
        return bisect_left(self._tokens, prefix), bisect_left(
            self._tokens, prefix + chr(_NUM_SYMBOLS)
        )

    def _followers(self, token: str, symbol: str) -> int:
        """Return a bitmask of the tokens starting with `symbol` that may follow `token`.

        As merges build `token`, its rightmost subtoken grows. Each such suffix could be merged
        across the boundary until the rank of the merge that creates the next one.
        """
        start, end = self._span(symbol)
        allowed = (1 << end - start) - 1
        suffix = token
        rank_limit = inf
        while suffix:
            right_merges = self._merges_after.get(suffix, [])
            bounds = (
                bisect_left(right_merges, (key,))
                for key in (symbol, symbol + chr(_NUM_SYMBOLS))
            )
            for right, rank in right_merges[slice(*bounds)]:
                if rank < rank_limit:
                    allowed &= ~(
                        self._robbed(right, rank) << self._span(right)[0] - start
                    )
            rank_limit, suffix = self._made[suffix]
        return allowed

    def _robbed(self, prefix: str, rank: int) -> int:
        """Return a bitmask of the tokens ruled out when merge `rank` consumes `prefix`.

        These are the tokens whose leftmost subtoken is still `prefix` at that rank.
        """
        mask, start = 1, self._span(prefix)[0]
        for right, merge_rank in self._merges_after.get(prefix, ()):
            if merge_rank >= rank:
                mask |= (
                    self._robbed(prefix + right, 0)
                    << self._span(prefix + right)[0] - start
                )
        return mask


def count_tokens_by_scan(
    transducer: CountingTransducer, chunks: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the tokens of each text `t`, stored in rows `bounds[t]` to `bounds[t + 1]` of `chunks`.

    All chunks are processed in lockstep, and each becomes a map from its entry state to its exit
    state and a token count. The maps are composed by a parallel scan, which doubles the span of
    every map in each step. Each text must have at least one chunk and end on a word boundary.
    """
    entries, exits, counts = _compute_state_maps(transducer, chunks)
    # Link each entry of a map to the entry of the next map that matches its exit state.
    num_chunks = len(chunks)
    matches = exits[:, None, :] == np.roll(entries, -1, axis=1)[None, :, :]
    is_terminal = ~matches.any(axis=1)
    is_terminal[:, bounds[1:] - 1] = True
    next_entries = matches.argmax(axis=1) * num_chunks + np.arange(1, num_chunks + 1)
    links = np.where(
        is_terminal.ravel(), np.arange(2 * num_chunks), next_entries.ravel()
    )
    partial_sums = np.where(is_terminal, 0, counts).ravel()
    for _ in range(int(np.diff(bounds).max()).bit_length()):
        partial_sums += partial_sums[links]
        links = links[links]
    totals = partial_sums + counts.ravel()[links]

    token_counts = totals[bounds[:-1]]
    terminals = links[bounds[:-1]]
    # Inside a long word such as "aaaa...", the exit state may be missing from the next map.
    for text_index in np.flatnonzero(terminals % num_chunks + 1 < bounds[1:]):
        chunk = terminals[text_index] % num_chunks + 1
        state = int(exits.flat[terminals[text_index]])
        while chunk < bounds[text_index + 1]:
            if state in (entry_states := entries[:, chunk].tolist()):
                entry = entry_states.index(state) * num_chunks + chunk
                terminal, emitted = links[entry], totals[entry]
                chunk = terminal % num_chunks
                state = int(exits.flat[terminal])
            else:
                state, emitted = transducer.run(state, chunks[chunk].tolist())
            token_counts[text_index] += emitted
            chunk += 1
    return token_counts


def _compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return two entry states per chunk with their exit states and counts, as two-row arrays.

    One entry is `START_STATE`, and the other is the previous chunk's exit state from `START_STATE`.
    Runs usually converge within a few symbols, so the second is only followed until it matches the
    first.
    """
    columns = np.ascontiguousarray(chunks.T)
    states = np.full(len(chunks), START_STATE, np.int32)
    counts = np.zeros(len(chunks), np.int64)
    for symbols in columns:
        states, emitted = transducer.advance(states, symbols)
        counts += emitted
    entries = np.stack([np.full_like(states, START_STATE), np.roll(states, 1)])
    exits = np.stack([states, states])
    counts = np.stack([counts, counts])

    unconverged, (first, second) = np.arange(len(chunks)), entries
    for symbols in columns:
        differs = first != second
        unconverged = unconverged[differs]
        first, emitted_first = transducer.advance(first[differs], symbols[unconverged])
        second, emitted_second = transducer.advance(
            second[differs], symbols[unconverged]
        )
        counts[1, unconverged] += emitted_second - emitted_first
    exits[1, unconverged] = second
    return entries, exits, counts


def _ensure_capacity(table: np.ndarray, size: int, fill_value: int) -> np.ndarray:
    return (
        table
        if size <= len(table)
        else np.pad(table, (0, size // 2), constant_values=fill_value)
    )
