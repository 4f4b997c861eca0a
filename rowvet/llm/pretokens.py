"""Where the pieces of a text begin, found with array operations instead of a pattern.

The rules are those of common byte-level vocabularies: English contractions after an
apostrophe; runs of letters, of digits or of other signs, each with one leading space;
and runs of white space, whose last character is left to the piece that follows.

They form a small automaton.  Each character, given its class and what comes next, is a
function from the state before it to the state after it.  Composing functions is
associative, so the states of a whole text come from a scan: inside blocks, over the
blocks, and back into the blocks.  The few functions that can arise are numbered, and a
table holds the number of each composition.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Character classes.
SIGN, LETTER, DIGIT, BLANK, SPACE = range(5)  # BLANK is U+0020, SPACE other white space
# States: what the open piece is.  LEAD is a blank that the next run joins; TWO and ONE
# are contractions with so many letters to come; NEW means that the next character begins a piece.
NEW, IN_LETTERS, IN_DIGITS, IN_SIGNS, LEAD, IN_SPACE, TWO, ONE = range(8)
# Symbols beyond SIGN, LETTER, DIGIT: white space inside a run, its last character before
# other text (blank or not), and apostrophes that begin a contraction of one or two letters.
INNER, LAST_BLANK, LAST_SPACE, SHORT, LONG = range(3, 8)
SYMBOLS = 8
BLOCK = 128
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at the symbol."""
    if symbol == LETTER:
        if state in (TWO, ONE):
            return (ONE if state == TWO else NEW), False
        return IN_LETTERS, state not in (IN_LETTERS, LEAD)
    if symbol == DIGIT:
        return IN_DIGITS, state not in (IN_DIGITS, LEAD)
    if symbol == INNER:
        return IN_SPACE, state != IN_SPACE
    if symbol == LAST_BLANK:
        return LEAD, True
    if symbol == LAST_SPACE:
        return NEW, True
    if state in (IN_SIGNS, LEAD):
        return IN_SIGNS, False
    return {SIGN: IN_SIGNS, SHORT: ONE, LONG: TWO}[symbol], True


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each symbol (the second half restarts at NEW), compositions, values, begins."""
    single = [tuple(step(s, x)[0] for s in range(8)) for x in range(SYMBOLS)]
    single += [(f[NEW],) * 8 for f in single]
    known = {f: i for i, f in enumerate(dict.fromkeys(single))}
    functions = list(known)
    for f in functions:  # grows while it is read, until every composition is known
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    begins = np.array([[step(s, x % SYMBOLS)[1] or x >= SYMBOLS for x in range(2 * SYMBOLS)] for s in range(8)])
    return np.array([known[f] for f in single], np.uint8), compose, np.array(functions, np.uint8), begins


@cache
def classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)), np.uint8
    )
    table[WHITE] = SPACE
    table[0x20] = BLANK
    return table


def _symbols(points: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The automaton's symbol of each character; ``last`` marks the ends of texts."""
    kind = classes()[points]
    symbol = kind.copy()
    white = kind >= BLANK
    text_follows = np.zeros(len(points), bool)
    text_follows[:-1] = ~white[1:]
    text_follows &= ~last
    symbol[white] = INNER
    symbol[white & text_follows] = LAST_SPACE
    symbol[(kind == BLANK) & text_follows] = LAST_BLANK
    marks = np.flatnonzero((points == ord("'")) & ~last)
    first = points[marks + 1]
    symbol[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    inner = marks[~last[marks + 1]]
    pair = points[inner + 1].astype(np.int64) << 32 | points[inner + 2]
    symbol[inner[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return symbol


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in the code points of texts laid end to end.

    ``text_starts`` are the positions of the non-empty texts, the first being 0.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    numbers, compose, values, begins = tables()
    last = np.zeros(len(points), bool)
    last[text_starts[1:] - 1] = True
    last[-1] = True
    symbol = _symbols(points, last)
    symbol[text_starts] += SYMBOLS
    blocks = -(-len(symbol) // BLOCK)
    scan = np.zeros(blocks * BLOCK, np.uint8)
    scan[: len(symbol)] = numbers[symbol]
    scan = np.ascontiguousarray(scan.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        scan[i] = compose[scan[i - 1], scan[i]]
    state = NEW
    entry = np.empty(blocks, np.uint8)
    table = values.tolist()
    for i, f in enumerate(scan[-1].tolist()):
        entry[i] = state
        state = table[f][state]
    before = np.empty((BLOCK, blocks), np.uint8)
    before[0] = entry
    before[1:] = values[scan[:-1], entry]
    return np.flatnonzero(begins[before.T.reshape(-1)[: len(symbol)], symbol])
