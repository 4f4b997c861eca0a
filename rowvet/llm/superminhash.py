"""SuperMinHash signatures.

Every element visits the slots of the signature in a random order of its own and leaves
its step number plus a random fraction there; a slot keeps the smallest value.  Since an
element's values over the slots are correlated (it takes each rank once), estimates vary
less than with independent hashes.  Once every slot of a text holds less than the next
step number, later steps cannot change it, so long texts need only one or two steps.

All elements of a group of texts take a step together.
"""

from __future__ import annotations

import numpy as np

from rowvet.llm.shingles import mix

FRACTION_BITS = 24
GROUP_ELEMENTS = 100_000
GOLDEN = 0x9E3779B97F4A7C15


def _group(sets: list[np.ndarray], slots: int) -> np.ndarray:
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    signature = np.full((len(sets), slots), np.uint32(0xFFFFFFFF))
    order = None  # of each element still at work: the slots it will visit
    for step in range(slots):
        draw = mix(elements + np.uint64((step + 1) * GOLDEN & 0xFFFFFFFFFFFFFFFF))
        pick = step + ((draw >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:  # the next exchange of a Fisher-Yates shuffle
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        value = np.uint32(step << FRACTION_BITS) | (draw & np.uint64((1 << FRACTION_BITS) - 1)).astype(np.uint32)
        np.minimum.at(signature.reshape(-1), owner * slots + slot, value)
        unfinished = signature.max(axis=1) >= np.uint64((step + 1) << FRACTION_BITS)
        if not unfinished.any():
            break
        stay = unfinished[owner]
        elements, owner = elements[stay], owner[stay]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick[stay]] = 0
        else:
            order = order[stay]
    return signature


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values (at most 255) for each non-empty set of 64-bit hashes."""
    parts, start, total = [], 0, 0
    for i, s in enumerate(sets):
        total += len(s)
        if total >= GROUP_ELEMENTS or i == len(sets) - 1:
            parts.append(_group(sets[start : i + 1], slots))
            start, total = i + 1, 0
    return np.concatenate(parts) if parts else np.zeros((0, slots), np.uint32)
