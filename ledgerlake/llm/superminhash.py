"""SuperMinHash signatures of hashed sets, for many sets at once.

Every element visits the registers in a random order of its own and offers the
register of its ``j``-th visit the value ``j`` plus a random fraction; a register
keeps the least value offered.  Because the visits of one element never repeat a
register, the share of equal registers estimates the Jaccard similarity with less
variance than independent minima.  Later visits offer larger values, so a set is
finished as soon as no register holds more than ``j``.
"""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.words import mix

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
_FRACTION_BITS = 48
_FRACTION = _U((1 << _FRACTION_BITS) - 1)


def signatures(elements: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """One row of ``registers`` values per set; an empty set's registers hold the largest value.

    Set ``i`` holds ``elements[bounds[i]:bounds[i + 1]]``.
    """
    sets = len(bounds) - 1
    least = np.full((sets, registers), np.iinfo(np.uint64).max, np.uint64)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(sets, dtype=np.int64), np.diff(bounds))
    order = None
    for visit in range(registers):
        if not len(elements):
            break
        draw = mix(elements + _U(_STEP * (visit + 1) & _WORD))
        swap = visit + ((draw >> _U(_FRACTION_BITS)).astype(np.int64) * (registers - visit) >> 16)
        if order is None:
            register = swap
        else:
            row = np.arange(len(elements)) * registers
            cells = order.reshape(-1)
            register = cells[row + swap].astype(np.int64)
            cells[row + swap] = cells[row + visit]
        np.minimum.at(flat, owner * registers + register, (draw & _FRACTION) | _U(visit << _FRACTION_BITS))
        live = np.unique(owner)
        open_sets = np.zeros(sets, bool)
        open_sets[live] = (least[live].max(axis=1) >> _U(_FRACTION_BITS)) > visit
        more = open_sets[owner]
        elements, owner = elements[more], owner[more]
        if order is None:
            order = np.tile(np.arange(registers, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), swap[more]] = 0
        else:
            order = order[more]
    return least
