"""SuperMinHash signatures (Ertl 2017) of sets of 64-bit hashes, for many sets at once.

Every element draws a random permutation of the signature's places. Its step ``j``
offers the value ``j + random`` to the ``j``-th place, and each place keeps the least
offer. Because an element meets every place once, two places never depend on the same
draw, so the estimate of the Jaccard similarity varies less than with independent hash
functions. A set is finished as soon as every place holds less than the next step could
offer, which for a set larger than the signature is after very few steps.
"""

from __future__ import annotations

import numpy as np

from faultline.llm.text_blocks import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.arange(1, 1 << 16, dtype=np.uint64) * _STEP
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def signatures(elements: np.ndarray, begin: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` numbers for each set ``elements[begin[i]:begin[i + 1]]``.

    Repeated elements do not change a signature. The signature of an empty set is all ones bits.
    """
    sets = len(begin) - 1
    least = np.full(sets * places, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(begin))
    order = None
    for j in range(places):
        if not len(elements):
            break
        draw = mix(elements + _STEPS[j])
        pick = j + (((draw & _LOW) * np.uint64(places - j)) >> _HALF).astype(np.int64)
        if j == 0:
            place = pick
            first_pick = pick
        else:
            if order is None:  # the permutations after the first swap
                order = np.tile(np.arange(places, dtype=np.uint16), (len(elements), 1))
                order[np.arange(len(elements)), first_pick] = 0
            rows = np.arange(len(elements))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[rows, j]
        np.minimum.at(least, owner * places + place, (np.uint64(j) << _HALF) | (draw >> _HALF))
        open_sets = least.reshape(sets, places).max(axis=1) >= (np.uint64(j + 1) << _HALF)
        live = open_sets[owner]
        if not live.all():
            elements, owner = elements[live], owner[live]
            if order is not None:
                order = order[live]
            else:
                first_pick = first_pick[live]
    return least.reshape(sets, places)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for every ``rows`` neighbouring places; equal keys make two sets candidates."""
    sets, places = signature.shape
    parts = signature.reshape(sets, places // rows, rows)
    out = np.tile(np.arange(places // rows, dtype=np.uint64), (sets, 1))
    for k in range(rows):
        out = mix(out * _STEP + parts[:, :, k])
    return out
