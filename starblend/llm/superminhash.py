"""SuperMinHash signatures of many sets at once.

Every element draws a random permutation of the signature's slots and visits
them in that order, one slot per step; at step ``j`` it offers the slot the value
``j + u`` with a random ``u`` in [0, 1). A slot keeps its smallest offer. Two sets
agree in a slot with probability equal to their Jaccard similarity, as in
MinHash, but an element's values are spread over distinct ranks, which lowers the
variance of the share of equal slots. Once every slot of a set holds less than
``j``, no later step can change it and the set is finished: large sets need two
or three steps instead of one per slot.
"""

from __future__ import annotations

import numpy as np

from starblend.llm.text import mix

_STEP = 0x9E3779B97F4A7C15
# Elements whose permutations are held at once. Slots keep their smallest offer, so the
# slices of a large set add up to the same signature.
SLICE = 1 << 18


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """Signatures (``sets`` x ``slots``, infinite for an empty set) of the sets
    whose 64-bit element hashes are given with the number of the set each is in."""
    best = np.full(sets * slots, np.inf)
    for low in range(0, len(elements), SLICE):
        _offer(elements[low : low + SLICE], owner[low : low + SLICE], best, slots)
    return best.reshape(sets, slots)


def _offer(elements: np.ndarray, owner: np.ndarray, best: np.ndarray, slots: int) -> None:
    """Lower the slots in ``best`` to what the elements offer them."""
    order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
    for step in range(slots):
        if not len(elements):
            break
        row = np.arange(len(elements))
        draw = mix(elements + np.uint64((step + 1) * _STEP % (1 << 64)))
        pick = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        slot = order[row, pick]
        order[row, pick] = order[:, step]
        order[:, step] = slot
        value = step + (draw >> np.uint64(32)).astype(np.float64) / 2.0**32
        np.minimum.at(best, owner * slots + slot, value)
        open_sets = best.reshape(-1, slots).max(axis=1) > step + 1
        going = open_sets[owner]
        if not going.all():
            elements, owner, order = elements[going], owner[going], order[going]


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; keys of different bands differ."""
    bits = np.ascontiguousarray(signature).view(np.uint64)
    sets, slots = bits.shape
    bands = slots // rows
    bits = bits[:, : bands * rows].reshape(sets, bands, rows)
    key = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), (sets, bands)).copy()
    for k in range(rows):
        key = mix(key ^ bits[:, :, k]) + np.uint64(k)
    return key.view(np.int64)
