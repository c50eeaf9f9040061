"""A small causal self-attention model of subword classes, in numpy.

One attention layer reads the classes before a position; the next class is
predicted in two steps, its group and its place in the group, so that few
numbers are computed per token.  Texts are cut into blocks.  A position sees
its own block up to itself and the whole block before it, so every class of a
text is predicted once, from at least ``BLOCK`` earlier ones if there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from clickpulse.llm import text

GROUPS = 32
CLASSES = GROUPS * GROUPS
# Besides the classes, what stands before a text.
START = CLASSES
BLOCK = 16
WIDTH = 24
NEVER = np.float32(-1e9)
# Blocks that are scored at once; keeps their arrays within a CPU's cache.
CACHED = 128
# Blocks in a row that are learned from together, and such runs per training step, at most.
RUN, BATCH = 8, 32
# Runs that are read at once, to stay in the cache as well, and classes whose slopes are added up at once.
READ, SUMMED = 16, 8
# What is learned for each class: its query, its own effect on the next class, and its key and value for later ones.
QUERY, LAST, KEY, VALUE = (slice(i * WIDTH, (i + 1) * WIDTH) for i in range(4))
KEY_AND_VALUE = slice(KEY.start, VALUE.stop)
SHAPES = {
    "classes": (CLASSES + 1, 4 * WIDTH),
    "place": (BLOCK, 2 * BLOCK),
    # The last row of these is added whatever was read.
    "group": (WIDTH + 1, GROUPS),
    "member": (GROUPS, WIDTH + 1, GROUPS),
}
STARTS = np.cumsum([0, *(math.prod(shape) for shape in SHAPES.values())]).tolist()


class Blocks(NamedTuple):
    """Texts cut into blocks of positions, each text from a new block on."""

    inputs: np.ndarray
    # The class that follows each position; -1: none.
    following: np.ndarray
    # Whether a text begins with the block.
    begins: np.ndarray
    # The position that each class of the texts follows.
    places: np.ndarray


def blocks(classes: np.ndarray, offsets: np.ndarray) -> Blocks:
    """Lays out texts, given as ``classes`` in a row and each text's offsets in them."""
    sizes = np.diff(offsets)
    counts = -(-sizes // BLOCK)
    firsts = np.cumsum(counts) - counts
    places = np.arange(len(classes)) + np.repeat(firsts * BLOCK - offsets[:-1], sizes)
    following = np.full(int(counts.sum()) * BLOCK, -1)
    following[places] = classes
    # Positions after a text's end hold any class, as nothing reads them.
    inputs = np.maximum(np.roll(following, 1), 0)
    begins = np.zeros(len(following) // BLOCK, bool)
    begins[firsts[sizes > 0]] = True
    inputs[::BLOCK][begins] = START
    return Blocks(inputs.reshape(-1, BLOCK), following.reshape(-1, BLOCK), begins, places)


def drawn(*shape: int, seed: int, scale: float) -> np.ndarray:
    """Fixed pseudo-random start weights between minus and plus half of ``scale``."""
    values = text.constants(int(np.prod(shape)), seed) >> np.uint64(40)
    return ((values / 2.0**24 - 0.5) * scale).reshape(shape).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, in place; values above 80 count as 80."""
    if x.size and x.max() > 80:
        np.minimum(x, np.float32(80), out=x)
    np.exp(x, out=x)
    x /= (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(*x.shape[:-1], 1)
    return x


def ordered(classes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all classes from 0 on, ordered by groups of ``size``, and where each group starts there."""
    group = (classes // size).astype(np.uint8)
    cuts = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=256)[: CLASSES // size + 1])])
    return np.argsort(group, kind="stable")[: cuts[-1]], cuts


def summed(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Adds up the rows of each class, as products of small groups of classes with their rows."""
    order, cuts = ordered(classes, SUMMED)
    rows = np.take(rows, order, axis=0)
    is_member = np.zeros((len(order), SUMMED), rows.dtype)
    is_member.ravel()[np.arange(0, is_member.size, SUMMED) + classes[order] % SUMMED] = 1
    out = np.empty((len(cuts) - 1, SUMMED, rows.shape[-1]), rows.dtype)
    for total, (a, b) in zip(out, pairwise(cuts.tolist()), strict=True):
        np.dot(is_member[a:b].T, rows[a:b], out=total)
    return out.reshape(-1, rows.shape[-1])[: CLASSES + 1]


def with_previous(rows: np.ndarray) -> np.ndarray:
    """Each block but the first of a run, with the block before it."""
    runs, count, _, width = rows.shape
    steps = rows.strides
    return as_strided(rows, (runs, count - 1, 2 * BLOCK, width), steps, writeable=False)


def across(rows: np.ndarray) -> np.ndarray:
    """As :func:`with_previous`, with positions along the last axis, which makes products with it faster."""
    runs, count, _, width = rows.shape
    turned = np.ascontiguousarray(rows.reshape(runs, count * BLOCK, width).swapaxes(1, 2))
    run, row, one = turned.strides
    return as_strided(turned, (runs, count - 1, width, 2 * BLOCK), (run, BLOCK * one, row, one), writeable=False)


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights, or their slopes, that lie in one row."""
    return {name: flat[a:b].reshape(shape) for (name, shape), (a, b) in zip(SHAPES.items(), pairwise(STARTS), strict=True)}


class Attention:
    """The model's weights, its training and its scores."""

    def __init__(self) -> None:
        self.flat = np.zeros(STARTS[-1], np.float32)
        weights = self.weights
        for part, seed in ((QUERY, 21), (KEY, 22), (VALUE, 23), (LAST, 24)):
            weights["classes"][:, part] = drawn(CLASSES + 1, WIDTH, seed=seed, scale=0.5)
        weights["group"][:WIDTH] = drawn(WIDTH, GROUPS, seed=25, scale=0.5)
        weights["member"][:, :WIDTH] = drawn(GROUPS, WIDTH, GROUPS, seed=26, scale=0.5)
        later = np.arange(2 * BLOCK) > BLOCK + np.arange(BLOCK)[:, None]
        self.mask = np.where(later, NEVER, np.float32(0))

    @property
    def weights(self) -> dict[str, np.ndarray]:
        """Views of the weights by name."""
        return named(self.flat)

    def attend(self, inputs: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is known of the classes in runs of blocks, the attention of all blocks but the first, and their states."""
        w = self.weights
        rows = np.take(w["classes"], inputs, axis=0)
        shares = rows[:, 1:, :, QUERY] @ across(rows[..., KEY])
        shares += w["place"] + self.mask
        shares[begins[:, 1:], :, :BLOCK] = NEVER
        softmax(shares)
        state = np.ones((*shares.shape[:-1], WIDTH + 1), np.float32)
        np.add(shares @ with_previous(rows[..., VALUE]), rows[:, 1:, :, LAST], out=state[..., :WIDTH])
        return rows, shares, state.reshape(-1, WIDTH + 1)

    def outputs(self) -> np.ndarray:
        """For each group, the weights that predict the group and those that predict its members."""
        w = self.weights
        return np.concatenate([np.broadcast_to(w["group"], w["member"].shape), w["member"]], axis=-1)

    def predicted(self, state: np.ndarray, following: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of all groups and of all members of the right one, and where those of the following class are.

        ``following`` is ordered by group, with the groups between ``cuts``.
        """
        out = np.empty((len(state), 2 * GROUPS), np.float32)
        for weights, (a, b) in zip(self.outputs(), pairwise(cuts[: GROUPS + 1].tolist()), strict=True):
            np.dot(state[a:b], weights, out=out[a:b])
        softmax(out.reshape(-1, GROUPS))
        right = np.stack([following // GROUPS, GROUPS + following % GROUPS])
        return out, right + np.arange(len(state)) * (2 * GROUPS)

    def chances(self, texts: Blocks) -> np.ndarray:
        """The chance of each class of the texts, in order."""
        out = np.ones(texts.following.size, np.float32)
        # Several parts are predicted at once, as their classes are spread over all groups.
        for i in range(0, len(texts.inputs), 8 * CACHED):
            end = min(i + 8 * CACHED, len(texts.inputs))
            states = []
            for j in range(i, end, CACHED):
                run = np.maximum(np.arange(j - 1, min(j + CACHED, end)), 0)[None]
                states.append(self.attend(texts.inputs[run], texts.begins[run])[-1])
            following = texts.following[i:end].ravel()
            order, cuts = ordered(following, GROUPS)
            found, right = self.predicted(np.take(np.concatenate(states), order, axis=0), following[order], cuts)
            out[i * BLOCK + order] = found.ravel()[right].prod(axis=0)
        return out[texts.places]

    def slopes(self, inputs: np.ndarray, following: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The gradient of the mean negative log chance of the classes that follow in all blocks but the first of each run."""
        parts = [slice(i, i + READ) for i in range(0, len(inputs), READ)]
        read = [self.attend(inputs[part], begins[part]) for part in parts]
        following = following[:, 1:].ravel()
        order, cuts = ordered(following, GROUPS)
        state = np.take(np.concatenate([part[-1] for part in read]), order, axis=0)
        error, right = self.predicted(state, following[order], cuts)
        error.ravel()[right] -= 1
        flat = np.empty_like(self.flat)
        out, both = named(flat), np.empty((GROUPS, WIDTH + 1, 2 * GROUPS), np.float32)
        back = np.empty((len(order), WIDTH), np.float32)
        for weights, slope, (a, b) in zip(self.outputs(), both, pairwise(cuts[: GROUPS + 1].tolist()), strict=True):
            np.dot(state[a:b].T, error[a:b], out=slope)
            np.dot(error[a:b], weights[:WIDTH].T, out=back[a:b])
        out["group"][:], out["member"][:] = both[..., :GROUPS].sum(axis=0), both[..., GROUPS:]
        into = np.zeros((len(following), WIDTH), np.float32)
        into[order] = back
        into = into.reshape(len(inputs), -1, BLOCK, WIDTH)
        slope = np.empty((*inputs.shape, 4 * WIDTH), np.float32)
        out["place"][:] = sum(self.back(*known[:2], into[part], slope[part]) for part, known in zip(parts, read, strict=True))
        out["classes"][:] = summed(slope.reshape(-1, 4 * WIDTH), inputs.ravel())
        flat /= max(1, len(order))
        return flat

    def back(self, rows: np.ndarray, shares: np.ndarray, into: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """Takes the slopes of states back to what was read, into ``slope``, and returns those of the places."""
        change = into @ across(rows[..., VALUE])
        change -= np.einsum("...k,...k->...", shares, change)[..., None]
        change *= shares
        slope[:, 0, :, : KEY.start] = 0
        slope[:, 1:, :, LAST] = into
        np.matmul(change, with_previous(rows[..., KEY]), out=slope[:, 1:, :, QUERY])
        found = np.empty((*shares.shape[:2], 2 * BLOCK, 2 * WIDTH), np.float32)
        np.matmul(change.swapaxes(-1, -2), rows[:, 1:, :, QUERY], out=found[..., :WIDTH])
        np.matmul(shares.swapaxes(-1, -2), into, out=found[..., WIDTH:])
        # Each block was read by itself and by the next one.
        found[:, :-1, BLOCK:] += found[:, 1:, :BLOCK]
        slope[:, 0, :, KEY_AND_VALUE] = found[:, 0, :BLOCK]
        slope[:, 1:, :, KEY_AND_VALUE] = found[:, :, BLOCK:]
        return change.sum(axis=(0, 1))

    def train(self, parts: Iterable[Blocks], rate: float) -> int:
        """Adam steps over all blocks of each part, in a fixed shuffled order.

        Returns how many following classes were learned from.
        """
        first, second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        step = seen = 0
        for part in parts:
            runs = -(-len(part.inputs) // RUN)
            order = np.argsort(text.constants(runs, seed=27))
            for chosen in np.array_split(order, -(-runs // BATCH)) if runs else ():
                step += 1
                run = chosen[:, None] * RUN + np.arange(-1, RUN)
                there = np.clip(run, 0, len(part.inputs) - 1)
                following = np.where((run == there)[..., None], part.following[there], -1)
                slope = self.slopes(part.inputs[there], following, part.begins[there])
                first += np.float32(0.1) * (slope - first)
                slope *= slope
                second += np.float32(0.01) * (slope - second)
                spread = np.sqrt(second / np.float32(1 - 0.99**step))
                spread += np.float32(1e-6)
                self.flat -= np.float32(rate * min(1.0, step / 20) / (1 - 0.9**step)) * first / spread
            seen += len(part.places)
        return seen
