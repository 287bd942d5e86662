"""A small convolutional network over the bytes of a text, in NumPy.

A text is cut into overlapping chunks that cover all of it.  Filters read four neighbouring
bytes; their mean responses describe a chunk, hidden units combine them, and the strongest
response of each unit over all chunks gives the text's probability.

A filter's response to four bytes is the sum of what it gives for each pair.  For scoring
the pairs are tabulated, which leaves two look-ups and a sum per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes of half a chunk; a chunk begins in the middle of the one before it.
HALF = 128
WIDTH, CHANNELS, FILTERS, HIDDEN = 4, 8, 16, 64

#: Bytes that are scored at once.
PIECE = HALF * 2048


class Network(NamedTuple):
    embedding: np.ndarray  # byte, channel
    filters: np.ndarray  # place, channel, filter
    offset: np.ndarray  # filter
    hidden: np.ndarray  # filter, unit
    hidden_offset: np.ndarray  # unit
    output: np.ndarray  # unit
    output_offset: np.ndarray  # one


def sample_chunks(text: str | None, least: int, most: int, seed: int) -> list[bytes]:
    """``least`` chunks from anywhere in a text and an eighth of the others, ``most`` at most.

    The strongest response grows with the number of chunks, so long texts have to show more.
    The last chunk is filled up with zero bytes.
    """
    data = (text or "").encode("utf-8", "replace")
    starts = np.arange(max(1, -(-len(data) // HALF) - 1)) * HALF
    count = min(most, least + len(starts) // 8)
    if len(starts) > count:
        starts = np.random.default_rng(seed).choice(starts, count, replace=False)
    return [data[s : s + 2 * HALF + WIDTH - 1].ljust(2 * HALF + WIDTH - 1, b"\0") for s in starts]


def with_share(net: Network, share: float) -> Network:
    """A network that was fitted to equally weighted labels, for a given share of label 1."""
    return net._replace(output_offset=(net.output_offset + np.log(share / (1 - share))).astype(np.float32))


def constant(label: int) -> Network:
    """A network that gives every text the same label."""
    zeros = [np.zeros_like(x) for x in _start(np.random.default_rng(0))]
    return Network(*zeros[:-1], np.full(1, 9.0 if label else -9.0, np.float32))


def _start(rng: np.random.Generator) -> Network:
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return Network(draw(256, CHANNELS, scale=0.5), draw(WIDTH, CHANNELS, FILTERS, scale=0.4), np.zeros(FILTERS, np.float32),
                   draw(FILTERS, HIDDEN, scale=0.5), np.zeros(HIDDEN, np.float32), draw(HIDDEN, scale=0.3), np.zeros(1, np.float32))


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def _respond(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes that each filter reads, its responses, the share of each in the mean, and the mean."""
    size = 2 * HALF
    known = (data[:, :size] != 0).astype(np.float32)
    share = known / np.maximum(known.sum(1, keepdims=True), 1)
    embedded = net.embedding[data]
    unfolded = np.concatenate([embedded[:, j : j + size] for j in range(WIDTH)], axis=2)
    response = unfolded @ net.filters.reshape(-1, FILTERS) + net.offset
    np.maximum(response, 0, out=response)
    return unfolded, response, share, np.einsum("nsf,ns->nf", response, share)


def _fit_scale(net: Network, data: np.ndarray) -> None:
    """Start the hidden units where chunks differ from each other."""
    mean = _respond(net, data)[3]
    net.hidden[...] /= mean.std(0)[:, None] + 1e-3
    net.hidden_offset[...] = -mean.mean(0) @ net.hidden


def _gradients(net: Network, data: np.ndarray, owner: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Network:
    """``owner`` says, in order, to which text each chunk belongs."""
    size, flat = 2 * HALF, net.filters.reshape(-1, FILTERS)
    unfolded, response, share, mean = _respond(net, data)
    units = np.maximum(mean @ net.hidden + net.hidden_offset, 0)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    top = np.maximum.reduceat(units, first, axis=0)
    chance = _chance(top @ net.output + net.output_offset)
    d_logit = (weight * (chance - target) / len(target)).astype(np.float32)
    spread = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(owner)]))
    winner = (units == top[spread]) & (units > 0)
    d_units = winner * d_logit[spread, None] * net.output
    d_response = (d_units @ net.hidden.T)[:, None, :] * share[:, :, None] * (response > 0)
    rows = d_response.reshape(-1, FILTERS)
    d_filters = unfolded.reshape(-1, WIDTH * CHANNELS).T @ rows
    d_unfolded = d_response @ flat.T
    d_bytes = np.zeros((256, CHANNELS), np.float32)
    for j in range(WIDTH):
        part = d_unfolded[:, :, j * CHANNELS : (j + 1) * CHANNELS].reshape(-1, CHANNELS)
        at = data[:, j : j + size].ravel()
        for c in range(CHANNELS):
            d_bytes[:, c] += np.bincount(at, part[:, c], 256)
    return Network(d_bytes, d_filters.reshape(net.filters.shape), rows.sum(0), mean.T @ d_units, d_units.sum(0),
                   top.T @ d_logit, d_logit.sum(keepdims=True))


def train(chunks: list[list[bytes]], labels: list[int], epochs: int = 8, batch: int = 512, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network to texts given by sampled chunks; both labels weigh the same.

    A step takes as many texts as have about ``batch`` chunks, which bounds its memory.
    """
    rng = np.random.default_rng(seed)
    net = _start(rng)
    target = np.array(labels, np.float32)
    ones = target.mean()
    weights = np.where(target == 1, 0.5 / ones, 0.5 / (1 - ones)).astype(np.float32)
    data = [np.frombuffer(b"".join(c), np.uint8).reshape(len(c), -1) for c in chunks]
    _fit_scale(net, np.concatenate(data[:256]))
    mean, square, step = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net], 0
    sizes = np.array([len(x) for x in data])
    steps = epochs * (sizes.sum() // batch + 1)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for rows in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // batch)) + 1):
            owner = np.repeat(np.arange(len(rows)), [len(data[i]) for i in rows])
            slopes = _gradients(net, np.concatenate([data[i] for i in rows]), owner, target[rows], weights[rows])
            step += 1
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for i, g in enumerate(slopes):  # Adam
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.01 * (g * g - square[i])
                net[i][...] -= pace * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return net


class Scorer:
    """A network with its filters tabulated for pairs of bytes."""

    def __init__(self, net: Network):
        self.net = net
        single = np.einsum("bc,jcf->jbf", net.embedding, net.filters)
        self.first = (single[0][:, None] + single[1][None] + net.offset).reshape(-1, FILTERS)
        self.second = (single[2][:, None] + single[3][None]).reshape(-1, FILTERS)

    def _halves(self, data: np.ndarray) -> np.ndarray:
        """Summed filter responses of each half chunk."""
        pair = data[:-1].astype(np.int32) * 256 + data[1:]
        response = self.first[pair[:-2]]
        response += self.second[pair[2:]]
        np.maximum(response, 0, out=response)
        return response.reshape(-1, HALF, FILTERS).sum(1)

    def score(self, text: str | None) -> float:
        """Probability that a text has label 1; an empty text is one empty chunk."""
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        halves = max(2, -(-len(raw) // HALF))
        data = np.zeros(halves * HALF + WIDTH - 1, np.uint8)
        data[: len(raw)] = raw
        pieces = range(0, halves * HALF, PIECE)
        sums = np.concatenate([self._halves(data[at : min(at + PIECE, halves * HALF) + WIDTH - 1]) for at in pieces])
        # Zero bytes that fill up the last chunk count for nothing.
        known = np.clip(len(raw) - np.arange(halves) * HALF, 0, HALF)
        sums -= (HALF - known)[:, None] * np.maximum(self.first[0] + self.second[0], 0)
        mean = (sums[1:] + sums[:-1]) / np.maximum(known[1:] + known[:-1], 1)[:, None]
        net = self.net
        top = np.maximum(mean @ net.hidden + net.hidden_offset, 0).max(0)
        return float(_chance(top @ net.output + net.output_offset[0]))
