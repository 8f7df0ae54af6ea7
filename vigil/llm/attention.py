"""A small causal self-attention model over subword ids, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Positions of a context window, and how many of them the next window reads again before it scores.
WINDOW, OVERLAP = 32, 8
#: Width of the embeddings, classes of ids that the model chooses from, and ids with an embedding of their own.
WIDTH, CLASSES, SLOTS = 16, 48, 4096
#: Windows that are scored at once, and that are learned from in one step.
BATCH, LEARNED = 256, 64
#: Texts whose windows are laid out and mixed at once when the model learns; more are taken in turn, so memory stays bounded.
TEXTS = 1_500
#: The most frequent ids, by which ids are told apart when they are grouped into classes.
CONTEXTS = 256


@dataclass
class Tables:
    """What follows from counts over all texts; log probabilities are natural."""

    slot: np.ndarray  # embedding number of each id
    kind: np.ndarray  # class of each id
    within: np.ndarray  # log probability of each id in its class
    direct: np.ndarray  # class scores that follow from the current slot alone


@dataclass
class Model(Tables):
    """The tables, and what was learned, by slot."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    recency: np.ndarray  # attention score by distance


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first position and first scored place of every window over texts of these lengths."""
    step = WINDOW - OVERLAP
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, number * step, np.where(number > 0, OVERLAP, 0)


def _attend(scores: np.ndarray, recency: np.ndarray) -> np.ndarray:
    """Attention weights, in the memory of ``scores``; places after the current one are masked."""
    scores += recency
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    scores /= np.einsum("ijk->ij", scores)[:, :, None]
    return scores


def _mask(recency: np.ndarray) -> np.ndarray:
    distance = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]
    return np.where(distance >= 0, recency[np.maximum(distance, 0)], -np.inf).astype(np.float32)


def log_probabilities(model: Model, texts: list[np.ndarray], end: int) -> np.ndarray:
    """The log10 probability of each id sequence followed by ``end``.

    Texts are read in windows that overlap.  Each id is scored once, in a window where it has at
    least OVERLAP ids before it, or all there are.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(lengths) - lengths
    ids = np.concatenate([np.append(t, end) for t in texts]).astype(np.int64)
    before = np.concatenate([[end], ids[:-1]])  # a text's first id follows the end of another
    slots, kinds, inside = model.slot[before], model.kind[ids], model.within[ids]
    text, first, fresh = _windows(lengths)
    total, mask, place = np.zeros(len(texts)), _mask(model.recency), np.arange(WINDOW)
    for at in range(0, len(text), BATCH):
        part = slice(at, at + BATCH)
        position = first[part, None] + place
        known = position < lengths[text[part], None]
        where = begin[text[part], None] + np.where(known, position, 0)
        s = slots[where]
        weights = _attend(np.matmul(model.query[s], model.key[s].transpose(0, 2, 1)), mask)
        scores = np.matmul(weights, model.value[s]).reshape(-1, WIDTH) @ model.output
        scores += model.direct[s.reshape(-1)]
        chosen = scores[np.arange(len(scores)), kinds[where].reshape(-1)]
        found = (chosen - np.log(np.einsum("ij->i", np.exp(scores, out=scores)))).reshape(s.shape) + inside[where]
        found[~(known & (place >= fresh[part, None]))] = 0
        total += np.bincount(text[part], found.sum(axis=1, dtype=np.float64), len(texts))
    return total / np.log(10)


def frequent_ids(counts: np.ndarray) -> np.ndarray:
    """The ids that serve as contexts in ``classes_of``."""
    return np.argsort(-counts, kind="stable")[:CONTEXTS]


def classes_of(seen: np.ndarray) -> np.ndarray:
    """Group ids that follow alike ids (k-means on how often each follows the frequent ones); unseen ids share a class."""
    random = np.random.default_rng(0)
    size = seen.sum(axis=1)
    points = np.flatnonzero(size)
    kind = np.full(len(seen), CLASSES - 1)
    if not len(points):
        return kind
    vectors = np.sqrt(seen[points] / size[points, None])
    often = np.flatnonzero(size[points] >= np.sort(size[points])[-min(len(points), 2000)])
    centres = vectors[random.choice(often, min(CLASSES - 1, len(often)), replace=False)]
    for _ in range(12):
        nearest = (vectors[often] @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        for c in np.unique(nearest):
            centres[c] = np.average(vectors[often][nearest == c], axis=0, weights=size[points][often][nearest == c])
    kind[points] = (vectors @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
    return kind


def slots_of(counts: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The embedding number of each id; rare ids share their class's."""
    common = np.argsort(-counts, kind="stable")[: SLOTS - CLASSES]
    slot = SLOTS - CLASSES + kind
    slot[common] = np.arange(len(common))
    return slot


def tables(counts: np.ndarray, kind: np.ndarray, slot: np.ndarray, follows: np.ndarray) -> Tables:
    """``counts`` of every id set the odds within classes; ``follows`` counts classes after slots."""
    within = np.log((counts + 0.1) / np.bincount(kind, counts + 0.1, CLASSES)[kind]).astype(np.float32)
    share = (follows.sum(axis=0) + 1) / (follows.sum() + CLASSES)
    direct = np.log((follows + 20 * share) / (follows.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    return Tables(slot, kind, within, direct)


#: Shapes of the learned parameters: embeddings, query, key, value, output and recency.
SHAPES = {"e": (SLOTS, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "o": (WIDTH, CLASSES), "r": (WINDOW,)}


def untrained() -> dict[str, np.ndarray]:
    random = np.random.default_rng(0)
    return {n: (random.normal(0, 0.3, s) if n in "eqkv" else np.zeros(s)).astype(np.float32) for n, s in SHAPES.items()}


def flat(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[n].reshape(-1) for n in SHAPES])


def unflat(values: np.ndarray) -> dict[str, np.ndarray]:
    parts = np.split(values.astype(np.float32), np.cumsum([np.prod(s) for s in SHAPES.values()])[:-1])
    return {n: part.reshape(s) for part, (n, s) in zip(parts, SHAPES.items())}


class Learner:
    """Fits parameters by Adam, one batch of windows after another."""

    def __init__(self, known: Tables, p: dict[str, np.ndarray]):
        self.known, self.p, self.steps = known, {n: w.copy() for n, w in p.items()}, 0
        self.first, self.second = ({n: np.zeros_like(w) for n, w in p.items()} for _ in range(2))

    def read(self, texts: list[np.ndarray], end: int, rate: float, together: int = LEARNED) -> int:
        """Learn once from every id of ``texts`` and their ends, ``together`` windows at a time in a fixed random order; returns how many ids there were."""
        return sum(self._read(texts[at : at + TEXTS], end, rate, together) for at in range(0, len(texts), TEXTS))

    def _read(self, texts: list[np.ndarray], end: int, rate: float, together: int) -> int:
        ids = np.concatenate([np.append(t, end) for t in texts]).astype(np.int64)
        windows = -(-len(ids) // WINDOW)
        # the last window is filled up from the beginning
        x = np.resize(self.known.slot[np.append(end, ids[:-1])], (windows, WINDOW))
        y = np.resize(self.known.kind[ids], (windows, WINDOW))
        order = np.random.default_rng(self.steps).permutation(windows)
        for at in range(0, windows, together):
            part = order[at : at + together]
            self.step(x[part], y[part].reshape(-1), rate * len(part) / together)
        return len(ids)

    def step(self, s: np.ndarray, target: np.ndarray, rate: float) -> None:
        p, scale = self.p, np.float32(WIDTH**-0.5)
        e = p["e"][s]
        rows = lambda m: m.reshape(-1, WIDTH)
        q, k, v = ((rows(e) @ p[n]).reshape(e.shape) for n in "qkv")
        q *= scale
        a = _attend(q @ k.transpose(0, 2, 1), _mask(p["r"]))
        c = rows(a @ v)
        z = c @ p["o"]
        z += self.known.direct[s.reshape(-1)]
        np.exp(z, out=z)
        z /= np.einsum("ij->i", z)[:, None] * len(z)
        z[np.arange(len(z)), target] -= 1 / len(z)
        dc = (z @ p["o"].T).reshape(e.shape)
        ds = dc @ v.transpose(0, 2, 1)
        ds -= np.einsum("ijk,ijk->ij", ds, a)[:, :, None]
        ds *= a
        dq, dk, dv = ds @ k * scale, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc
        g = {"o": c.T @ z, "q": rows(e).T @ rows(dq), "k": rows(e).T @ rows(dk), "v": rows(e).T @ rows(dv)}
        by_place = ds.sum(axis=0)
        g["r"] = np.array([np.trace(by_place, -d) for d in range(WINDOW)], np.float32)
        de = rows(dq) @ p["q"].T + rows(dk) @ p["k"].T + rows(dv) @ p["v"].T
        g["e"] = np.stack([np.bincount(s.reshape(-1), column, SLOTS) for column in de.T], axis=1, dtype=np.float32, casting="same_kind")
        self.steps += 1
        for n in p:  # Adam
            self.first[n] += 0.1 * (g[n] - self.first[n])
            self.second[n] += 0.01 * (g[n] ** 2 - self.second[n])
            p[n] -= np.float32(rate / (1 - 0.9**self.steps)) * self.first[n] / (np.sqrt(self.second[n] / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))


def begun(known: Tables, texts: list[np.ndarray], end: int, steps: int = 500) -> dict[str, np.ndarray]:
    """Parameters to start from: ``texts`` are read again and again, for about ``steps`` steps at a falling rate."""
    learner = Learner(known, untrained())
    while texts and learner.steps < steps:
        learner.read(texts, end, 0.01 * (1 - learner.steps / (steps + 1)))
    return learner.p


def model(known: Tables, p: dict[str, np.ndarray]) -> Model:
    e = p["e"]
    return Model(known.slot, known.kind, known.within, known.direct, e @ p["q"] * np.float32(WIDTH**-0.5), e @ p["k"], e @ p["v"], p["o"], p["r"])
