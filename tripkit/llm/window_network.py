"""A bidirectional gated recurrent network with attention pooling over windows of words, in numpy.

Both directions read a window at once.  Attention weighs their states at each
word, and the weighted mean gives the window's logit.  A text's logit is the
largest of its windows'.
"""

from __future__ import annotations

import numpy as np

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 32, 16
#: Numbers in the state of each direction.
STATE = 8
#: Windows read at once.
BLOCK = 2048

Weights = dict[str, np.ndarray]


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of ``counts`` words each, the words in every window and the text it belongs to.

    Words are numbered through all texts; places past a text's end hold the
    number of words in all.  A text without words has one empty window.
    """
    n = np.maximum(1, -(-(counts - STEP) // STEP))
    text = np.repeat(np.arange(len(counts)), n)
    first = np.concatenate([[0], np.cumsum(counts)])
    start = first[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    words = start[:, None] + np.arange(WINDOW)
    return np.where(words < first[text + 1][:, None], words, counts.sum()), text


def new_weights(inputs: int, seed: int = 7) -> Weights:
    draw = np.random.default_rng(seed)
    size = {"enter": (2, inputs, 3 * STATE), "stay": (2, STATE, 3 * STATE), "start": (2, 1, 3 * STATE), "look": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
    spread = {"enter": inputs**-0.5, "stay": STATE**-0.5, "look": 0.5, "out": 0.5}
    return {k: draw.normal(0, spread[k], s).astype(np.float32) if k in spread else np.zeros(s, np.float32) for k, s in size.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(w: Weights, entered: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (direction, place, window, STATE) for what ``entered`` (direction, place, window, 3 STATE)."""
    h = np.zeros((2, entered.shape[2], STATE), np.float32)
    states = np.empty((2, WINDOW, entered.shape[2], STATE), np.float32)
    for t in range(WINDOW):
        x = np.stack([entered[0, t], entered[1, WINDOW - 1 - t]])
        both = h @ w["stay"]
        gates = _sigmoid(x[..., : 2 * STATE] + both[..., : 2 * STATE])
        reset, update = gates[..., :STATE], gates[..., STATE:]
        new = np.tanh(x[..., 2 * STATE :] + reset * both[..., 2 * STATE :])
        if keep is not None:
            keep.append((h, both, reset, update, new))
        h = h + update * (new - h)
        states[0, t], states[1, WINDOW - 1 - t] = h
    return states


def _attend(w: Weights, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both directions' states side by side, their weights, and the logit of each window."""
    joint = np.concatenate(list(states), axis=2)
    weight = np.exp(np.clip(joint @ w["look"], -30, 30))
    weight /= weight.sum(axis=0)
    return joint, weight, ((joint @ w["out"]) * weight).sum(axis=0) + w["bias"]


def window_logits(w: Weights, features: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The logit of each window, a row of ``words``, over ``features`` of all words and a last row of zeros."""
    enter = lambda part: features[part.T] @ w["enter"][:, None] + w["start"][:, None]
    return np.concatenate([_attend(w, _read(w, enter(part)))[2] for part in np.split(words, range(BLOCK, len(words), BLOCK))])


def text_logits(w: Weights, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The largest logit of any window of each text."""
    words, text = windows(counts)
    logits = np.full(len(counts), -np.inf, np.float32)
    np.maximum.at(logits, text, window_logits(w, features, words))
    return logits


def _gradients(w: Weights, inputs: np.ndarray, label: np.ndarray) -> Weights:
    """Slopes of the mean log loss over windows whose words have ``inputs`` (place, window, input)."""
    kept: list = []
    states = _read(w, inputs @ w["enter"][:, None] + w["start"][:, None], kept)
    joint, weight, logit = _attend(w, states)
    slope = (_sigmoid(logit) - label) / len(label)
    value = joint @ w["out"]
    look = slope * weight * (value - (value * weight).sum(axis=0))
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["bias"][0], g["out"], g["look"] = slope.sum(), np.einsum("tn,tnk->k", slope * weight, joint), np.einsum("tn,tnk->k", look, joint)
    back = (slope * weight)[..., None] * w["out"] + look[..., None] * w["look"]
    dh = np.zeros((2, len(label), STATE), np.float32)
    for t in reversed(range(WINDOW)):
        h, both, reset, update, new = kept[t]
        dh = dh + np.stack([back[t, :, :STATE], back[WINDOW - 1 - t, :, STATE:]])
        dnew = dh * update * (1 - new * new)
        dgates = np.concatenate([dnew * both[..., 2 * STATE :] * reset * (1 - reset), dh * (new - h) * update * (1 - update)], axis=2)
        dx, dboth = np.concatenate([dgates, dnew], axis=2), np.concatenate([dgates, dnew * reset], axis=2)
        x = np.stack([inputs[t], inputs[WINDOW - 1 - t]])
        g["enter"] += x.transpose(0, 2, 1) @ dx
        g["start"] += dx.sum(axis=1, keepdims=True)
        g["stay"] += h.transpose(0, 2, 1) @ dboth
        dh = dh * (1 - update) + dboth @ w["stay"].transpose(0, 2, 1)
    return g


def train(features: np.ndarray, counts: np.ndarray, label: np.ndarray, first_guess: np.ndarray, rounds: int = 8, steps: int = 40, batch: int = 384) -> Weights:
    """Weights that tell texts with label 1 from those with 0.

    Only texts are labelled.  In each round, a text is learned from the window
    that the network finds worst so far; in the first, from the one with the
    most of ``first_guess``, a number for each word.
    """
    w, draw = new_weights(features.shape[1]), np.random.default_rng(11)
    speed, size = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    words, text = windows(counts)
    count = 0
    for turn in range(rounds):
        logits = window_logits(w, features, words) if turn else np.append(first_guess, 0)[words].max(axis=1)
        order = np.lexsort((logits, text))
        worst = order[np.flatnonzero(np.append(np.diff(text), 1))]
        for _ in range(steps):
            count += 1
            some = draw.integers(0, len(label), batch)
            g = _gradients(w, features[words[worst[some]].T], label[some])
            for k in w:
                speed[k] += 0.1 * (g[k] - speed[k])
                size[k] += 0.01 * (g[k] ** 2 - size[k])
                rate = 0.02 * (1 - turn / rounds)
                w[k] -= rate * (speed[k] / (1 - 0.9**count)) / (np.sqrt(size[k] / (1 - 0.99**count)) + 1e-8)
    return w
