"""A small sequence tagger in numpy: a bidirectional LSTM over symbols under a linear-chain CRF."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(symbols: int, tags: int, hidden: int, seed: int = 0) -> Weights:
    draw = np.random.default_rng(seed)
    weights = {"out": draw.normal(0, 0.3, (2 * hidden, tags)), "out_bias": np.zeros(tags), "steps": np.zeros((tags, tags))}
    for side in ("ahead", "back"):
        weights[f"{side}_in"] = draw.normal(0, 0.5, (symbols, 4 * hidden))
        weights[f"{side}_own"] = draw.normal(0, 0.3, (hidden, 4 * hidden))
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(inputs: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM over ``inputs`` (time, row, 4 gates), and what its gradient needs."""
    size = own.shape[0]
    h = c = np.zeros((inputs.shape[1], size), inputs.dtype)
    states, kept = [], []
    for x in inputs:
        z = x + h @ own
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        keep, take, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, c = c, keep * c + take * new
        kept.append((h, before, c, keep, take, show, new))
        h = show * np.tanh(c)
        states.append(h)
    return np.stack(states), kept


def _run_back(slopes: np.ndarray, kept: list, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``own`` from those of the hidden states."""
    dh = dc = np.zeros_like(slopes[0])
    d_inputs, d_own = np.zeros((*slopes.shape[:2], own.shape[1]), slopes.dtype), np.zeros_like(own)
    for t in range(len(slopes) - 1, -1, -1):
        h, before, c, keep, take, show, new = kept[t]
        dh = dh + slopes[t]
        shown = np.tanh(c)
        dc = dc + dh * show * (1 - shown**2)
        dz = np.hstack([dc * before * keep * (1 - keep), dc * new * take * (1 - take), dh * shown * show * (1 - show), dc * take * (1 - new**2)])
        d_inputs[t], d_own = dz, d_own + h.T @ dz
        dh, dc = dz @ own.T, dc * keep
    return d_inputs, d_own


def emissions(weights: Weights, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Tag scores (time, row, tag) of ``symbols`` (row, time)."""
    turned = symbols.T
    ahead, kept_a = _run(weights["ahead_in"][turned], weights["ahead_own"])
    back, kept_b = _run(weights["back_in"][turned[::-1]], weights["back_own"])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ weights["out"] + weights["out_bias"], (both, kept_a, kept_b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def loss_and_slopes(weights: Weights, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """The mean negative log-likelihood of ``tags`` (row, time) and its gradient for every weight."""
    scores, (both, kept_a, kept_b) = emissions(weights, symbols)
    steps, rows, times = weights["steps"], len(symbols), symbols.shape[1]
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, times):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + steps, 1) + scores[t]
    for t in range(times - 2, -1, -1):
        back[t] = _log_sum(steps + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    whole = _log_sum(ahead[-1], 1)
    at, row = np.arange(times)[:, None], np.arange(rows)[None, :]
    true = scores[at, row, tags.T].sum(axis=0) + steps[tags[:, :-1], tags[:, 1:]].sum(axis=1)
    d_scores = np.exp(ahead + back - whole[None, :, None])
    d_scores[at, row, tags.T] -= 1
    d_scores /= rows
    pairs = ahead[:-1][..., None] + steps + (scores[1:] + back[1:])[:, :, None, :] - whole[None, :, None, None]
    d_steps = np.exp(pairs).sum(axis=(0, 1))
    np.subtract.at(d_steps, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    slopes = {"steps": d_steps / rows, "out": np.einsum("trh,trk->hk", both, d_scores), "out_bias": d_scores.sum(axis=(0, 1))}
    d_both, size = d_scores @ weights["out"].T, both.shape[2] // 2
    for side, part, kept, order in (("ahead", d_both[..., :size], kept_a, 1), ("back", d_both[::-1, :, size:], kept_b, -1)):
        d_inputs, slopes[f"{side}_own"] = _run_back(part, kept, weights[f"{side}_own"])
        slopes[f"{side}_in"] = np.zeros_like(weights[f"{side}_in"])
        np.add.at(slopes[f"{side}_in"], symbols.T[::order], d_inputs)
    return float((whole - true).mean()), slopes


def train(symbols: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, hidden: int = 16, steps: int = 400, seed: int = 0) -> Weights:
    """Weights fitted by ``steps`` steps of Adam, each over 64 rows drawn at random."""
    weights, draw = new_weights(n_symbols, n_tags, hidden, seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(symbols), 64)
        _, slopes = loss_and_slopes(weights, symbols[rows], tags[rows])
        rate = 0.02 * (1 - step / steps) + 0.0005
        for k, slope in slopes.items():
            slope = np.clip(slope, -5, 5)
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
            weights[k] = (weights[k] - rate * move).astype(np.float32)
    return weights


def best_tags(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """The likeliest tags (row, time) of ``symbols``."""
    scores, _ = emissions(weights, symbols)
    best, came = scores[0], []
    for row in scores[1:]:
        ways = best[:, :, None] + weights["steps"]
        came.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + row
    tags = [best.argmax(axis=1)]
    for ways in reversed(came):
        tags.append(ways[np.arange(len(ways)), tags[-1]])
    return np.stack(tags[::-1], axis=1)
