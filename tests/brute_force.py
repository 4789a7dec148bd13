"""Single-machine reference implementations used to verify Spark results."""

import hashlib
import heapq

import numpy as np


def is_test_id(identifiers) -> np.ndarray:
    return np.array(
        [
            hashlib.md5(int(value).to_bytes(8, "little", signed=True)).digest()[-1] < 52
            for value in identifiers
        ]
    )


def consecutive_folds(n_rows: int, n_folds: int) -> np.ndarray:
    return np.repeat(
        np.arange(n_folds),
        [len(fold) for fold in np.array_split(np.arange(n_rows), n_folds)],
    )


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the weights."""
    return np.linalg.lstsq(add_intercept(features), target, rcond=None)[0]


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def roc_auc(is_positive: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[is_positive][:, None] - scores[~is_positive]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def normalize_signs(components: np.ndarray) -> np.ndarray:
    return np.array(
        [row if row[np.abs(row).argmax()] > 0 else -row for row in components]
    )


def nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int, exclude_self=False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, breaking ties by lowest index."""
    indices, distances = [], []
    for query_index, query in enumerate(queries):
        candidate_distances = np.sqrt(((candidates - query) ** 2).sum(axis=1))
        if exclude_self:
            candidate_distances[query_index] = np.inf
        indices.append(candidate_distances.argsort(kind="stable")[:k])
        distances.append(candidate_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def shortest_paths(adjacency: list[dict[int, float]], source: int) -> np.ndarray:
    distances = np.full(len(adjacency), np.inf)
    heap = [(0.0, source)]
    while heap:
        distance, node = heapq.heappop(heap)
        if distance < distances[node]:
            distances[node] = distance
            for neighbour, weight in adjacency[node].items():
                heapq.heappush(heap, (distance + weight, neighbour))
    return distances


def not_a_knot_spline(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    """Solve the full system for the slopes at the knots and evaluate the Hermite form at ``x_new``."""
    n = len(x)
    h = np.diff(x)
    secant = np.diff(y) / np.diff(x)
    system, rhs = np.zeros((n, n)), np.zeros(n)
    for i in range(1, n - 1):
        system[i, i - 1 : i + 2] = h[i], 2 * (h[i - 1] + h[i]), h[i - 1]
        rhs[i] = 3 * (h[i] * secant[i - 1] + h[i - 1] * secant[i])
    for row, i in ((0, 0), (n - 1, n - 3)):
        a, b = h[i] ** -2.0, h[i + 1] ** -2.0
        system[row, i : i + 3], rhs[row] = (a, a - b, -b), 2 * (
            a * secant[i] - b * secant[i + 1]
        )
    slope = np.linalg.solve(system, rhs)
    i = np.clip(np.searchsorted(x, x_new, side="right") - 1, 0, n - 2)
    t = (x_new - x[i]) / h[i]
    cubic_correction = (1 - t) * (slope[i] - secant[i]) - t * (slope[i + 1] - secant[i])
    return y[i] + t * h[i] * (secant[i] + (1 - t) * cubic_correction)


def _consonant_vowel_pattern(word: str) -> str:
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_with_cvc(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: str, condition) -> str:
    for suffix, replacement in sorted(
        (rule.split(">") for rule in rules.split()), key=lambda rule: -len(rule[0])
    ):
        if word.endswith(suffix):
            return (
                word[: -len(suffix)] + replacement
                if condition(word[: -len(suffix)])
                else word
            )
    return word


def porter_stem(word: str) -> str:
    if len(word) < 3 or not (word.isascii() and word.isalpha() and word.islower()):
        return word
    word = _replace_suffix(word, "sses>ss ies>i ss>ss s>", lambda _: True)
    if word.endswith("eed"):
        word = _replace_suffix(word, "eed>ee", _measure)
    elif (
        stem := _replace_suffix(
            word, "ed> ing>", lambda stem: "v" in _consonant_vowel_pattern(stem)
        )
    ) != word:
        if stem.endswith(("at", "bl", "iz")) or (
            _measure(stem) == 1 and _ends_with_cvc(stem)
        ):
            stem += "e"
        elif (
            stem[-2:] == stem[-1] * 2
            and _consonant_vowel_pattern(stem).endswith("c")
            and stem[-1] not in "lsz"
        ):
            stem = stem[:-1]
        word = stem
    word = _replace_suffix(
        word, "y>i", lambda stem: "v" in _consonant_vowel_pattern(stem)
    )
    step2_rules = """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous
        ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"""
    word = _replace_suffix(word, step2_rules, _measure)
    word = _replace_suffix(
        word, "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>", _measure
    )
    step4_rules = "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, step4_rules, lambda stem: _measure(stem) > 1)
    word = _replace_suffix(
        word,
        "e>",
        lambda stem: _measure(stem) > 1
        or (_measure(stem) == 1 and not _ends_with_cvc(stem)),
    )
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
