"""Simple, unoptimized Python reference implementations of the library's computations."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

FIELDS = ("timestamp", "device_id", "signal_1", "signal_2", "signal_3", "anomaly")


def parse_members(line: str) -> dict[str, str] | None:
    """Return each non-null value's raw text by key, or None if the line is not one JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        if not isinstance(json.loads(line, parse_constant=reject_constant), dict):
            return None
    except ValueError:
        return None
    members, remaining = {}, line.strip(" \t\r")[1:]
    while (remaining := remaining.lstrip(" \t\r,")) != "}":
        key, end = json.JSONDecoder().raw_decode(remaining)
        remaining = remaining[end:].lstrip(" \t\r:")
        _, end = json.JSONDecoder().raw_decode(remaining)
        members[key], remaining = remaining[:end], remaining[end:]
    return {key: raw_value for key, raw_value in members.items() if raw_value != "null"}


def parse_record(line: str) -> tuple[dict, dict[str, str]]:
    """Parse a non-blank line into its six schema fields and its rescued data."""
    members = parse_members(line)
    if members is None:
        return dict.fromkeys(FIELDS), {"_corrupt_record": line}
    decoded = {
        key: json.loads(text) if text[0] == '"' else text
        for key, text in members.items()
    }
    fields = {
        name: _coerce_value(name, members.get(name, ""), decoded.get(name, ""))
        for name in FIELDS
    }
    return fields, {
        key: text for key, text in decoded.items() if fields.get(key) is None
    }


def _coerce_value(field_name: str, raw_value: str, text: str):
    if field_name == "timestamp":
        return text if raw_value.startswith('"') else None
    if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", text):
        return None
    if field_name in ("device_id", "anomaly"):
        return (
            int(text)
            if text.lstrip("-").isdigit() and -(2**63) <= int(text) < 2**63
            else None
        )
    if not math.isfinite(value := float(text)):
        return None
    if field_name == "signal_3":
        return int(value) if -(2**31) <= int(value) < 2**31 else None
    return value


def average_path_length(n: int) -> float:
    return (
        n - 1
        if n <= 2
        else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
    )


def isolation_scores(points: np.ndarray, num_trees: int = 1000) -> np.ndarray:
    """Recursively fit an independent isolation forest (256 points per tree) and score all points."""
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(points))

    def split_node(sample: np.ndarray, point_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or len(splittable_features) == 0:
            path_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            mask = compare(points[point_indices, feature], threshold)
            split_node(
                sample[compare(sample[:, feature], threshold)],
                point_indices[mask],
                depth + 1,
            )

    for _ in range(num_trees):
        split_node(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    return 2 ** (-path_lengths / num_trees / average_path_length(256))


def forest_scores(
    nodes: Iterable[dict], rows: Iterable[Sequence[float]]
) -> list[float]:
    """Score each row by traversing every tree in the given forest."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node

    def normalized_path_length(tree: dict, row: Sequence[float]) -> float:
        idx, depth = 1, 0
        while tree[idx]["feature_no"] is not None and tree[idx]["cut"] is not None:
            idx = 2 * idx + int(row[tree[idx]["feature_no"]] > tree[idx]["cut"])
            depth = depth + 1
        return (
            depth + average_path_length(tree[idx]["node_size"])
        ) / average_path_length(tree[1]["node_size"])

    return [
        2 ** -np.mean([normalized_path_length(tree, row) for tree in trees.values()])
        for row in rows
    ]


def roc_auc(rows: Sequence[dict], score_col: str = "score") -> float:
    """Compute ROC AUC by comparing the scores of all outlier/normal pairs."""
    outlier_scores, normal_scores = (
        np.array(
            [
                row[score_col]
                for row in rows
                if row["anomaly"] == label and row[score_col] is not None
            ]
        )
        for label in (-1, 1)
    )
    return float(np.mean(np.sign(outlier_scores[:, None] - normal_scores) + 1) / 2)


def reconstruct(
    layers: Sequence, windows: np.ndarray, linear_output: bool = False
) -> np.ndarray:
    for layer_no, (weights, bias) in enumerate(layers, start=1):
        windows = windows @ np.transpose(weights) + bias
        if layer_no < len(layers) or not linear_output:
            windows = np.where(windows.real > 0, windows, 0)
    return windows


def mean_loss(layers: Sequence, windows: np.ndarray, linear_output: bool = False):
    return np.mean((reconstruct(layers, windows, linear_output) - windows) ** 2)


def complex_step_gradient(
    layers: Sequence, windows: np.ndarray, linear_output: bool = False
) -> list:
    """Compute the loss gradient by complex-step differentiation, avoiding analytic derivatives."""
    complex_layers = [[np.array(param, complex) for param in layer] for layer in layers]
    grads = [[np.zeros(param.shape) for param in layer] for layer in complex_layers]
    for layer, layer_grads in zip(complex_layers, grads):
        for param, grad in zip(layer, layer_grads):
            for idx in np.ndindex(param.shape):
                param[idx] += 1e-30j
                grad[idx] = (
                    mean_loss(complex_layers, windows, linear_output).imag / 1e-30
                )
                param[idx] = param[idx].real
    return grads


def train_with_adam(
    layers: Sequence, windows: np.ndarray, epochs: int
) -> tuple[list, list[float]]:
    """Train with full-batch Adam and return the final layers and the loss before each step."""
    layers = [[np.array(param) for param in layer] for layer in layers]
    first_moment = defaultdict(float)
    second_moment = defaultdict(float)
    losses = []
    for step in range(1, epochs + 1):
        losses.append(float(mean_loss(layers, windows)))
        for i, layer_grads in enumerate(complex_step_gradient(layers, windows)):
            for j, grad in enumerate(layer_grads):
                first_moment[i, j] = 0.9 * first_moment[i, j] + 0.1 * grad
                second_moment[i, j] = 0.999 * second_moment[i, j] + 0.001 * grad**2
                denom = np.sqrt(second_moment[i, j] / (1 - 0.999**step)) + 1e-8
                layers[i][j] -= 0.001 * first_moment[i, j] / (1 - 0.9**step) / denom
    return layers, losses
