"""Unoptimized, row-by-row Python reference implementations of the text, scoring and image logic."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from shelfmark.functions.french import stem
from tests.support.tables import load


def words(row: dict) -> list[str]:
    text = f"{row['designation'] or ''} {row['description'] or ''}"
    return re.findall(r"\w\w+", re.sub("[0-9]", " ", text).lower())


def terms(row: dict) -> Counter:
    return Counter(map(stem, words(row)))


def idf(documents: list[Counter]) -> dict[str, float]:
    """Return the smoothed IDF of each term, sorted by term."""
    doc_freq = Counter(term for document in documents for term in document)
    return {
        term: math.log((1 + len(documents)) / (1 + doc_freq[term])) + 1
        for term in sorted(doc_freq)
    }


def compute_unit_vector(
    term_counts: Counter, idf_weights: dict[str, float]
) -> dict[str, float]:
    tfidf = {
        term: count * idf_weights[term]
        for term, count in term_counts.items()
        if term in idf_weights
    }
    return {
        term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
    }


def distinct(rows: list[dict], key: str) -> list[dict]:
    """Deduplicate and sort rows by ``key``, keeping the last occurrence of each."""
    return [row for _, row in sorted({row[key]: row for row in rows}.items())]


def file_name(listing: dict) -> str | None:
    ids = listing["imageid"], listing["productid"]
    return None if None in ids else "image_{}_product_{}.jpg".format(*ids)


def labelled(input_dir: str) -> list[dict]:
    category_codes = {row["category_id"] for row in load(input_dir, "categories")}
    targets = {
        row["row_id"]: row["prdtypecode"] for row in load(input_dir, "product_targets")
    }
    joined = (
        {**row, "prdtypecode": targets.get(row["row_id"])}
        for row in load(input_dir, "product_features")
    )
    return [row for row in joined if row["prdtypecode"] in category_codes]


def is_usable(backbone: list | None) -> bool:
    return len(backbone or []) == 64 and all(
        value is not None and math.isfinite(value) for value in backbone
    )


def load_valid_backbones(input_dir: str) -> dict[str, list[float]]:
    return {
        row["file_name"]: row["backbone"]
        for row in load(input_dir, "product_images")
        if is_usable(row["backbone"])
    }


class StoredModel:
    """Reference text, image and fusion networks loaded from the ``model_weights`` table."""

    def __init__(self, input_dir: str) -> None:
        rows = sorted(
            load(input_dir, "model_weights"), key=lambda row: row["input_index"]
        )
        self.idf = {row["term"]: row["idf"] for row in rows if row["term"]}
        self.index = {row["term"]: row["input_index"] for row in rows if row["term"]}
        layer_names = {row["layer"] for row in rows}
        self.layers = {
            name: np.array([row["weights"] for row in rows if row["layer"] == name])
            for name in layer_names
        }

    def apply(self, layer: str, inputs: list[float] | np.ndarray) -> np.ndarray:
        return self.layers[layer][0] + np.array(inputs) @ self.layers[layer][1:]

    def hidden(self, row: dict) -> list[float]:
        inputs = np.zeros(len(self.index))
        for term, weight in compute_unit_vector(terms(row), self.idf).items():
            inputs[self.index[term]] = weight
        return self.apply("text_hidden", inputs).clip(0).tolist()

    def percents(
        self, route: str, row: dict, backbone: list[float] | None
    ) -> list[float]:
        if route == "fusion":
            hidden1 = self.apply("fusion_hidden1", self.hidden(row) + backbone).clip(0)
            logits = self.apply(
                "fusion_output", self.apply("fusion_hidden2", hidden1).clip(0)
            )
        else:
            logits = self.apply(
                f"{route}_output", self.hidden(row) if route == "text" else backbone
            )
        return [
            round(100 * probability, 2)
            for probability in (np.exp(logits) / np.exp(logits).sum()).tolist()
        ]


def decode_image(
    row: dict, allowed_channels: tuple[int, ...] = (3,)
) -> np.ndarray | None:
    """Decode a row's pixels, or return None if the dimensions, buffer size or channel count are invalid."""
    shape = row["height"] or 0, row["width"] or 0, row["channels"]
    if (
        shape[2] not in allowed_channels
        or min(shape) < 1
        or len(row["pixels"] or b"") != math.prod(shape)
    ):
        return None
    return np.frombuffer(row["pixels"], np.uint8).reshape(shape)


def trimmed(image: np.ndarray) -> np.ndarray:
    height, width, _ = image.shape
    rows, columns = np.nonzero((image != 255).any(axis=2))
    if not len(rows) or max(
        min(rows) + 1, height - max(rows), min(columns) + 1, width - max(columns)
    ) > max(1, height - 1):
        return image
    return image[min(rows) + 1 : max(rows), min(columns) + 1 : max(columns)]


def pad_to_square(image: np.ndarray) -> np.ndarray:
    height, width, _ = image.shape
    return np.pad(
        image,
        [[max(width - height, 0) // 2], [max(height - width, 0) // 2], [0]],
        constant_values=255,
    )


def resize_bicubic(image: np.ndarray, size: int) -> np.ndarray:
    def kernel(x: float, a: float = -0.5) -> float:
        return (
            (a + 2) * x**3 - (a + 3) * x**2 + 1
            if x < 1
            else a * (x**3 - 5 * x**2 + 8 * x - 4) if x < 2 else 0
        )

    def resample_axis(lines: np.ndarray) -> np.ndarray:
        scale, result = len(lines) / size, []
        for dst in range(size):
            weights = [
                kernel(abs(src + 0.5 - (dst + 0.5) * scale) / max(scale, 1))
                for src in range(len(lines))
            ]
            result.append(
                np.floor(np.average(lines, axis=0, weights=weights) + 0.5).clip(0, 255)
            )
        return np.array(result)

    return resample_axis(resample_axis(image.swapaxes(0, 1)).swapaxes(0, 1)).astype(int)


def resize_bilinear(image: np.ndarray, size: int) -> np.ndarray:
    def resample_axis(lines: np.ndarray) -> np.ndarray:
        positions = np.clip(
            (np.arange(size) + 0.5) * len(lines) / size - 0.5, 0, len(lines) - 1
        )
        return np.array(
            [
                lines[math.floor(x)] * (1 - x % 1) + lines[math.ceil(x)] * (x % 1)
                for x in positions
            ]
        )

    return resample_axis(resample_axis(image.swapaxes(0, 1)).swapaxes(0, 1))


def augment_image(image: np.ndarray, params: dict) -> np.ndarray:
    """Flip, rotate and translate an image using inverse affine mapping with bilinear interpolation."""
    height, width, _ = image.shape
    cos = math.cos(math.tau * params["turn"])
    sin = math.sin(math.tau * params["turn"])
    flip = np.diag([-1 if params["flip_x"] else 1, -1 if params["flip_y"] else 1])
    inverse = np.linalg.inv(np.array([[cos, sin], [-sin, cos]]) @ flip)
    centre = np.array([width - 1, height - 1]) / 2
    shift = [params["shift_x"] * width, params["shift_y"] * height]
    padded = np.pad(image, [(0, height), (0, width), (0, 0)], mode="symmetric").astype(
        float
    )
    result = np.zeros(image.shape)
    for row, column in np.ndindex(height, width):
        x, y = inverse @ ([column, row] - centre - shift) + centre
        for dy, dx in np.ndindex(2, 2):
            weight = abs(1 - dy - y % 1) * abs(1 - dx - x % 1)
            result[row, column] += (
                weight
                * padded[
                    (math.floor(y) + dy) % (2 * height),
                    (math.floor(x) + dx) % (2 * width),
                ]
            )
    return result
