"""Row-by-row reference implementation of the feature encoder, used to verify its output."""

import math
import re
import unicodedata
from collections import Counter
from itertools import count

import numpy as np
import pandas as pd

from riskframe.sources.tables import (
    APPLICATION_FEATURES,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)


def _is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text)
    )


def _parse_number(value) -> float:
    is_invalid = value is None or (isinstance(value, str) and not _is_number(value))
    return math.nan if is_invalid or math.isinf(float(value)) else float(value)


def _to_category(value) -> str:
    return "nan" if value is None else str(value)


def _tokenize(value) -> list[str]:
    normalized_chars = (
        c if c == "_" or unicodedata.category(c)[0] in "LN" else " "
        for c in _to_category(value).lower()
    )
    return [term for term in "".join(normalized_chars).split() if len(term) > 1]


def _infer_feature_kind(name: str, values: list) -> str | None:
    non_missing = [
        value
        for value in values
        if (math.isfinite(value) if name in NUMERIC_FEATURES else value is not None)
    ]
    if 10 * len(non_missing) < len(values):
        return None
    if name not in STRING_FEATURES:
        return (
            "numerical"
            if name in NUMERIC_FEATURES or len(non_missing) == len(values)
            else "categorical"
        )
    if all(map(_is_number, non_missing)):
        return "numerical"
    return (
        "text"
        if np.mean([len(text) for text in non_missing]) > 5
        and len(set(non_missing)) > 20
        else "categorical"
    )


def reference_encode(
    train_pdf: pd.DataFrame, input_pdf: pd.DataFrame
) -> tuple[list[tuple], np.ndarray]:
    """Fit the encoding on `train_pdf` and apply it to `input_pdf`.

    Return (slot, feature, kind, source_text, encoded_name) tuples and the feature matrix, with NaN for null.
    """
    slots, blocks = [], []
    for name in APPLICATION_FEATURES:
        train_values, input_values = train_pdf[name].tolist(), input_pdf[name].tolist()
        kind = _infer_feature_kind(name, train_values)
        if kind == "numerical":
            low, high = np.nanmin(list(map(_parse_number, train_values))), np.nanmax(
                list(map(_parse_number, train_values))
            )
            slots.append((name, kind, None, f"{name}_num_scaled"))
            blocks.append(
                [
                    [(_parse_number(value) - low) / (high - low or 1)]
                    for value in input_values
                ]
            )
        elif kind == "categorical":
            categories = sorted(set(map(_to_category, train_values)))
            slots += [
                (name, kind, category, f"{name}_{category}") for category in categories
            ]
            blocks.append(
                [
                    [float(_to_category(value) == category) for category in categories]
                    for value in input_values
                ]
            )
        elif kind == "text":
            train_tokens = list(map(_tokenize, train_values))
            term_counts = Counter(term for tokens in train_tokens for term in tokens)
            vocabulary = sorted(
                sorted(term_counts, key=lambda term: (-term_counts[term], term))[:100]
            )
            idf = [
                math.log(
                    (1 + len(train_tokens))
                    / (1 + sum(term in tokens for tokens in train_tokens))
                )
                + 1
                for term in vocabulary
            ]
            tfidf = (
                np.array(
                    [
                        [tokens.count(term) for term in vocabulary]
                        for tokens in map(_tokenize, input_values)
                    ]
                )
                * idf
            )
            slots += [(name, kind, term, f"{name}_tfidf_{term}") for term in vocabulary]
            blocks.append(
                tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
            )
    encoded_names: list[str] = []
    for *_, raw_name in slots:
        safe_name = re.sub(r"""[\[\]{}"':,]""", "_", raw_name)
        encoded_names.append(
            next(
                candidate
                for n in count(1)
                if (candidate := safe_name if n == 1 else f"{safe_name}_{n}")
                not in encoded_names
            )
        )
    return [
        (i, *slot[:3], encoded_names[i]) for i, slot in enumerate(slots)
    ], np.hstack(blocks)
