"""Generate small versions of the lender's tables that cover many edge cases.

All data, including the malformed CSV files, is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.sources.tables import BUREAU_FEATURES, DELIVERED_FEATURES

NAN, INF = float("nan"), float("inf")
MISSING_VALUES = [None, NAN, INF, -INF]
BIG_ID = 5_000_000_000
WORDS = [
    "loan",
    "LOAN",
    "Кредит",
    "café",
    "café",
    "a",
    "x_1",
    "42",
    "ΟΔΟΣ",
    "İstanbul",
    "貸款",
    "𝐀𝐁",
    "nan",
]
WORDS += [f"word{number}" for number in range(130)]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    models, nodes = _make_saved_models(rng)
    tables = {
        "applications": _make_applications(rng),
        "incoming_applications": _make_messages(rng),
        "csv_lines": _make_csv_lines(rng),
        "bureau_matrix": _make_bureau_matrix(rng),
        "model_scores": _make_model_scores(rng),
        "attributions": _make_attributions(rng),
        "elimination_logs": _make_elimination_logs(rng),
        "partners": [
            {
                "partner_id": 1,
                "partner_name": "One",
                "channel_name": "web",
                "cost_fp": 3,
                "cost_fn": None,
            },
            {
                "partner_id": 2,
                "partner_name": "Two",
                "channel_name": None,
                "cost_fp": None,
                "cost_fn": 2_000_000_000,
            },
            {
                "partner_id": 4,
                "partner_name": "Idle",
                "channel_name": "shop",
                "cost_fp": 1,
                "cost_fn": 1,
            },
        ],
        "saved_models": models,
        "tree_nodes": nodes,
    }
    int32_cols = (
        "default_12m",
        "n_features",
        "cost_fp",
        "cost_fn",
        "tree_no",
        "node_no",
        "left_no",
        "right_no",
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        fields = [
            (
                field.name,
                (
                    pa.int32()
                    if field.name in int32_cols
                    else {pa.null(): pa.float64()}.get(field.type, field.type)
                ),
            )
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), output_dir / f"{name}.parquet")


def _random_timestamp(rng: random.Random) -> datetime | None:
    end_of_january = datetime(2024, 1, 31, 23, 59, 59)
    return rng.choice(
        [None, *(end_of_january + timedelta(days=n, seconds=n) for n in (0, 1, 29))]
    )


def _random_features(rng: random.Random, unseen: bool = False) -> dict:
    def pick(*known_values, unseen_values=()):
        return rng.choice([*known_values, *(unseen_values if unseen else ())])

    def random_number(scale: float = 1.0):
        return (
            pick(*MISSING_VALUES)
            if rng.random() < 0.2
            else round(rng.gauss(0, 3 if unseen else 1), 1) * scale
        )

    def random_text(max_words: int):
        return pick(
            None,
            "",
            " ",
            *[
                pick(" ", ", ", "\n").join(
                    rng.choices(WORDS, k=rng.randint(1, max_words))
                )
            ]
            * 9,
        )

    values = {
        1: pick(
            "a:b",
            "a,b",
            "a_b",
            "a_b_2",
            "[x]",
            "nan",
            None,
            "",
            *["cash"] * 8,
            unseen_values=["boat"],
        ),
        2: pick("é", "é", "Я", "😀", "￮", "", None, unseen_values=["zz"]),
        3: pick(*(f"R{code}" for code in range(30))),
        **{index: random_number() for index in range(4, 21)},
        5: random_number(1e12),
        7: pick(0.0, -0.0, 0.0, 12.0),
        18: pick(*MISSING_VALUES, unseen_values=[3.0]),
        19: pick(0.1, unseen_values=[7.0, None]),
        20: random_number() if rng.random() < 0.05 else None,
        21: random_text(40),
        22: random_text(3),
        23: pick(
            "2", " 2 ", "+3", "5.", "1e1", ".5", "1e999", None, unseen_values=["two"]
        ),
        24: pick("1d", "1_0", "inf", "0x1p3", "٣", "4\n", "\t4", "4.5", "-", "", None),
        25: pick(True, False, unseen_values=[None]),
        26: pick(True, False, None),
    }
    return {f"feature_{index}": values[index] for index in sorted(values)}


def _make_applications(rng: random.Random) -> list[dict]:
    feature_rows = [_random_features(rng) for _ in range(160)]
    hot_row = feature_rows[0] | {"feature_9": None, "feature_7": 0.0}
    feature_rows += [
        hot_row
        | {
            "feature_9": rng.choice(MISSING_VALUES),
            "feature_7": rng.choice([0.0, -0.0]),
        }
        for _ in range(80)
    ]
    feature_rows += [
        hot_row | {"feature_21": text}
        for text in (None, "", "nan", "null", "loan " * 3000 + "word1")
    ]
    rng.shuffle(feature_rows)
    return [
        {
            "application_id": BIG_ID + 3 * index,
            "borrower_id": index % 50,
            "partner_id": rng.choice([1, 2, 3, None]),
            "applied_at": _random_timestamp(rng),
            **features,
            "default_12m": int(
                rng.random() < (0.6 if (features["feature_4"] or 0) > 0 else 0.15)
            ),
        }
        for index, features in enumerate(feature_rows)
    ]


def _make_messages(rng: random.Random) -> list[dict]:
    messages = [
        {
            "message_id": BIG_ID + index,
            "application_id": rng.choice([7, 7, index, index // 2]),
            "partner_id": rng.choice([1, None]),
            "sent_at": _random_timestamp(rng),
            **_random_features(rng, unseen=True),
        }
        for index in range(60)
    ]
    return messages + [messages[0]] * 30


def _make_csv_lines(rng: random.Random) -> list[dict]:
    columns = ["form_no", *DELIVERED_FEATURES, "default_12m"]
    field_values = [
        "1",
        " 2 ",
        "-3.5e2",
        '"4"',
        "inf",
        "-inf",
        "1e999",
        "1d",
        "",
        '""',
        "NA",
        '"None"',
        '"a,""b"""',
        " x ",
    ]

    def make_record(label: str) -> str:
        return ",".join(
            ["9223372036854775807", *rng.choices(field_values, k=21), label]
        )

    header = ",".join(columns)
    valid_lines = [make_record(label) for label in ("0", "1", '"1"', "0")]
    files = [
        [header, *valid_lines * 40],
        ["", "", header, valid_lines[0], "", valid_lines[1], ""],
        [",".join(f'"{name}"' for name in reversed(columns)), "0,x", "1"],
        [
            header + ",feature_4,2024,NA,true,big",
            *(line + ",dup,+7,,TRUE,9223372036854775808" for line in valid_lines),
        ],
        [
            header,
            *valid_lines,
            ",".join(["1"] * 21) + ',"' + 'long ""text"", ' * 20_000 + '",1',
        ],
        [""],
        [header],
        [header, *valid_lines, header],
        [header, *valid_lines, make_record("0") + ",extra"],
        [header, *valid_lines, '1,"unclosed'],
        [header, *valid_lines, '1,stray"quote'],
        [header, *valid_lines, '1,"closed"early'],
        ['"' + header, *valid_lines],
        [header.replace("default_12m", "Default_12m"), *valid_lines],
        [
            header.replace("feature_2,", "x,").replace("feature_10", " feature_10"),
            *valid_lines,
        ],
        [header, *valid_lines, make_record("NaN")],
        [header, *valid_lines, " "],
        [header, *valid_lines, make_record("2")],
        [header, *valid_lines, make_record("1.0")],
        [header, valid_lines[0], valid_lines[3]],
    ]
    return [
        {
            "file_id": BIG_ID + file_no,
            "line_no": 300_000 * line_no - 7,
            "line_text": line,
        }
        for file_no, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]


def _make_bureau_matrix(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(240):
        features = {
            name: rng.choice(MISSING_VALUES) if rng.random() < 0.1 else rng.random()
            for name in BUREAU_FEATURES
        }
        signal = rng.randrange(1024) / 1024
        is_odd = index % 2
        features |= {
            "x_01": signal,
            "x_02": 1e9 - signal,
            "x_03": 0.1,
            "x_04": None,
            "x_05": signal if is_odd else None,
            "x_06": None if is_odd else rng.random(),
            "x_07": 0.3 if is_odd else rng.random() + 5,
            "x_08": 1.0 if index == 1 else None,
        }
        split_name = (
            "holdout" if index % 24 == 0 else "test" if index % 5 == 0 else "train"
        )
        label = int(rng.random() < signal)
        rows.append(
            {
                "loan_id": BIG_ID + index,
                "split_name": split_name,
                "default_12m": label,
                **features,
            }
        )
    return rows


def _make_model_scores(rng: random.Random) -> list[dict]:
    scorers = {
        "on_grid": lambda label: min(rng.randrange(5, 70) + 25 * label, 100) / 100,
        "bunched": lambda label: 0.5 + (rng.random() + label / 2 - 0.7) * 1e-12,
        "inverted": lambda label: 1.0 - label,
        "constant": lambda label: 0.05,
        "zeros": lambda label: rng.choice([0.0, -0.0, 1.0, float(label)]),
        "good_only": lambda label: None if label else rng.random(),
        "bad_only": lambda label: rng.random() if label else NAN,
    }
    rows = []
    for _ in range(1500):
        model_name, label = rng.choice(list(scorers)), int(rng.random() < 0.3)
        rows.append(
            {
                "application_id": BIG_ID
                + 3 * rng.choice([0, rng.randrange(200), rng.randrange(200)]),
                "model_name": model_name,
                "split_name": rng.choice(
                    ["train", "train", "test", "test", "other", None]
                ),
                "partner_id": rng.choice([1, 2, 3, None]),
                "scored_at": _random_timestamp(rng),
                "score": (
                    rng.choice([*MISSING_VALUES, -1.0, 999.0])
                    if rng.random() < 0.05
                    else scorers[model_name](label)
                ),
                "default_12m": rng.choice([None, 2]) if rng.random() < 0.05 else label,
            }
        )
    return rows + rows[:50]


def _make_attributions(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(70):
        latent = rng.gauss(0, 1)
        shap_values = {
            f"feature_{n}": (latent * (-1) ** n + rng.gauss(0, n / 8)) / n
            for n in range(4, 15)
        }
        shap_values |= {
            "feature_18": 9.0 if index % 2 else None,
            "unknown": None if index % 2 else latent,
            "feature_19": 0.0,
        }
        for model_name, model_shap_values in (
            ("on_grid", shap_values),
            ("zeros", {"feature_20": 0.0, "feature_4": -0.0, "feature_5": latent}),
        ):
            rows += [
                {
                    "application_id": BIG_ID + 3 * index,
                    "model_name": model_name,
                    "feature": feature,
                    "feature_value": rng.choice(
                        [*MISSING_VALUES, 0.0, -0.0, 1.0, round(latent, 1)]
                    ),
                    "shap": rng.choice(MISSING_VALUES) if rng.random() < 0.05 else shap,
                }
                for feature, shap in model_shap_values.items()
                if rng.random() > 0.05
            ]
    return [*rows, rows[0] | {"model_name": "single", "shap": -2.0}]


def _make_elimination_logs(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": run_id,
            "stage_name": "importance",
            "n_features": 30 - 2 * step,
            "train_gini": 0.5,
            "test_gini": rng.choice(
                [None, NAN, INF, 0.0, -0.0, -0.1, -0.2, 0.3, 0.31, 0.5, 0.5, 0.6]
            ),
        }
        for run_id in range(150)
        for step in range(1 + run_id % 9)
    ]
    return rows + rows[:40]


def _make_saved_models(rng: random.Random) -> tuple[list[dict], list[dict]]:
    features = ["feature_9", "feature_4", "feature_18", "feature_7", "feature_19"]
    nodes: list[dict] = []

    def build_subtree(tree: list[dict], cover: int, depth: int) -> int:
        node = {
            "node_no": len(tree),
            "is_leaf": True,
            "feature": "",
            "cut": 0.0,
            "missing_left": False,
        }
        node |= {
            "left_no": -1,
            "right_no": -1,
            "cover": cover,
            "leaf_value": rng.randrange(-32, 32) / 64,
        }
        tree.append(node)
        if depth and cover > 1:
            left_cover = rng.randint(1, cover - 1)
            node |= {
                "is_leaf": False,
                "leaf_value": 0.0,
                "feature": rng.choice(features[:-1]),
            }
            node |= {
                "cut": rng.choice([-0.5, 0.0, 0.5]),
                "missing_left": rng.random() < 0.5,
            }
            node |= {
                "left_no": build_subtree(tree, left_cover, depth - 1),
                "right_no": build_subtree(tree, cover - left_cover, depth - 1),
            }
        return node["node_no"]

    for name, depths in (("champion", (0, 1, 3, 6, 4)), ("Flat", (0,)), ("flat", (0,))):
        for tree_no, depth in enumerate(depths):
            tree: list[dict] = []
            build_subtree(tree, 1000, depth)
            tree_key = {"model_name": name, "tree_no": tree_no}
            nodes += [
                {"node_id": len(nodes) + offset, **tree_key, **node}
                for offset, node in enumerate(tree)
            ]
    models = [
        dict(
            model_name=name,
            base_margin=-0.25,
            threshold=0.4,
            features=features,
            saved_at=datetime(2026, 1, 1),
        )
        for name in ("champion", "Flat", "flat")
    ]
    return models, nodes
