"""Model persistence: read production models from tables, and save or load trained model bundles."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.encoding.encoder import FeatureEncoder
from riskframe.errors import InputError
from riskframe.models.fitted import SplitNode, Leaf, LinearModel, Model, Node, TreeModel
from riskframe.models.scoring import score_and_decide
from riskframe.operators.matrix import FeatureMatrix
from riskframe.operators.validation import reject_reserved_columns
from riskframe.sources import storage
from riskframe.sources.tables import read_table

FORMAT_VERSION = 1
# Models are serialized to every task. This limit (about 100 MB) is far above the size of any credit model.
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class SavedModel:
    """A model over raw numeric columns, with its rejection probability threshold."""

    name: str
    model: TreeModel
    threshold: float


def read_saved_models(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> list[SavedModel]:
    """Load models from the saved_models and tree_nodes tables, sorted by name and optionally filtered to `name`."""
    name_filter = F.lit(True) if name is None else F.col("model_name") == name
    model_rows = (
        read_table(spark, data_dir, "saved_models").filter(name_filter).collect()
    )
    if not model_rows:
        raise InputError(
            "there are no saved models"
            if name is None
            else f"there is no saved model named {name!r}"
        )
    node_rows = (
        read_table(spark, data_dir, "tree_nodes")
        .filter(name_filter)
        .limit(MAX_NODES + 1)
        .toArrow()
        .to_pylist()
    )
    if len(node_rows) > MAX_NODES:
        raise InputError(
            f"the trees have more than {MAX_NODES} nodes, too many to send to every task"
        )
    nodes = {
        (row["model_name"], row["tree_no"], row["node_no"]): row for row in node_rows
    }

    def build_subtree(model_name: str, tree_no: int, node_no: int) -> Node:
        node = nodes[model_name, tree_no, node_no]
        if node["is_leaf"]:
            return Leaf(node["leaf_value"], node["cover"])
        left, right = (
            build_subtree(model_name, tree_no, node[child])
            for child in ("left_no", "right_no")
        )
        feature_index = features_by_model[model_name].index(node["feature"])
        return SplitNode(
            feature_index, node["cut"], node["missing_left"], left, right, node["cover"]
        )

    features_by_model = {
        model_row.model_name: tuple(model_row.features) for model_row in model_rows
    }
    root_keys = sorted(key for key in nodes if key[2] == 0)
    models = []
    for model_row in sorted(model_rows, key=lambda row: row.model_name):
        trees = tuple(
            build_subtree(*root_key)
            for root_key in root_keys
            if root_key[0] == model_row.model_name
        )
        model = TreeModel(
            features_by_model[model_row.model_name], trees, model_row.base_margin
        )
        models.append(SavedModel(model_row.model_name, model, model_row.threshold))
    return models


def read_saved_model(spark: SparkSession, data_dir: str, name: str) -> SavedModel:
    """Load a single model by name; see `read_saved_models`."""
    return read_saved_models(spark, data_dir, name)[0]


@dataclass(frozen=True)
class ModelBundle:
    """Everything needed to score raw rows: the model with its feature list, the threshold and the encoder.

    Without an encoder, the model reads numeric columns directly.
    """

    name: str
    model: Model
    threshold: float | None = None
    encoder: FeatureEncoder | None = None

    @classmethod
    def find(
        cls, spark: SparkSession, data_dir: str, name_or_path: str
    ) -> "ModelBundle":
        """Load a model by name from the saved_models table, or by path from a saved bundle directory."""
        if "/" in name_or_path:
            return cls.load(spark, name_or_path)
        saved_model = read_saved_model(spark, data_dir, name_or_path)
        return cls(saved_model.name, saved_model.model, saved_model.threshold)

    @property
    def input_types(self) -> dict[str, str]:
        """The raw input columns required for scoring, mapped to their types: double, boolean or string."""
        return (
            dict(self.encoder.input_types)
            if self.encoder
            else dict.fromkeys(self.model.features, "double")
        )

    def matrix(self, df: DataFrame) -> FeatureMatrix:
        """Convert raw rows to the model's feature matrix, keeping all input columns."""
        reject_reserved_columns(df.columns, ["values"])
        if self.encoder is None:
            return FeatureMatrix.from_columns(
                df, [], self.model.features, keep=df.columns
            )
        return self.encoder.matrix(df, keep=df.columns)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `pd` (clipped away from 0 and 1), `log_odds` and `rejected` to a batch or stream of raw rows."""
        return score_and_decide(self.matrix(df), self.model, self.threshold)

    def save(self, spark: SparkSession, models_dir: str) -> str:
        """Write `<models_dir>/<name>/model.json` and return its directory.

        Using a single file makes the overwrite atomic, so an earlier save is never mixed with this one.
        """
        model_dir = f"{models_dir}/{self.name}"
        payload = {
            "format_version": FORMAT_VERSION,
            "name": self.name,
            "threshold": self.threshold,
            "model": vars(self.model),
            "encoder": self.encoder.export(model_dir) if self.encoder else None,
        }
        storage.write_text(spark, f"{model_dir}/model.json", json.dumps(payload))
        return model_dir

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ModelBundle":
        """Load a bundle from a directory written by `save`; no training data is needed."""
        if not storage.exists(spark, f"{model_dir}/model.json"):
            raise InputError(f"there is no saved model in {model_dir}")
        payload = json.loads(storage.read_text(spark, f"{model_dir}/model.json"))
        if payload["format_version"] != FORMAT_VERSION:
            raise InputError(
                f"the model in {model_dir} has the unknown format {payload['format_version']}"
            )
        encoder = (
            FeatureEncoder.restore(spark, model_dir, payload["encoder"])
            if payload["encoder"]
            else None
        )
        return cls(
            payload["name"],
            _model_from_json(payload["model"]),
            payload["threshold"],
            encoder,
        )


def _model_from_json(fields: dict) -> Model:
    fields = {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in fields.items()
    }
    if "trees" not in fields:
        return LinearModel(**fields)
    return TreeModel(**fields | {"trees": tuple(map(_node_from_json, fields["trees"]))})


def _node_from_json(fields: list) -> Node:
    if len(fields) == len(Leaf._fields):
        return Leaf(*fields)
    node = SplitNode(*fields)
    return node._replace(
        left=_node_from_json(node.left), right=_node_from_json(node.right)
    )
