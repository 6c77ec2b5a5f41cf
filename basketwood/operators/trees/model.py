"""Tree models bundled with their encoders, for scoring raw rows and for persistence."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from basketwood import limits
from basketwood.concurrency import run_concurrently
from basketwood.functions.classes import commonest_class
from basketwood.functions.columns import collection_literal
from basketwood.functions.vectors import to_double_array
from basketwood.operators.encoding.dictionary import ENTRY_SCHEMA, Dictionary
from basketwood.operators.encoding.encoder import Encoder, OnUnknown
from basketwood.operators.joins import lookup_join
from basketwood.operators.totals import with_running_totals
from basketwood.operators.trees.routing import (
    apply_named_trees,
    apply_stored_trees,
    apply_tree,
)
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.structure import is_leaf, with_parent_and_depth
from basketwood.operators.trees.training import fit_tree
from basketwood.operators.trees.tree import NODE_SCHEMA, InvalidModel, Tree, load_trees
from basketwood.sources.tables import SCHEMAS, read_table, table_path
from basketwood.storage import files
from basketwood.storage.runs import (
    Output,
    Run,
    as_table,
    get_latest_run,
    has_complete_run,
)
from basketwood.storage.scratch import materialize

_METADATA_FILE = "model.json"
_MODEL_SUBFOLDER = "model"


@dataclass(frozen=True)
class TreeModel:
    """A tree and its input encoder. A tree trained only on numeric data has no encoder."""

    tree: Tree
    encoder: Encoder | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        encoder: Encoder,
        settings: TreeSettings = TreeSettings(),
    ) -> "TreeModel":
        """Train on materialized, labeled examples produced by the encoder.

        Fits a classifier if the label is one of the encoder's text columns, otherwise a regressor.
        """
        is_classification = encoder.label in encoder.text_columns
        num_classes = (
            encoder.dictionary.size(encoder.label) if is_classification else None
        )
        num_features = len(encoder.features)
        categorical = encoder.category_counts()
        return cls(
            fit_tree(examples, num_features, num_classes, settings, categorical),
            encoder,
        )

    def score(
        self, df: DataFrame, *keep: Column | str, on_unknown: OnUnknown = "zero"
    ) -> DataFrame:
        """Score raw rows, returning ``keep`` plus ``leaf``, ``predicted`` and ``probability``.

        Only the columns that the tree splits on are read and encoded. A model without feature
        columns expects an existing ``features`` column of arrays, vectors or maps.
        """
        if self.encoder is None or not self.encoder.features:
            is_map = isinstance(df.schema["features"].dataType, MapType)
            features = F.col("features") if is_map else to_double_array(df, "features")
            return self.score_examples(df.select(*keep, features.alias("features")))
        used_features = self.tree.used_features
        return self.score_examples(
            self.encoder.encode(df, *keep, only=used_features, on_unknown=on_unknown)
        )

    def score_examples(self, examples: DataFrame) -> DataFrame:
        """Score encoded rows, dropping ``features`` and decoding class codes to names."""
        scored = apply_tree(examples, self.tree).drop("features")
        if self.encoder is None or self.tree.is_regression:
            return scored
        return decode_predictions(scored, self.encoder)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The metadata is written last, as a completion marker."""
        tables = {"nodes": self.tree.table(spark).coalesce(1)}
        if self.encoder:
            tables["codes"] = self.encoder.dictionary.table
        writes = [
            partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
        ]
        run_concurrently(spark, writes)
        metadata = {
            "name": self.tree.name,
            "task": "regression" if self.tree.is_regression else "classification",
            "encoder": self.encoder and self.encoder.settings(),
        }
        files.create_json(spark, f"{folder}/{_METADATA_FILE}", metadata)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a fully saved model."""
        return files.exists(spark, f"{folder}/{_METADATA_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        """Load a saved model, raising ``InvalidModel`` if the save did not complete."""
        if not cls.is_saved(spark, folder):
            raise InvalidModel(f"{folder} holds no complete model")
        metadata = files.read_json(spark, f"{folder}/{_METADATA_FILE}")
        name = metadata["name"]
        settings = metadata["encoder"]
        nodes = spark.read.schema(f"{NODE_SCHEMA}, mean double").parquet(
            f"{folder}/nodes"
        )
        tree = load_trees(nodes, [name])[name]
        if settings is None:
            return cls(tree)
        codes = spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/codes")
        columns = {key: tuple(settings[key]) for key in ("features", "text_columns")}
        return cls(tree, Encoder(Dictionary(codes), **settings | columns))


def save_in_run(run: Run, model: TreeModel) -> None:
    """Save a model to the run's ``model`` folder, and report its depth and node count."""
    model.save(run.spark, run.path(_MODEL_SUBFOLDER))
    run.report |= {"depth": model.tree.depth, "nodes": len(model.tree.nodes)}


def load_published_model(spark: SparkSession, folder: str) -> TreeModel:
    """Load the latest model from a training job's output, or directly from a model folder."""
    if has_complete_run(spark, folder):
        folder = get_latest_run(spark, folder).path(_MODEL_SUBFOLDER)
    return TreeModel.load(spark, folder)


@dataclass(frozen=True)
class ModelStore:
    """A node table of several classifiers that share one encoder."""

    nodes: DataFrame
    encoder: Encoder

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> "ModelStore":
        """Read ``saved_trees`` and ``saved_codes`` from a table folder or a job's output.

        The last column is the label. Raises ``InvalidModel`` if the job never completed.
        """
        if has_complete_run(spark, folder):
            read = get_latest_run(spark, folder).read
        elif files.exists(spark, table_path(folder, "saved_trees")):
            read = partial(read_table, spark, folder)
        else:
            raise InvalidModel(f"{folder} holds no complete model")
        return cls(
            read("saved_trees"),
            Encoder.from_saved(Dictionary(read("saved_codes")), columns),
        )

    def outputs(self) -> dict[str, Output]:
        """Return the store's two tables as run outputs, conformed to their declared schemas."""
        tables = {
            "saved_trees": self.nodes,
            "saved_codes": self.encoder.dictionary.table,
        }
        return {
            name: as_table(df.to(StructType.fromDDL(SCHEMAS[name])))
            for name, df in tables.items()
        }

    def names(self) -> DataFrame:
        """Return the distinct ``model_name`` values."""
        return self.nodes.select("model_name").distinct()

    def model(self, name: str) -> TreeModel:
        """Load one model, failing if the model or its class names are missing."""
        (tree,) = self.trees([name])
        return TreeModel(tree, self.encoder)

    def trees(self, names: Sequence[str]) -> list[Tree]:
        """Load the named trees."""
        trees = list(load_trees(self.nodes, names).values())
        for tree in trees:
            predicted_codes = (
                leaf.predicted for leaf in tree.leaves if any(leaf.class_counts)
            )
            self._require_class(max(predicted_codes, default=-1), tree.name)
        return trees

    def score_by_name(self, df: DataFrame, *keep: Column | str) -> DataFrame:
        """Score each row with the tree matching its ``model_name``. Unknown names yield nulls.

        Models that no row references are ignored.
        """
        used_nodes = self.nodes.join(
            df.select("model_name").distinct(), "model_name", "left_semi"
        )
        used_nodes = materialize(used_nodes)
        trees = self._few_trees(used_nodes)
        used_features = None if trees is None else _get_used_features(trees)
        return self._score(
            self.encoder.encode(df, *keep, "model_name", only=used_features),
            used_nodes,
            trees,
        )

    def score_with_each(self, df: DataFrame, *keep: Column | str) -> DataFrame:
        """Encode each row once and score it with every tree, returning a row per ``model_name``."""
        trees = self._few_trees(self.nodes)
        if trees is not None:
            names = collection_literal([tree.name for tree in trees], "array<string>")
            examples = self.encoder.encode(df, *keep, only=_get_used_features(trees))
            return self._score(
                examples.withColumn("model_name", F.explode(names)), self.nodes, trees
            )
        names = self.names().withColumn("all", F.lit(0))
        indexed_names = with_running_totals(
            names, ["all"], ["model_name"], {"_number": F.lit(1)}
        )
        model_index = F.explode(F.sequence(F.lit(1), F.lit(names.count())))
        examples = self.encoder.encode(df, *keep).withColumn("_number", model_index)
        examples = lookup_join(
            examples, indexed_names.select("_number", "model_name"), ["_number"]
        )
        return self._score(examples.drop("_number"), self.nodes, None)

    def _few_trees(self, nodes: DataFrame) -> list[Tree] | None:
        """Load the trees in a node table, or return None if they are too large to inline."""
        max_nodes = limits.INLINE_NODES.of(nodes.sparkSession)
        limited_nodes = nodes.select("model_name").coalesce(1).limit(max_nodes + 1)
        node_count, names = limited_nodes.agg(
            F.count("*"), F.collect_set("model_name")
        ).first()
        return self.trees(sorted(names)) if node_count <= max_nodes else None

    def _score(
        self, examples: DataFrame, nodes: DataFrame, trees: list[Tree] | None
    ) -> DataFrame:
        if trees is not None:
            scored = apply_named_trees(examples, trees)
        else:
            predicted = F.when(is_leaf(), commonest_class(F.col("class_counts")))
            max_prediction = F.max(F.struct(predicted, "model_name"))
            depth, (code, name) = (
                with_parent_and_depth(nodes).agg(F.max("depth"), max_prediction).first()
            )
            self._require_class(code, name)
            scored = apply_stored_trees(examples, nodes, depth, F.col("model_name"))
        return decode_predictions(scored.drop("features"), self.encoder)

    def _require_class(self, code: int, name: str) -> None:
        if code >= self.encoder.dictionary.size(self.encoder.label):
            raise InvalidModel(f"the dictionary lacks classes that {name} predicts")


def open_model(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str]
) -> TreeModel:
    """Load a named model for scoring raw rows, from a store or any training job's output."""
    model_path = (
        get_latest_run(spark, folder).path(_MODEL_SUBFOLDER)
        if has_complete_run(spark, folder)
        else folder
    )
    if not TreeModel.is_saved(spark, model_path):
        return ModelStore.open(spark, folder, columns).model(name)
    model = TreeModel.load(spark, model_path)
    if model.tree.name != name or model.encoder is None:
        raise InvalidModel(
            f"there is no saved model named {name} that reads named columns"
        )
    return model


def score_with_trees(
    df: DataFrame, encoder: Encoder, trees: Mapping[str, Tree], *keep: Column | str
) -> DataFrame:
    """Encode each row once, and add each tree's predicted class as a column named after its key."""
    examples = encoder.encode(df, *keep, only=_get_used_features(trees.values()))
    for name, tree in trees.items():
        scored = decode_predictions(apply_tree(examples, tree), encoder)
        examples = scored.withColumnRenamed("predicted", name).drop(
            "leaf", "probability"
        )
    return examples.drop("features")


def decode_predictions(scored: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace the class codes in ``predicted`` with their names."""
    df, names = encoder.dictionary.categories(
        scored, {encoder.label: F.col("predicted")}
    )
    return df.withColumn("predicted", names[encoder.label]).select(*scored.columns)


def _get_used_features(trees: Iterable[Tree]) -> set[int]:
    return set().union(*(tree.used_features for tree in trees))
