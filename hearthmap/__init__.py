"""Segmentation of households, customers or any other entities on Apache Spark."""

import sys

from pyspark import cloudpickle

from hearthmap.budget import model_budget
from hearthmap.centroids import Centroids
from hearthmap.errors import InputError, SettingsError
from hearthmap.functions.lattice import Lattice
from hearthmap.operators.assignment import (
    assign,
    assign_two,
    place_on_map,
    rank_centroids,
)
from hearthmap.operators.encoding import FeatureEncoder, FeatureSpec
from hearthmap.operators.evaluation import silhouette_by_cluster, silhouette_score
from hearthmap.operators.experiments import train_run, trainer_for
from hearthmap.operators.grouped_kmeans import GroupedKMeans
from hearthmap.operators.kmeans import KMeans
from hearthmap.operators.search import MapSearch, SearchSpace
from hearthmap.operators.som import SelfOrganizingMap
from hearthmap.operators.training import TrainingSet
from hearthmap.session import tune
from hearthmap.sources.files import Location
from hearthmap.sources.runs import RunStore
from hearthmap.sources.tables import read_source, replace_table

__all__ = [
    "Centroids",
    "FeatureEncoder",
    "FeatureSpec",
    "GroupedKMeans",
    "InputError",
    "KMeans",
    "Lattice",
    "Location",
    "MapSearch",
    "RunStore",
    "SearchSpace",
    "SelfOrganizingMap",
    "SettingsError",
    "TrainingSet",
    "assign",
    "assign_two",
    "model_budget",
    "place_on_map",
    "rank_centroids",
    "read_source",
    "replace_table",
    "silhouette_by_cluster",
    "silhouette_score",
    "train_run",
    "trainer_for",
    "tune",
]

# Pickle task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
