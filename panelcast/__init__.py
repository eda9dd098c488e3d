"""Cleaning, feature engineering and multi-horizon forecasting for large panels on Spark."""

from panelcast.models.networks import NetworkSettings
from panelcast.models.scoring import Predictor
from panelcast.models.training import Tuning, train_horizon, train_horizons
from panelcast.models.trees import TreeSettings
from panelcast.operators.cleaning import Cleaner, Cleaning, clean, fit_cleaner
from panelcast.operators.features import Feature, add_features
from panelcast.roles import Roles
from panelcast.session import build_session
from panelcast.sources.table import Table

__all__ = [
    "Cleaner",
    "Cleaning",
    "Feature",
    "NetworkSettings",
    "Predictor",
    "Roles",
    "Table",
    "TreeSettings",
    "Tuning",
    "add_features",
    "build_session",
    "clean",
    "fit_cleaner",
    "train_horizon",
    "train_horizons",
]
