"""Feature stages (``pyspark.ml`` Estimators, Models and Transformers) and
the ordered-scan engine behind exponential smoothing."""

from featurecast.operators.dates import DateFeatureExtractor
from featurecast.operators.imputer import MeanImputer, MeanImputerModel
from featurecast.operators.onehot import OneHotEncoder, OneHotEncoderModel
from featurecast.operators.scaler import StandardScaler, StandardScalerModel
from featurecast.operators.smoothing import ExponentialSmoother

__all__ = [
    "DateFeatureExtractor",
    "MeanImputer",
    "MeanImputerModel",
    "OneHotEncoder",
    "OneHotEncoderModel",
    "StandardScaler",
    "StandardScalerModel",
    "ExponentialSmoother",
]
