"""Machine learning jobs. Spark builds the features, and MLlib fits the models on the cluster."""

from depotwatch.plans.models.anomalies import learned_anomaly_scores
from depotwatch.plans.models.damage import damage_risk_model
from depotwatch.plans.models.next_hour import early_warning_model, temperature_forecast
from depotwatch.plans.models.profiles import climate_profile_clusters

__all__ = [
    "climate_profile_clusters",
    "damage_risk_model",
    "early_warning_model",
    "learned_anomaly_scores",
    "temperature_forecast",
]
