"""Predictive and statistical models trained on the sales history."""

from tallystar.models.anomalies import revenue_anomaly_detection
from tallystar.models.categories import missing_category_prediction
from tallystar.models.churn import customer_churn_prediction
from tallystar.models.discount_response import discount_response_fit
from tallystar.models.forecast import category_revenue_forecast
from tallystar.models.lifetime_value import customer_lifetime_value
from tallystar.models.recommendations import product_recommendations
from tallystar.models.segments import customer_segments
from tallystar.models.shipping import late_shipment_prediction, missing_freight_estimate

__all__ = [
    "late_shipment_prediction",
    "missing_freight_estimate",
    "customer_churn_prediction",
    "customer_segments",
    "customer_lifetime_value",
    "product_recommendations",
    "missing_category_prediction",
    "category_revenue_forecast",
    "discount_response_fit",
    "revenue_anomaly_detection",
]
