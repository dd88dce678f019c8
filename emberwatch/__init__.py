"""Employee burnout analytics on Spark: survey loading, risk modelling and live scoring."""

__version__ = "0.1.0"
