"""Payment monitoring on Spark: reconciliation, risk scoring, network analytics and case queues."""

__version__ = "0.1.0"
