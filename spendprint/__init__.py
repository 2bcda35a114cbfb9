"""Per-card features and loyalty predictions from card purchases, on Spark."""

__version__ = "0.1.0"
