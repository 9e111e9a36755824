"""Build a bronze, silver and gold warehouse from free-text car orders with Spark."""

__version__ = "0.1.0"
