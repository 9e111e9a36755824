"""Models trained on historical orders to predict late deliveries, duration, ratings, demand and missing values."""
