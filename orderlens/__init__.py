"""orderlens: Spark-native cleaning and sales analytics for marketplace order-line exports."""

__version__ = "0.1.0"
