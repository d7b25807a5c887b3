"""Basket analytics and repeat-purchase scoring on Apache Spark."""
