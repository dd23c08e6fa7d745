"""Model fitting and explanation on Spark: ridge, trees, boosting, networks and search."""
