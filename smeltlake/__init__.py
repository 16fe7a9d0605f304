"""A medallion (bronze, silver, gold) lakehouse for an online shop, built on open-source Spark."""
