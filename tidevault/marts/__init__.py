"""Marts and reports for BI: purchases, deliveries, cohorts, customers, orders and logistics."""

# The warehouse layer that stores the purchase and delivery marts.
MARTS = "marts"
