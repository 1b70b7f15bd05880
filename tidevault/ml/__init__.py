"""Models trained on the data warehouse: delays, repeat purchases, segments, demand and recommendations."""
