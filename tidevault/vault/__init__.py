"""The Data Vault: hubs, links, satellites and the tables derived from them."""
