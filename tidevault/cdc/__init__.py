"""CDC log processing: parsing, typed change records, staging, raw lake ingestion and log reports."""
