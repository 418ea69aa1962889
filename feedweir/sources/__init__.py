"""External data sources: publisher exports, CSV files and relational databases."""
