"""The warehouse: silver cleansing, gold star schema, exploration, analytics, reports, quality, loads."""
