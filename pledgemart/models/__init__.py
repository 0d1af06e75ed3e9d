"""Data models: staging views, calendar tables, the creator mart and the pledge tables."""
