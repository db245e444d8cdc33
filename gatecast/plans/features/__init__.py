"""Feature engineering on warehouse tables: team form, the feature table and time-based splits."""
