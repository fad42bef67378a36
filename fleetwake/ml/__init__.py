"""The traffic density model: training data, random forest, tuning, validation and model tracking."""
