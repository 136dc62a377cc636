"""MLlib models, tuning and the saved model bundle."""
