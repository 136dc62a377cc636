"""Streaming featurisation into a restartable feature store."""
