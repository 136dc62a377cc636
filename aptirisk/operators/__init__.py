"""DataFrame operators: features, history, metrics, calibration, blending, audits."""
